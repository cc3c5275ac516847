"""DataFrame -> DataFrame operators: cleaning, roll-up, reports, changes and dimensions."""
