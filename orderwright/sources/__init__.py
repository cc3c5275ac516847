"""Readers and writers: order tables, CSV, raw export files and versioned snapshots."""
