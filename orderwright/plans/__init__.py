"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the order tables under
``data_dir`` and returns the job's result as a DataFrame."""
