"""Order analytics on Apache Spark.

Cleans raw marketplace order-line exports into a typed order table, reports on it,
keeps it current with update / delete / merge operators over versioned Parquet
snapshots, and maintains slowly changing dimensions of types 1, 2 and 3.

Sub-packages:

* ``functions`` - Column expressions (date parsing, keys, text normalisation).
* ``operators`` - DataFrame -> DataFrame operators (cleaning, roll-up, reports,
  merges, dimensions, feed analytics, sketches, models).
* ``sources`` - readers and writers (tables, CSV, raw export files, snapshots).
* ``plans`` - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
