"""Jobs and named reports: each report takes ``(spark, root)`` where ``root``
is the folder holding the tables as ``<name>.parquet``."""
