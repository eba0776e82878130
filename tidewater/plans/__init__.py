"""Complete jobs over named tables. Each job takes ``(spark, tables_dir)`` and returns a
DataFrame; ``tables_dir`` holds one ``<name>.parquet`` per table."""
