"""Named jobs: each loads its inputs from a data folder and returns a DataFrame.

Every job is a function of ``(spark, data_dir)`` (plus keyword parameters
with sensible defaults), where ``data_dir`` holds the tables as Parquet. The
module-level ``*_SQL`` constants state what some jobs compute in plain SQL
over the same tables; the tests run them with DuckDB as an independent
check.
"""
