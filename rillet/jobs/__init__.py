"""Named jobs over the deal tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder
holding the tables as ``<name>.parquet``.  Where a job's result can be stated in
SQL, the module keeps that statement beside it as an upper-case constant; it is
written for DuckDB over the same tables and serves as an independent check.
"""
