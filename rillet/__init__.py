"""rillet: declarative micro-batch ETL over event streams and tables, built on Spark.

A flow reads broker records or stored history, decodes them into typed rows, passes
them through a chain of DataFrame operators (rule filters, composite keys, user maps
and reducers, per-batch counts, sorts and top-k, sliding windows, deduplication by
idle timeout or against a key store) and writes the result to a catalog table or
another sink.  Every operator is a plain ``DataFrame -> DataFrame`` function, so the
same flow runs live on Structured Streaming or as a backfill over stored history.
"""

__all__ = ["columns", "session"]
