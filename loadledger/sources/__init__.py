"""Data sources and sinks: CSV directories, partitioned Parquet and the audit tables."""
