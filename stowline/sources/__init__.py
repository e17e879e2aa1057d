"""Data sources and sinks: Parquet directories, the inbox and the database."""
