"""Table sources and sinks: Parquet directories, catalogs, databases and CSV files."""
