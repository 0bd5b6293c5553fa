"""Data I/O: schemas, Parquet and text extracts, databases and persisted tables."""
