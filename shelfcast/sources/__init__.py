"""Data I/O: schemas, CSV and Parquet files, versioned tables and scratch directories."""
