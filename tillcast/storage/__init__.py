"""Plain Parquet and CSV storage with support for overwrites, merges and resumable writes."""
