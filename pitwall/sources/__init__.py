"""Readers and writers: object stores, raw files, the Parquet lake and JDBC databases."""
