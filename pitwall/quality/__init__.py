"""Data quality reports on raw files, clean tables and the lap stream."""
