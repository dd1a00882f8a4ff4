"""Motor-racing data platform on PySpark: ingestion, warehouse, lap streams and analytics."""

__version__ = "0.2.0"
