"""Sinks that atomically publish a run's named datasets as Parquet, CSV or XLSX."""
