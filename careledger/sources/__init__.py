"""Readers for Parquet tables, databases, and CSV and XLSX reports."""
