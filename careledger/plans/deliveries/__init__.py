"""Validation, ingestion and reporting for landed report files, with one folder per delivery."""
