"""Periodic ETL jobs that extract a date window, transform it and publish it by period."""
