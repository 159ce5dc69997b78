"""Ingest source CSV files and workbooks into raw tables of string columns."""
