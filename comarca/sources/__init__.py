"""Readers for tables, CSV files and workbooks, and writers for results."""
