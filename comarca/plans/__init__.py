"""The batch jobs, by theme.

In each theme, ``jobs`` holds the entry points, which take a session and a data folder. The other
modules hold the logic, as functions over DataFrames, and ``sql`` states the same results in SQL.
"""
