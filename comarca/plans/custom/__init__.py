"""Run user-defined SQL and Python functions on the data."""
