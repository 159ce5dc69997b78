"""Atomic publishing of models that pass their data quality audit."""
