"""Analyses beyond the standard reports: underserved populations and regional differences."""
