"""Standard reports and chart datasets."""
