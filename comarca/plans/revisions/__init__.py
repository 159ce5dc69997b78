"""Incremental updates to stored tables from corrections and later deliveries."""
