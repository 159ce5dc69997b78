"""Tests for reading and writing files and stored tables."""
