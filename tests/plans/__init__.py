"""Tests for batch job properties that SQL specs cannot express."""
