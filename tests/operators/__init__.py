"""Tests that compare operators with brute-force reference implementations."""
