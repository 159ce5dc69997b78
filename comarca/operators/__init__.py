"""Skew-resistant DataFrame operators. None of them processes a large group in a single task."""
