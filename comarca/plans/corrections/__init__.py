"""Propagate changes in the manually maintained lists to a stored model."""
