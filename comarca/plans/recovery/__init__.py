"""Recover schools and centres whose place names match no department."""
