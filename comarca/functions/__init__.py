"""Column expressions for raw cell parsing, place names, email addresses, ratios and timestamps."""
