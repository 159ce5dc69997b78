"""Clean the school and cultural centre registers and flatten the census."""
