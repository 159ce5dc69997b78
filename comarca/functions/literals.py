"""Helpers for embedding precomputed values in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: list, array_type: str) -> Column:
    """Build a single expression from a possibly nested list; ``F.lit`` creates one per element."""
    return from_json(lit(json.dumps(values)), array_type)
