"""Literal expressions for query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a string array literal. Unlike `lit`, this sends all values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
