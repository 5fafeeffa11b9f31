"""Convert SQL expressions to named columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
