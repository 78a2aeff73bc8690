"""Helpers for using SQL expression strings and ``Column`` objects interchangeably."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Convert a SQL expression string, such as a column name, to a ``Column``."""
    return expr(expression) if isinstance(expression, str) else expression


def named(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword, for ``select`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def flag(condition: Expression) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(to_column(condition), 1).otherwise(0)
