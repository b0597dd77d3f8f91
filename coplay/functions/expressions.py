"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested constant as a single expression that Spark constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Build aliased columns from ``name=expression`` pairs. Strings are parsed as SQL."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def text_literal(text: str) -> str:
    """Escape and quote an arbitrary string as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in_strings(name: str, values: Iterable[str]) -> Column:
    """Check whether a column is in ``values``. Much faster to build than ``isin`` for long lists."""
    in_list = ", ".join(map(text_literal, values))
    return F.expr(f"{name} IN ({in_list})") if in_list else F.lit(False)
