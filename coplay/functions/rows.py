"""Row-wise arithmetic over questionnaire item columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.expressions import quoted


def reverse_code(item: str, scale_max: int) -> Column:
    """Reverse-code an item scored from 1 to ``scale_max``."""
    return F.expr(f"abs(bigint({quoted(item)}) - {scale_max}) + 1")


def row_sum(items: Sequence[str]) -> Column:
    """Return the row-wise sum of integer columns, or null if any value is null."""
    # Chained additions over a questionnaire's scales would generate a method too large to JIT-compile.
    return F.expr(
        f"aggregate(array({', '.join(map(quoted, items))}), 0L, (sum, item) -> sum + item)"
    )


def row_mean(items: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, or null if any value is null."""
    return row_sum(items) / len(items)


def count_non_null(items: Sequence[str]) -> Column:
    """Count the non-null values in each row. The columns must have the same type."""
    return F.expr(f"size(array_compact(array({', '.join(map(quoted, items))})))")
