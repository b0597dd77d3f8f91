"""Safe casts for string columns. Invalid values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.expressions import ColumnOrName, column

# The game platform writes some numbers as "_2", and spreadsheets turn 3 into "3.0".
INTEGER_PATTERN = r"^_?-?[0-9]{1,9}(?:\.0)?\z"
POSITIVE_INTEGER_PATTERN = r"^_?(?=0*[1-9])[0-9]{1,9}(?:\.0)?\z"
ZERO_OR_ONE_PATTERN = r"^_?(?:-?0{1,9}|0{0,8}1)(?:\.0)?\z"
NUMBER_PATTERN = r"^_?-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(text), F.lit(""))


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits, such as ``7``, ``_2``, ``-40`` or ``3.0``."""
    return _cast_int_if_matches(text, INTEGER_PATTERN)


def round_number(text: ColumnOrName) -> Column:
    """Parse a scored game round as a positive integer. Practice labels such as ``p1`` become null."""
    return _cast_int_if_matches(text, POSITIVE_INTEGER_PATTERN)


def zero_or_one(text: ColumnOrName) -> Column:
    """Parse a logged binary decision as the integer 0 or 1."""
    return _cast_int_if_matches(text, ZERO_OR_ONE_PATTERN)


def number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional fraction and exponent, such as ``9.1E-4``."""
    value = _strip_underscore_prefix(text).try_cast("double")
    return F.when(
        column(text).rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def _cast_int_if_matches(text: ColumnOrName, pattern: str) -> Column:
    digits = F.substring_index(_strip_underscore_prefix(text), ".", 1)
    return F.when(column(text).rlike(pattern), digits.try_cast("int"))


def _strip_underscore_prefix(text: ColumnOrName) -> Column:
    return F.substring_index(text, "_", -1)
