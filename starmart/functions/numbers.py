"""Coordinate text to DECIMAL(9,6), with the reason a value cannot load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable number: optional surrounding spaces, an optional sign, digits with
# at most one decimal point and at least one digit.
NUMBER_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"

# DECIMAL(9,6) holds magnitudes below 1000 after rounding to six places.
COORDINATE_LIMIT = 1000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_number(c: str | Column) -> Column:
    """The text as a number rounded half away from zero to six places, or NULL.

    DECIMAL(38,6) holds any readable number with up to 32 integer digits; a
    longer one gives NULL, which :func:`coordinate_failure` reports as out of range.
    """
    col = _c(c)
    return F.when(col.rlike(NUMBER_TEXT), F.btrim(col, F.lit(" ")).try_cast("decimal(38,6)"))


def coordinate_failure(c: str | Column) -> Column:
    """``not_a_number``, ``out_of_range`` or NULL (loads fine, or is NULL)."""
    col = _c(c)
    value = rounded_number(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(~col.rlike(NUMBER_TEXT), F.lit("not_a_number"))
        .when(value.isNull() | (F.abs(value) >= F.lit(COORDINATE_LIMIT)), F.lit("out_of_range"))
    )


def to_coordinate(c: str | Column) -> Column:
    """DECIMAL(9,6) of a loadable coordinate text; NULL for NULL.

    Callers audit with :func:`coordinate_failure` first, so that a bad value
    fails the load with a report instead of a cast error.
    """
    return rounded_number(c).cast("decimal(9,6)")
