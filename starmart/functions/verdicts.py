"""The truthiness rule that turns the first cell of a custom check into a verdict."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that count as a pass; compared exactly, case-sensitive, untrimmed.
TRUTHY_TEXT = ("t", "true", "1")


def passes_sql(cell: str, data_type: T.DataType) -> str:
    """SQL predicate: true only for boolean true, a number equal to 1, or the exact texts above.

    Anything else, NULL included, is false. ``cell`` is a SQL expression of
    type ``data_type``.
    """
    if isinstance(data_type, T.BooleanType):
        test = f"{cell}"
    elif isinstance(data_type, T.FractionalType) and not isinstance(data_type, T.DecimalType):
        test = f"{cell} = 1D"
    elif isinstance(data_type, T.NumericType):  # exact types compare exactly
        test = f"{cell} = 1BD"
    elif isinstance(data_type, T.StringType):
        texts = ", ".join(f"'{t}'" for t in TRUTHY_TEXT)
        test = f"{cell} IN ({texts})"
    else:
        test = "false"
    return f"coalesce({test}, false)"
