"""Text predicates used by the staging checks and the length audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, or empty once U+0020 spaces are stripped from both ends.

    Only the plain space counts: a lone tab or a no-break space is content.
    """
    col = _c(c)
    return col.isNull() | (F.btrim(col, F.lit(" ")) == F.lit(""))


def any_blank(*cols: str | Column) -> Column:
    out = is_blank(cols[0])
    for c in cols[1:]:
        out = out | is_blank(c)
    return out


def trimmed_length(c: str | Column) -> Column:
    """Characters (code points) after removing trailing U+0020 spaces; NULL stays NULL."""
    return F.char_length(F.rtrim(_c(c), F.lit(" ")))


def over_length(c: str | Column, limit: int) -> Column:
    """True when the value, trailing spaces removed, exceeds ``limit`` characters."""
    return F.coalesce(trimmed_length(c) > F.lit(limit), F.lit(False))


def email_domain(c: str | Column) -> Column:
    """Lower-cased text after the last ``@``; NULL when there is none or nothing follows it."""
    col = _c(c)
    dom = F.substring_index(col, "@", -1)
    return F.when(F.instr(col, "@") > 0, F.when(dom != "", F.lower(dom)))
