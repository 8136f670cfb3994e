"""Declared text lengths: counted in code points without trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_letters(c: Column) -> Column:
    """Lower case letter by letter: the two capitals that otherwise depend on context or grow map plainly."""
    return F.lower(F.translate(c, "\u03a3\u0130", "\u03c3i"))


def too_long(c: Column, limit: int | None) -> Column:
    """True when ``c`` holds more than ``limit`` characters, trailing spaces not counted."""
    if limit is None:
        return F.lit(False)
    return F.coalesce(F.length(F.rtrim(c)) > F.lit(limit), F.lit(False))
