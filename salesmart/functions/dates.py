"""Feed date parsing.

Dates are read by a list of layouts, by default ``M/d/yyyy`` (month first),
``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``.  A value is trimmed, its layout is
checked with a regular expression so that the parser's leniency (five-digit
years, one-digit ISO months) cannot sneak through, and then parsed strictly so
that an impossible day such as 2/30/2025 fails.  The time of day is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.numbers import WHITE_SPACE, let

DATE_LAYOUTS = ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# The parts of a layout that are plain numbers, and the numbers that each may hold; the cast to a date judges the day.
PARTS = {
    "yyyy": "(?<y>[0-9]{4})", "MM": "(?<M>[0-9]{2})", "M": "(?<M>[0-9]{1,2})", "dd": "(?<d>[0-9]{2})", "d": "(?<d>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]",
}


def layout_pattern(layout: str) -> str:
    """What a text in ``layout`` looks like: a single letter takes one or two digits, more take as many."""
    parts = re.findall(r"([A-Za-z])(\1*)|([^A-Za-z])", layout)
    return "^" + "".join(
        re.escape(other) if other else f"[0-9]{{{1 + len(more)}}}" if more else "[0-9]{1,2}"
        for _, more, other in parts
    ) + "$"


def day_in_layout(c: Column, layout: str) -> Column:
    """The calendar day that ``c`` names in ``layout``, else null."""
    return let(F.trim(c, F.lit(WHITE_SPACE)), lambda t: _day(t, layout))


def _day(t: Column, layout: str) -> Column:
    parts = re.findall(r"([A-Za-z]+)|([^A-Za-z]+)", layout)
    names = [name for name, _ in parts if name]
    if not set(names) <= PARTS.keys() or sorted(name[0] for name in names if name[0] in "yMd") != ["M", "d", "y"]:
        return F.when(t.rlike(layout_pattern(layout)), F.to_date(F.try_to_timestamp(t, F.lit(layout))))
    pattern = "^" + "".join(PARTS[name] if name else re.escape(other) for name, other in parts) + r"\z"
    # A cast reads year, month and day in this order, many times faster than a parser that is given a layout.
    day = F.substring(t, 1, 10) if layout.startswith("yyyy-MM-dd") else F.regexp_replace(t, pattern, "${y}-${M}-${d}")
    return F.when(t.rlike(pattern), day.try_cast("date"))


def parse_feed_date(c: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> tuple[Column, Column]:
    """Return ``(day, bad)`` for a text column.

    ``day`` is the calendar day by the first layout that fits, or null;
    ``bad`` is true when the value is present and non-blank but is not a real
    day in any layout.
    """
    def judged(t: Column, day: Column) -> Column:
        return F.struct(day.alias("day"), (t.isNotNull() & (t != F.lit("")) & day.isNull()).alias("bad"))

    def first(t: Column) -> Column:
        return F.coalesce(*[_day(t, layout) for layout in layouts])

    simple = first(c)  # most dates have no space around them
    date = let(F.trim(c, F.lit(WHITE_SPACE)), lambda t: let(first(t), lambda day: judged(t, day)))
    return F.coalesce(simple, date["day"]), F.when(simple.isNotNull(), F.lit(False)).otherwise(date["bad"])
