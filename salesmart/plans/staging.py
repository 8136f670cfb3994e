"""Screening and cleaning of the delivered feed.

Screening decides per file whether it can be loaded: a file whose header
lacks a loader column, that has a line with more fields than its header, or
that holds a date in none of the accepted layouts, is skipped whole.  Staging keeps the rows of usable files, turns missing
tokens into nulls, parses the three dates and converts the two sale measures
once, so every build reads the same cleaned rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_feed_date
from salesmart.functions.missing import normalize_missing
from salesmart.functions.numbers import to_decimal, to_int
from salesmart.model import DATE_COLUMNS, LOADER_COLUMNS, SRC_FILE, SRC_ROW
from salesmart.sources.feed import Feed

# Parsed date column names in staged rows.
DAY_COLUMNS = {
    "product_release_date": "release_day",
    "product_expiry_date": "expiry_day",
    "sale_date": "sale_day",
}


def parse_dates(rows: DataFrame) -> DataFrame:
    """Feed rows with ``src_file``, ``src_row``, the three dates as days and ``bad``."""
    days, bads = [], []
    for c in DATE_COLUMNS:
        day, bad = parse_feed_date(F.col(c))
        days.append(day.alias(c))
        bads.append(bad)
    bad_any = bads[0]
    for b in bads[1:]:
        bad_any = bad_any | b
    return rows.select(SRC_FILE, SRC_ROW, *days, bad_any.alias("bad"))


def normalized_dates(rows: DataFrame) -> DataFrame:
    """The date rules applied after missing tokens become nulls."""
    return parse_dates(normalize_missing(rows, DATE_COLUMNS))


def screen_feed_files(feed: Feed, cleaned: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per delivered file: ``file_name``, ``usable``, ``reason``, ``rows``.

    ``reason`` is ``missing_column:<name>`` for the first absent loader column
    in code-point order, else ``malformed_line`` when a CSV line has more fields
    than the header (its values may be shifted), else ``bad_date`` when a row
    has an unparseable date.
    ``cleaned`` (the output of :func:`clean_rows` over all rows) saves
    parsing the dates a second time.  ``keep`` names columns of ``feed.files``
    to return as well.
    """
    required = F.array(*[F.lit(c) for c in sorted(LOADER_COLUMNS)])
    missing = F.array_except(required, F.col("header"))
    missing_first = F.element_at(F.array_sort(missing), 1)
    dated = cleaned.select(SRC_FILE, F.col("date_bad").alias("bad")) if cleaned is not None \
        else normalized_dates(feed.rows)
    per_file = (
        dated
        .groupBy(SRC_FILE)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("bad").cast("int")).alias("_bad"))
    )
    joined = feed.files.join(
        per_file, feed.files["file_name"] == per_file[SRC_FILE], "left"
    )
    # A stored copy of a feed has no lines, so none of them is malformed.
    malformed = F.col("malformed_lines") > 0 if "malformed_lines" in feed.files.columns else F.lit(False)
    reason = (
        F.when(F.size(missing) > 0, F.concat(F.lit("missing_column:"), missing_first))
        .when(malformed, F.lit("malformed_line"))
        .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit("bad_date"))
    )
    return joined.select(
        "file_name",
        reason.isNull().alias("usable"),
        reason.alias("reason"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        *keep,
    )


def screen_malformed_files(files: DataFrame) -> DataFrame:
    """Per scanned CSV file: its data lines, those with too many fields, and the lines left to load.

    One malformed line makes the whole file unusable, since nothing tells
    which of its values moved.
    """
    return files.select(
        "file_name", "data_lines", "malformed_lines", "first_malformed",
        F.when(F.col("malformed_lines") > 0, F.lit(0).cast("long")).otherwise(F.col("data_lines")).alias("loaded_rows"),
    )


def usable_rows(rows: DataFrame, screen: DataFrame) -> DataFrame:
    """Rows of usable files only (the screen has one small row per file)."""
    usable = screen.where("usable").select(F.col("file_name").alias(SRC_FILE))
    return rows.join(usable, SRC_FILE, "left_semi")


def clean_rows(rows: DataFrame) -> DataFrame:
    """Missing tokens to nulls; add parsed days and converted sale measures."""
    norm = normalize_missing(rows)
    extra, bads = [], []
    for c, day_name in DAY_COLUMNS.items():
        day, bad = parse_feed_date(F.col(c))
        extra.append(day.alias(day_name))
        bads.append(bad)
    extra.append((bads[0] | bads[1] | bads[2]).alias("date_bad"))
    qty, qty_status = to_int(F.col("sale_quantity"))
    total, total_status = to_decimal(F.col("sale_total_price"), 10, 2)
    extra += [
        qty.alias("quantity"),
        qty_status.alias("quantity_status"),
        total.alias("total_price"),
        total_status.alias("total_status"),
    ]
    return norm.select("*", *extra)


def stage_feed(
    feed: Feed, screen: DataFrame | None = None, cleaned: DataFrame | None = None
) -> DataFrame:
    """Cleaned rows of usable files: the input of every dimension and fact build."""
    if cleaned is None:
        cleaned = clean_rows(feed.rows)
    if screen is None:
        screen = screen_feed_files(feed, cleaned)
    return usable_rows(cleaned, screen)
