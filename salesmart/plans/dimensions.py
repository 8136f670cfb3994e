"""Dimension builds from the staged feed.

Every dimension follows one chain, driven by its :class:`DimensionSpec`:

1. candidates: staged rows whose natural key is present;
2. assessment: each row's own columns are checked (required, length, number,
   range) and converted to the table's types;
3. winners: the first rule-abiding candidate per exact natural key, as a
   whole row (later rows never update it);
4. ids: 1, 2, ... in feed order of the winning rows, after an optional start.

The assessment is also what the quarantine reports, so a quarantined row can
never win a key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import NumberStatus, to_decimal, to_int
from salesmart.functions.text import too_long
from salesmart.model import (
    CATEGORIES,
    PETS,
    PRODUCTS,
    SRC_FILE,
    SRC_ROW,
    DimensionSpec,
)
from salesmart.operators.ordering import assign_ids, first_per_key
from salesmart.plans.staging import DAY_COLUMNS

PRODUCT_NUMBER_REASONS = (
    ("price", "product_price"),
    ("weight", "product_weight"),
    ("rating", "product_rating"),
)


def _violation(column: str, rule: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _typed_and_checked(spec: DimensionSpec) -> tuple[list[Column], list[tuple[str, str, Column]]]:
    """The table's columns of a staged row, and each ``(column_name, rule, broken)`` that is checked."""
    values, checks = [], []
    for col in spec.columns:
        if col.source is None:
            continue
        src = F.col(col.source)
        if col.kind == "text":
            values.append(src.alias(col.name))
            if col.required:
                checks.append((col.name, "required", src.isNull()))
            checks.append((col.name, "length", too_long(src, col.length)))
        elif col.kind in ("int", "decimal"):
            value, status = to_int(src) if col.kind == "int" else to_decimal(src, col.precision, col.scale)
            values.append(value.alias(col.name))
            checks.append((col.name, "number", status == NumberStatus.NOT_NUMBER))
            checks.append((col.name, "range", status == NumberStatus.OUT_OF_RANGE))
            if spec is PRODUCTS and col.name == "reviews":
                checks.append((col.name, "required", status == NumberStatus.MISSING))
        elif col.kind == "date":
            values.append(F.col(DAY_COLUMNS[col.source]).alias(col.name))
    return values, checks


def breaks_rule(spec: DimensionSpec) -> Column:
    """Whether a staged row breaks any rule of a dimension, which takes far less time than to list them."""
    return reduce(or_, (broken for _, _, broken in _typed_and_checked(spec)[1]))


def violations(spec: DimensionSpec) -> Column:
    """The ``(column_name, rule)`` pairs that a staged row breaks for a dimension."""
    return F.filter(F.array(*[_violation(*check) for check in _typed_and_checked(spec)[1]]), lambda v: v.isNotNull())


def assess(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per staged row: typed table columns, ``_candidate`` and ``_valid``.

    ``_candidate`` says the row's natural key is present, ``_valid`` that the
    row breaks no rule of this table.
    """
    values, _ = _typed_and_checked(spec)
    candidate = F.lit(True)
    for k in spec.key_sources:
        candidate = candidate & F.col(k).isNotNull()
    extra = [F.col("product_category")] if spec is PRODUCTS else []
    return staged.select(
        SRC_FILE, SRC_ROW, *values, *extra,
        candidate.alias("_candidate"), (~breaks_rule(spec)).alias("_valid"),
    )


def _value_names(spec: DimensionSpec) -> list[str]:
    return [c.name for c in spec.columns if c.source is not None and c.name not in spec.key]


def _firsts(keyed: DataFrame, keys: list[str], values: list[str], valid: Column) -> DataFrame:
    """Per key: the first valid row's position and values, or nulls when no row is valid.

    One aggregate serves both the winners and the keys rejected because
    every candidate broke a rule; it is combined map-side like any other.
    """
    first = F.min(F.when(valid, F.struct(F.col(SRC_FILE), F.col(SRC_ROW), *[F.col(v) for v in values])))
    agg = keyed.groupBy(*keys).agg(first.alias("_first"))
    return agg.select(
        *keys,
        F.col(f"_first.{SRC_FILE}").alias(SRC_FILE),
        F.col(f"_first.{SRC_ROW}").alias(SRC_ROW),
        *[F.col(f"_first.{v}").alias(v) for v in values],
    )


def dimension_firsts(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every present natural key with its winning row, or null position if it has none."""
    if spec is CATEGORIES:
        names = staged.where(F.col("product_category").isNotNull()).select(
            SRC_FILE, SRC_ROW, F.col("product_category").alias("category_name")
        )
        valid = ~too_long(F.col("category_name"), CATEGORIES.columns[0].length)
        return _firsts(names, ["category_name"], [], valid)
    assessed = assess(staged, spec).where(F.col("_candidate"))
    values = [] if spec is PETS else _value_names(spec)
    if spec is PRODUCTS:
        values = values + ["product_category"]
    return _firsts(assessed, list(spec.key), values, F.col("_valid"))


def winners_of(firsts: DataFrame) -> DataFrame:
    return firsts.where(F.col(SRC_FILE).isNotNull())


def rejected_of(firsts: DataFrame, spec: DimensionSpec) -> DataFrame:
    return firsts.where(F.col(SRC_FILE).isNull()).select(*spec.key)


def dimension_winners(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First rule-abiding candidate per exact natural key, with its feed position."""
    return winners_of(dimension_firsts(staged, spec))


def distinct_categories(staged: DataFrame) -> DataFrame:
    """Every distinct category name with ``first_seen`` = 1, 2, ... in feed order."""
    names = staged.where(F.col("product_category").isNotNull()).select(
        SRC_FILE, SRC_ROW, F.col("product_category").alias("category_name")
    )
    firsts = first_per_key(names, ["category_name"], [])
    return assign_ids(firsts, "first_seen").select("category_name", "first_seen")


def winners(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Winning rows of any dimension, keyed by its natural key, with feed position."""
    return dimension_winners(staged, spec)


def number_members(win: DataFrame, spec: DimensionSpec, start: int | Column = 0) -> DataFrame:
    """Give winners ids ``start`` + 1, 2, ... in feed order."""
    return assign_ids(win, spec.id_col, start)


def attach_category(products: DataFrame, category_keys: DataFrame) -> DataFrame:
    """Resolve each product's own category text to an id; a miss gives null.

    ``category_keys`` holds ``category_name`` and ``category_id`` with one id
    per name (the lowest wins
    when a name is stored twice).
    """
    keys = category_keys.groupBy(F.col("category_name").alias("product_category")).agg(
        F.min("category_id").alias("category_id")
    )
    return products.join(keys, "product_category", "left")


def to_table(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Select the table's columns in order, typed as the table declares."""
    schema = spec.schema()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def build_dimension(staged: DataFrame, spec: DimensionSpec, categories: DataFrame | None = None) -> DataFrame:
    """The dimension table a load into an empty warehouse writes.

    Products need the categories built by the same load to attach their
    ``category_id``.
    """
    members = number_members(winners(staged, spec), spec)
    if spec is PRODUCTS:
        if categories is None:
            categories = build_dimension(staged, CATEGORIES)
        members = attach_category(members, categories)
    return to_table(members, spec)


def product_rejects(staged: DataFrame) -> DataFrame:
    """Rows whose product numbers cannot be converted, with the first reason.

    Order of reasons: price, weight, rating, reviews_missing, reviews.
    Out-of-range values are not listed here.
    """
    rows = staged.where(F.col("product_name").isNotNull())
    checks = []
    for reason, src in PRODUCT_NUMBER_REASONS:
        _, status = to_decimal(F.col(src), 10, 2)
        checks.append((reason, status == NumberStatus.NOT_NUMBER))
    _, reviews = to_int(F.col("product_reviews"))
    checks.append(("reviews_missing", reviews == NumberStatus.MISSING))
    checks.append(("reviews", reviews == NumberStatus.NOT_NUMBER))
    reason = None
    for name, cond in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return rows.select(SRC_FILE, SRC_ROW, "product_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
