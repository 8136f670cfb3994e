"""Sales deduplication and the sales fact build.

A sale is identified by thirteen feed fields (see ``IDENTITY_COLUMNS``): its
day, the customer, seller, product and store keys, the pet pair, quantity
and total, and the seller's other attributes.  Quantity and total compare
as converted values when they convert, else as their text.  The first row of
each identity in feed order is its occurrence; the fact holds one row per
occurrence whose five dimension keys resolve and whose measures are valid.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import NumberStatus
from salesmart.model import FACT_COLUMNS, FACT_LOOKUPS, FACT_SCHEMA, MONTH, SRC_FILE, SRC_ROW
from salesmart.operators.ordering import assign_ids, first_per_key

IDENTITY_COLUMNS: tuple[str, ...] = (
    "sale_day", "customer_email", "seller_email", "product_name", "store_email",
    "customer_pet_type", "customer_pet_breed", "_qty_value", "_qty_text",
    "_total_value", "_total_text", "seller_first_name", "seller_last_name",
    "seller_country", "seller_postal_code",
)

OCCURRENCE_VALUES: tuple[str, ...] = (
    "quantity", "quantity_status", "total_price", "total_status", "product_category",
)

REJECT_REASONS: tuple[str, ...] = (
    "missing_customer", "missing_seller", "missing_product", "missing_store", "missing_pet",
    "bad_date", "bad_quantity", "bad_total",
)


def with_identity(staged: DataFrame) -> DataFrame:
    """Add the identity columns that compare measures by value when they convert."""
    ok_q = F.col("quantity_status") == NumberStatus.OK
    ok_t = F.col("total_status") == NumberStatus.OK
    return staged.select(
        "*",
        F.when(ok_q, F.col("quantity")).alias("_qty_value"),
        F.when(~ok_q, F.col("sale_quantity")).alias("_qty_text"),
        F.when(ok_t, F.col("total_price")).alias("_total_value"),
        F.when(~ok_t, F.col("sale_total_price")).alias("_total_text"),
    )


def sale_occurrences(staged: DataFrame, extra_aggs: tuple[Column, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct sale: identity, first ``src_file``/``src_row``, ``copies``.

    With ``within``, sales are distinct among the rows that are equal in those columns.

    The aggregate is combined map-side, so repeated sales shrink before the
    shuffle.
    """
    keyed = with_identity(staged)
    return first_per_key(
        keyed,
        [*IDENTITY_COLUMNS, *within],
        list(OCCURRENCE_VALUES),
        (F.count(F.lit(1)).alias("copies"),) + tuple(extra_aggs),
    )


def distinct_sales(staged: DataFrame) -> DataFrame:
    """Distinct sales with first position, copies and a few of the first row's fields."""
    occ = sale_occurrences(staged)
    return occ.select(
        SRC_FILE, SRC_ROW, "copies", "customer_email", "product_name",
        F.col("sale_day").alias("sale_date"),
    )


def key_map(dim: DataFrame, id_col: str, key: tuple[str, ...], sources: tuple[str, ...]) -> DataFrame:
    """Natural key (renamed to feed columns) to the lowest id stored under it."""
    return dim.groupBy(*[F.col(k).alias(s) for k, s in zip(key, sources)]).agg(
        F.min(id_col).alias(id_col)
    )


def resolve_sales(occurrences: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each occurrence to the five dimensions and classify it.

    ``keys`` maps a dimension table name to its :func:`key_map`.  Given as
    stored tables, their shuffles lie directly under the joins, where adaptive
    execution splits the partition of a hot product.  Adds the five ids, ``reason`` (first failure, null when the
    sale is stored) and ``key_value`` (failing key text for lookup misses).
    """
    out = occurrences.drop("_qty_value", "_total_value", "product_category")
    for id_col, spec, sources in FACT_LOOKUPS:
        out = out.join(keys[spec.table], list(sources), "left")
    checks = []
    for (id_col, spec, sources), reason in zip(FACT_LOOKUPS, REJECT_REASONS):
        if len(sources) == 1:
            text = F.col(sources[0])
        else:
            text = F.concat_ws("|", *[F.coalesce(F.col(s), F.lit("")) for s in sources])
        checks.append((F.col(id_col).isNull(), reason, text))
    checks.append((F.col("sale_day").isNull(), "bad_date", F.lit(None).cast("string")))
    checks.append((F.col("quantity_status") != NumberStatus.OK, "bad_quantity", F.lit(None).cast("string")))
    checks.append((F.col("total_status") != NumberStatus.OK, "bad_total", F.lit(None).cast("string")))
    reason, key_value = None, None
    for cond, name, text in checks:
        if reason is None:
            reason, key_value = F.when(cond, F.lit(name)), F.when(cond, text)
        else:
            reason, key_value = reason.when(cond, F.lit(name)), key_value.when(cond, text)
    return out.withColumn("reason", reason).withColumn("key_value", key_value)


def sale_rejects(resolved: DataFrame) -> DataFrame:
    """Occurrences that cannot be stored, with their first reason."""
    return resolved.where(F.col("reason").isNotNull()).select(
        SRC_FILE, SRC_ROW, "reason", "key_value"
    )


def stored_sales(resolved: DataFrame) -> DataFrame:
    """Resolved occurrences as fact rows without ids, keeping feed position."""
    return resolved.where(F.col("reason").isNull()).select(
        SRC_FILE, SRC_ROW,
        F.col("sale_day").alias("sale_date"),
        "customer_id", "seller_id", "product_id", "store_id", "pet_id",
        "quantity", "total_price",
    )


def with_stored(sales: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Add ``stored``: whether a stored fact equals the sale in all but its id, null equal to null.

    If ``stored_facts`` have their month of sale, only the months of the
    incoming sales are read.
    """
    if MONTH in stored_facts.columns:
        months = [r[0] for r in sales.select(F.date_format("sale_date", "yyyy-MM")).distinct().collect()]
        stored_facts = stored_facts.where(F.col(MONTH).isin(months))
    measures = [c for c in FACT_COLUMNS if c != "sale_id"]
    seen = stored_facts.select(*[F.col(c).alias(f"_seen_{c}") for c in measures]).distinct().withColumn("stored", F.lit(True))
    equal = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in measures))
    joined = sales.join(seen, equal, "left").drop(*(f"_seen_{c}" for c in measures))
    return joined.withColumn("stored", F.coalesce("stored", F.lit(False)))


def number_facts(sales: DataFrame, start: int | Column = 0) -> DataFrame:
    """Give fact rows ``sale_id`` = ``start`` + 1, 2, ... in feed order, typed as the table."""
    numbered = assign_ids(sales, "sale_id", start)
    return numbered.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )
