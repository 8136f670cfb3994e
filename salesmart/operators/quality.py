"""Table-level data-quality checks for the stored warehouse.

Columnar storage enforces neither NOT NULL, declared lengths, uniqueness nor
references, so these checks find violations after the fact.  Every check
returns rows of ``(table_name, rule, column_name, row_key)`` where
``row_key`` is the offending row's own id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import too_long
from salesmart.model import DIMENSIONS, FACT_LOOKUPS, FACT_TABLE, PRODUCTS, CATEGORIES

Tables = Mapping[str, DataFrame]

# Required columns of the fact table besides its id.
FACT_REQUIRED = ("sale_date", "quantity", "total_price")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations(df: DataFrame, table: str, id_col: str, rule: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Explode ``(column, failing condition)`` pairs into violation rows in one pass."""
    arr = F.filter(
        F.array(*[F.when(cond, F.lit(col)) for col, cond in checks]), lambda x: x.isNotNull()
    )
    return df.select(F.col(id_col).cast("long").alias("row_key"), F.explode(arr).alias("column_name")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "column_name", "row_key"
    )


def check_not_null(t: Tables) -> DataFrame:
    """Missing required values; references may be null and are not listed."""
    parts = []
    for spec in DIMENSIONS:
        required = [spec.id_col] + [c.name for c in spec.columns if c.required]
        parts.append(_violations(t[spec.table], spec.table, spec.id_col, "not_null",
                                 [(c, F.col(c).isNull()) for c in required]))
    fact_req = ["sale_id", *FACT_REQUIRED]
    parts.append(_violations(t[FACT_TABLE], FACT_TABLE, "sale_id", "not_null",
                             [(c, F.col(c).isNull()) for c in fact_req]))
    return _union(parts)


def check_domain(t: Tables) -> DataFrame:
    """Stored text longer than its declared length, trailing spaces not counted."""
    parts = []
    for spec in DIMENSIONS:
        checks = [(c.name, too_long(F.col(c.name), c.length))
                  for c in spec.columns if c.kind == "text" and c.length is not None]
        parts.append(_violations(t[spec.table], spec.table, spec.id_col, "too_long", checks))
    return _union(parts)


def check_unique(t: Tables) -> DataFrame:
    """Rows whose non-null natural key (or own id) also occurs in another row."""
    parts = []
    for spec in DIMENSIONS:
        for cols, label in ((list(spec.key), ",".join(spec.key)), ([spec.id_col], spec.id_col)):
            df = t[spec.table]
            present = F.lit(True)
            for c in cols:
                present = present & F.col(c).isNotNull()
            keyed = df.where(present)
            repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            parts.append(
                keyed.join(repeated.select(*cols), cols, "left_semi").select(
                    F.lit(spec.table).alias("table_name"), F.lit("unique").alias("rule"),
                    F.lit(label).alias("column_name"), F.col(spec.id_col).cast("long").alias("row_key"),
                )
            )
    return _union(parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Non-null references that point to no parent id."""
    links = [(PRODUCTS.table, PRODUCTS.id_col, "category_id", CATEGORIES.table, CATEGORIES.id_col)]
    links += [(FACT_TABLE, "sale_id", id_col, spec.table, spec.id_col) for id_col, spec, _ in FACT_LOOKUPS]
    parts = []
    for child, child_id, ref, parent, parent_id in links:
        parents = t[parent].select(F.col(parent_id).alias(ref)).distinct()
        orphans = t[child].where(F.col(ref).isNotNull()).join(parents, ref, "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.lit(ref).alias("column_name"), F.col(child_id).cast("long").alias("row_key"),
        ))
    return _union(parts)


def data_quality_summary(t: Tables) -> DataFrame:
    """Violation counts and rates per (table, rule, column)."""
    violations = _union([check_not_null(t), check_domain(t), check_unique(t), check_foreign_keys(t)])
    counts = violations.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    sizes = _union([
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
        for name, df in t.items()
    ])
    return counts.join(sizes, "table_name").select(
        "table_name", "rule", "column_name", "violations", "table_rows",
        (F.col("violations") / F.col("table_rows")).cast("double").alias("violation_rate"),
    )
