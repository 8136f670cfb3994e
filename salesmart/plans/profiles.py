"""Feed profiles and diagnostics: what the load will keep, drop or silently choose.

All functions take the feed (or its cleaned rows) and return lazy
DataFrames.  Wide per-column profiles unpivot the rows once and aggregate
by column, so every column is profiled in the same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import WHITE_SPACE
from salesmart.functions.dates import day_in_layout
from salesmart.functions.missing import normalize_missing
from salesmart.model import DATE_COLUMNS, FEED_COLUMN_LIMITS, LOADER_COLUMNS, PRODUCTS, SRC_FILE, SRC_ROW
from salesmart.plans import dimensions as dims
from salesmart.plans.facts import IDENTITY_COLUMNS, sale_occurrences, with_identity
from salesmart.plans.staging import DAY_COLUMNS, clean_rows
from salesmart.sources.feed import Feed

# Product columns and supplier columns of one staged product row.
PRODUCT_STAGING_COLUMNS = tuple(c for c in LOADER_COLUMNS if c.startswith("product_"))
SUPPLIER_STAGING_COLUMNS = tuple(c for c in LOADER_COLUMNS if c.startswith("supplier_"))

# Entities whose staged projections the loader reports, with their columns.
STAGING_ENTITIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("customers", tuple(c for c in LOADER_COLUMNS if c.startswith("customer_") and "pet" not in c)),
    ("pets", ("customer_pet_type", "customer_pet_breed")),
    ("products", PRODUCT_STAGING_COLUMNS + SUPPLIER_STAGING_COLUMNS),
    ("stores", tuple(c for c in LOADER_COLUMNS if c.startswith("store_"))),
    ("sellers", tuple(c for c in LOADER_COLUMNS if c.startswith("seller_"))),
)

# Entities, natural keys and the attributes compared by the key-conflict report.
CONFLICT_ENTITIES: tuple[tuple[str, str, tuple[str, ...], bool], ...] = (
    ("customer", "customer_email",
     ("customer_first_name", "customer_last_name", "customer_age", "customer_country",
      "customer_postal_code"), True),
    ("seller", "seller_email",
     ("seller_first_name", "seller_last_name", "seller_country", "seller_postal_code"), True),
    ("supplier", "supplier_email",
     ("supplier_name", "supplier_contact", "supplier_phone", "supplier_address",
      "supplier_city", "supplier_country"), True),
    ("store", "store_email",
     ("store_name", "store_location", "store_city", "store_state", "store_country",
      "store_phone"), True),
    ("product", "product_name",
     ("product_category", "product_price", "product_brand", "supplier_email"), False),
)

# Loader columns whose target is not bounded text; their too_long count is 0.
_UNBOUNDED = {"product_description"}


def _day_or_text(c: str) -> F.Column:
    """Date columns compare as calendar days, other columns as exact text."""
    if c in DAY_COLUMNS:
        return F.col(DAY_COLUMNS[c]).alias(c)
    return F.col(c)


def staging_counts(staged: DataFrame) -> DataFrame:
    """Distinct staged rows of each entity the feed is split into."""
    entities = [*((name, [_day_or_text(c) for c in cols]) for name, cols in STAGING_ENTITIES), ("sales", [F.col(c) for c in IDENTITY_COLUMNS])]
    # Of each row only a digest per entity is shuffled; a missing value has no field in the text behind it.
    digests = [F.struct(F.lit(name).alias("entity"), F.sha2(F.to_json(F.struct(*cols)), 256).alias("digest")) for name, cols in entities]
    rows = with_identity(staged).select(F.inline(F.array(*digests))).distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("found"))
    names = staged.sparkSession.createDataFrame([(name,) for name, _ in entities], "entity string")
    return names.join(rows, "entity", "left").select("entity", F.coalesce("found", F.lit(0)).cast("long").alias("row_count"))


def duplicate_sales(staged: DataFrame) -> DataFrame:
    """Sales delivered more than once, with their first position and spread over files."""
    occ = sale_occurrences(
        staged,
        (F.countDistinct(SRC_FILE).alias("files"), F.max(SRC_FILE).alias("last_file")),
    )
    return occ.where(F.col("copies") >= 2).select(
        SRC_FILE, SRC_ROW, "copies", F.col("files").cast("long"), "last_file"
    )


def product_category_conflicts(staged: DataFrame) -> DataFrame:
    """Products whose rows name several categories, with the category the load keeps."""
    rows = staged.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull())
    kept = dims.dimension_winners(staged, PRODUCTS).select(
        "product_name", F.col("product_category").alias("kept_category")
    )
    per = rows.groupBy("product_name", "product_category").agg(F.count(F.lit(1)).alias("_n"))
    joined = per.join(kept, "product_name", "left")
    differs = F.col("kept_category").isNull() | (F.col("product_category") != F.col("kept_category"))
    out = joined.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("categories"),
        F.first("kept_category", ignorenulls=True).alias("kept_category"),
        F.sum(F.when(differs, F.col("_n")).otherwise(F.lit(0))).alias("rows_elsewhere"),
    )
    return out.where(F.col("categories") >= 2).select(
        "product_name", "categories", "kept_category", F.col("rows_elsewhere").cast("long")
    )


def email_case_variants(staged: DataFrame) -> DataFrame:
    """E-mails that differ only by case or surrounding white space."""
    rows = staged.where(F.col("customer_email").isNotNull())
    folded = F.lower(F.trim(F.col("customer_email"), F.lit(WHITE_SPACE)))
    per = rows.groupBy(folded.alias("folded_email"), "customer_email").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = per.groupBy("folded_email").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("customer_email")).alias("spellings"),
        F.sum("_n").alias("rows"),
    )
    return out.where(F.col("variants") >= 2)


def _utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_sales_by_file(staged: DataFrame, files: DataFrame, screen: DataFrame) -> DataFrame:
    """Per usable file: rows, dated rows, rows over a year older than arrival, oldest sale."""
    usable = screen.where("usable").select("file_name")
    arrival = files.join(usable, "file_name", "left_semi").select(
        "file_name", _utc_day(F.col("arrived_at")).alias("arrival_day")
    )
    day_of = arrival.select(F.col("file_name").alias(SRC_FILE), "arrival_day")
    rows = staged.select(SRC_FILE, "sale_day").join(day_of, SRC_FILE)
    late = F.col("sale_day").isNotNull() & (F.datediff("arrival_day", "sale_day") > 365)
    per = rows.groupBy(F.col(SRC_FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("sale_day").alias("dated_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.min("sale_day").alias("oldest_sale_date"),
    )
    z = F.lit(0).cast("long")
    return arrival.join(per, "file_name", "left").select(
        "file_name", "arrival_day", F.coalesce("rows", z).alias("rows"),
        F.coalesce("dated_rows", z).alias("dated_rows"), F.coalesce("late_rows", z).alias("late_rows"),
        "oldest_sale_date",
    )


def supplier_product_counts(staged: DataFrame) -> DataFrame:
    """Per supplier e-mail: distinct products, rows and the name on its first row."""
    rows = staged.where(F.col("supplier_email").isNotNull())
    first = F.min(F.struct(SRC_FILE, SRC_ROW, "supplier_name"))
    return rows.groupBy("supplier_email").agg(
        first.alias("_first"),
        F.countDistinct("product_name").alias("products"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "supplier_email", F.col("_first.supplier_name").alias("first_name"),
        F.col("products").cast("long"), "rows",
    )


def feed_file_profile(feed: Feed) -> DataFrame:
    """Per delivered file: rows, missing cells, distinct customers and sale-date span."""
    cleaned = clean_rows(feed.rows)
    nulls = sum(F.col(c).isNull().cast("long") for c in LOADER_COLUMNS)
    per = cleaned.groupBy(SRC_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nulls).alias("missing_cells"),
        F.countDistinct("customer_email").alias("distinct_customers"),
        F.min("sale_day").alias("min_sale_date"),
        F.max("sale_day").alias("max_sale_date"),
    )
    files = feed.files.select("file_name", "arrived_at")
    out = files.join(per, files["file_name"] == per[SRC_FILE], "left")
    return out.select(
        "file_name", "arrived_at",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce("distinct_customers", F.lit(0)).cast("long").alias("distinct_customers"),
        "min_sale_date", "max_sale_date",
    )


def feed_column_profile(usable: DataFrame) -> DataFrame:
    """Per loader column over usable rows: missing, distinct values, longest, too long."""
    norm = normalize_missing(usable.select(*LOADER_COLUMNS))
    long_rows = norm.unpivot([], list(LOADER_COLUMNS), "column_name", "value")
    limits = F.create_map(*[
        x for c in LOADER_COLUMNS
        if FEED_COLUMN_LIMITS.get(c) is not None and c not in _UNBOUNDED
        for x in (F.lit(c), F.lit(FEED_COLUMN_LIMITS[c]))
    ])
    limit = F.element_at(limits, F.col("column_name"))
    over = F.coalesce(F.length(F.rtrim("value")) > limit, F.lit(False))
    per_value = long_rows.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.max(over.cast("int")).alias("_over")
    )
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("missing"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
        F.sum(F.when(F.col("_over") == 1, F.col("_n")).otherwise(0)).cast("long").alias("too_long"),
    )


def key_conflicts(staged: DataFrame) -> DataFrame:
    """Natural keys whose rows disagree on an attribute, with the value the first row gives.

    Rows are placed in feed order by one number, so that equal values are
    merged in a hash table; a place of text would have all cells sorted first.
    """
    names, cells = [], []
    for entity, key, columns, strip in CONFLICT_ENTITIES:
        prefix = key.split("_")[0] + "_"
        for c in columns:
            cells.append(F.struct(F.lit(len(names)).alias("cell"), F.col(key).alias("natural_key"), F.col(c).alias("value")))
            names.append((entity, c[len(prefix):] if strip and c.startswith(prefix) else c))
    # One row per file.
    files = staged.select(SRC_FILE).distinct().select(SRC_FILE, F.row_number().over(Window.orderBy(SRC_FILE)).cast("long").alias("_rank"))
    place = F.shiftleft("_rank", 40) + F.col(SRC_ROW)
    rows = staged.join(F.broadcast(files), SRC_FILE).select(place.alias("_place"), F.inline(F.array(*cells))).where(F.col("natural_key").isNotNull())
    values = rows.groupBy("cell", "natural_key", "value").agg(F.min("_place").alias("_place"))
    out = values.groupBy("cell", "natural_key").agg(
        F.count("value").alias("distinct_values"), F.min(F.struct("_place", "value")).alias("_first"))
    named = lambda part: F.get(F.array(*[F.lit(n[part]) for n in names]), F.col("cell"))
    return out.where(F.col("distinct_values") > 1).select(
        named(0).alias("entity"), "natural_key", named(1).alias("column_name"), "distinct_values",
        F.col("_first.value").alias("first_value"),
    )


def supplier_scorecard(staged: DataFrame, lineage: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per supplier named in the feed: products, rows, stored sales, their revenue and rejected rows.

    ``lineage`` and ``rejects`` are the ``sale_lineage`` and ``quarantine``
    tables of the load; a repeated sale counts for the supplier of its first row.
    """
    fate = (
        lineage.where(F.col("reason").isNull()).select(SRC_FILE, SRC_ROW, F.lit(1).alias("_stored"), F.lit(0).alias("_rejected"))
        .unionByName(rejects.select(SRC_FILE, SRC_ROW, F.lit(0).alias("_stored"), F.lit(1).alias("_rejected")))
        .groupBy(SRC_FILE, SRC_ROW).agg(F.max("_stored").alias("_stored"), F.max("_rejected").alias("_rejected"))
    )
    rows = staged.where(F.col("supplier_email").isNotNull()).select(
        SRC_FILE, SRC_ROW, "supplier_email", "product_name", "total_price")
    # Grouping by product first lets a supplier's distinct products be counted without a second shuffle of its rows.
    per_product = rows.join(fate, [SRC_FILE, SRC_ROW], "left").groupBy("supplier_email", "product_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_stored").alias("_s"), F.sum("_rejected").alias("_x"),
        F.sum(F.when(F.col("_stored") == 1, F.col("total_price"))).alias("_r"),
    )
    zero = F.lit(0).cast("long")
    return per_product.groupBy("supplier_email").agg(
        F.count("product_name").alias("products"),
        F.sum("_n").alias("feed_rows"),
        F.coalesce(F.sum("_s"), zero).alias("sale_count"),
        F.coalesce(F.sum("_r"), zero).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("_x"), zero).alias("rejected_rows"),
    ).withColumn("rejected_share", F.col("rejected_rows") / F.col("feed_rows"))


def date_layouts(feed: Feed, layouts: Sequence[str]) -> DataFrame:
    """Per file and date column, the layout that most values fit, and how the others read.

    The earlier of ``layouts`` wins a tie.  A value that doesn't fit the
    prevailing layout is read by the first that it fits.  All layouts are
    tried in one pass; the prevailing one is chosen from the counts.
    """
    cells = normalize_missing(feed.rows.select(SRC_FILE, *DATE_COLUMNS), DATE_COLUMNS).select(
        SRC_FILE, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DATE_COLUMNS])).alias("_c"),
    ).select(SRC_FILE, "_c.*").where(F.trim("value") != "")
    days = [F.col(f"_d{i}") for i in range(len(layouts))]
    read = cells.select(SRC_FILE, "column_name", *[
        day_in_layout(F.col("value"), layout).alias(f"_d{i}") for i, layout in enumerate(layouts)])
    any_day = F.coalesce(*days)
    per = read.groupBy(SRC_FILE, "column_name").agg(
        F.count(F.lit(1)).alias("date_values"), F.count(any_day).alias("_read"),
        F.array(*[
            F.struct(F.count(d).alias("fits"), (-F.lit(i)).alias("order"), F.lit(layout).alias("layout"),
                     F.min(F.coalesce(d, any_day)).alias("first_day"), F.max(F.coalesce(d, any_day)).alias("last_day"))
            for i, (d, layout) in enumerate(zip(days, layouts))]).alias("_by"),
    ).withColumn("_best", F.array_max("_by"))
    fits = F.col("_best.fits")
    wanted = feed.files.select(F.col("file_name"), F.explode(F.array(*map(F.lit, DATE_COLUMNS))).alias("column_name"))
    zero = F.lit(0).cast("long")
    return wanted.join(per.withColumnRenamed(SRC_FILE, "file_name"), ["file_name", "column_name"], "left").select(
        "file_name", "column_name",
        F.coalesce("date_values", zero).alias("date_values"),
        F.when(fits > 0, F.col("_best.layout")).alias("layout"),
        F.coalesce((fits > 0) & (F.size(F.filter("_by", lambda b: b["fits"] == F.col("_best.fits"))) > 1), F.lit(False)).alias("ambiguous"),
        F.coalesce(F.col("_read") - fits, zero).alias("other_values"),
        F.coalesce(F.col("date_values") - F.col("_read"), zero).alias("bad_values"),
        "_best.first_day", "_best.last_day",
    )
