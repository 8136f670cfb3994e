"""Feed layout and warehouse table specifications.

The warehouse is a snowflake schema: seven dimensions and one sales fact.
Each dimension is described by a :class:`DimensionSpec` that says which feed
columns feed it, how long its text may be, which columns are required and
what its natural key is.  Every loader, check and report is driven by these
specs, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns the loader reads from every feed file, in the order reports list them.
LOADER_COLUMNS: tuple[str, ...] = (
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code", "product_name", "product_category", "product_price",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email", "sale_date", "sale_quantity", "sale_total_price",
)

# Source-order columns: feed order is file name in code-point order, then line.
SRC_FILE = "src_file"
SRC_ROW = "src_row"

# Text a CSV reader treats as a missing value (exact, case-sensitive match).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Feed date columns and the text layouts they may use.
DATE_COLUMNS: tuple[str, ...] = ("product_release_date", "product_expiry_date", "sale_date")

FEED_SCHEMA = StructType(
    [StructField(SRC_FILE, StringType(), False), StructField(SRC_ROW, LongType(), False)]
    + [StructField(c, StringType(), True) for c in LOADER_COLUMNS]
)


@dataclass(frozen=True)
class Column:
    """One warehouse column fed from one feed column."""

    name: str
    source: str | None
    kind: str = "text"  # text | int | decimal | date
    length: int | None = None  # maximum characters for text, trailing spaces not counted
    required: bool = False
    precision: int | None = None
    scale: int | None = None

    def spark_type(self):
        if self.kind == "text":
            return StringType()
        if self.kind == "int":
            return IntegerType()
        if self.kind == "decimal":
            return DecimalType(self.precision, self.scale)
        if self.kind == "date":
            return DateType()
        return LongType()


@dataclass(frozen=True)
class DimensionSpec:
    """Declarative description of one dimension table."""

    table: str
    id_col: str
    key: tuple[str, ...]
    columns: tuple[Column, ...]
    label: str

    @property
    def key_sources(self) -> tuple[str, ...]:
        by_name = {c.name: c.source for c in self.columns}
        return tuple(by_name[k] for k in self.key)

    def schema(self) -> StructType:
        return StructType(
            [StructField(self.id_col, LongType(), False)]
            + [StructField(c.name, c.spark_type(), True) for c in self.columns]
        )


def _text(name, source, length=None, required=False):
    return Column(name, source, "text", length, required)


CATEGORIES = DimensionSpec(
    "dim_product_categories", "category_id", ("category_name",),
    (_text("category_name", "product_category", 100, True),), "product_categories",
)

CUSTOMERS = DimensionSpec(
    "dim_customers", "customer_id", ("email",),
    (
        _text("first_name", "customer_first_name", 50, True),
        _text("last_name", "customer_last_name", 50, True),
        Column("age", "customer_age", "int"),
        _text("email", "customer_email", 100, True),
        _text("country", "customer_country", 100),
        _text("postal_code", "customer_postal_code", 20),
    ),
    "customers",
)

SELLERS = DimensionSpec(
    "dim_sellers", "seller_id", ("email",),
    (
        _text("first_name", "seller_first_name", 50, True),
        _text("last_name", "seller_last_name", 50, True),
        _text("email", "seller_email", 100, True),
        _text("country", "seller_country", 100),
        _text("postal_code", "seller_postal_code", 20),
    ),
    "sellers",
)

SUPPLIERS = DimensionSpec(
    "dim_suppliers", "supplier_id", ("email",),
    (
        _text("supplier_name", "supplier_name", 100, True),
        _text("contact_name", "supplier_contact", 100),
        _text("email", "supplier_email", 100, True),
        _text("phone", "supplier_phone", 20),
        _text("address", "supplier_address", 200),
        _text("city", "supplier_city", 100),
        _text("country", "supplier_country", 100),
    ),
    "suppliers",
)

STORES = DimensionSpec(
    "dim_stores", "store_id", ("email",),
    (
        _text("store_name", "store_name", 100, True),
        _text("location", "store_location", 200),
        _text("city", "store_city", 100),
        _text("state", "store_state", 100),
        _text("country", "store_country", 100),
        _text("phone", "store_phone", 20),
        _text("email", "store_email", 100, True),
    ),
    "stores",
)

PETS = DimensionSpec(
    "dim_pets", "pet_id", ("pet_type", "pet_breed"),
    (
        _text("pet_type", "customer_pet_type", 50, True),
        _text("pet_breed", "customer_pet_breed", 50, True),
    ),
    "pets",
)

PRODUCTS = DimensionSpec(
    "dim_products", "product_id", ("product_name",),
    (
        _text("product_name", "product_name", 200, True),
        Column("category_id", None, "long"),
        Column("price", "product_price", "decimal", precision=10, scale=2),
        Column("weight", "product_weight", "decimal", precision=10, scale=2),
        _text("color", "product_color", 50),
        _text("size", "product_size", 20),
        _text("brand", "product_brand", 100),
        _text("material", "product_material", 100),
        _text("description", "product_description"),
        Column("rating", "product_rating", "decimal", precision=3, scale=2),
        Column("reviews", "product_reviews", "int"),
        Column("release_date", "product_release_date", "date"),
        Column("expiry_date", "product_expiry_date", "date"),
    ),
    "products",
)

# Dimensions in the order they are written; categories precede products.
DIMENSIONS: tuple[DimensionSpec, ...] = (
    CATEGORIES, CUSTOMERS, SELLERS, SUPPLIERS, STORES, PETS, PRODUCTS,
)

FACT_TABLE = "fact_sales"

FACT_SCHEMA = StructType([
    StructField("sale_id", LongType(), False),
    StructField("sale_date", DateType(), True),
    StructField("customer_id", LongType(), True),
    StructField("seller_id", LongType(), True),
    StructField("product_id", LongType(), True),
    StructField("store_id", LongType(), True),
    StructField("pet_id", LongType(), True),
    StructField("quantity", IntegerType(), True),
    StructField("total_price", DecimalType(10, 2), True),
])

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Facts are stored by month of sale, written as 2024-05.
MONTH = "sale_month"

# Fact references: (fact column, dimension spec, feed key columns), in lookup order.
FACT_LOOKUPS: tuple[tuple[str, DimensionSpec, tuple[str, ...]], ...] = (
    ("customer_id", CUSTOMERS, ("customer_email",)),
    ("seller_id", SELLERS, ("seller_email",)),
    ("product_id", PRODUCTS, ("product_name",)),
    ("store_id", STORES, ("store_email",)),
    ("pet_id", PETS, ("customer_pet_type", "customer_pet_breed")),
)

# All warehouse tables in write order: parents before children.
WAREHOUSE_TABLES: tuple[str, ...] = tuple(d.table for d in DIMENSIONS) + (FACT_TABLE,)


def table_schema(table: str) -> StructType:
    if table == FACT_TABLE:
        return FACT_SCHEMA
    return SPEC_BY_TABLE[table].schema()


SPEC_BY_TABLE: dict[str, DimensionSpec] = {d.table: d for d in DIMENSIONS}

# Length limit of each loader column, by the warehouse column it feeds.
FEED_COLUMN_LIMITS: dict[str, int | None] = {
    c.source: c.length for d in DIMENSIONS for c in d.columns
    if c.source is not None and c.kind == "text"
}
