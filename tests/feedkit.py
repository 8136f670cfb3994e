"""Small hand-built feeds for load tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmart.model import FEED_SCHEMA, LOADER_COLUMNS
from salesmart.sources.feed import Feed

BASE = {
    "customer_first_name": "Ann", "customer_last_name": "Lee", "customer_age": "30",
    "customer_email": "ann@example.com", "customer_country": "Norway", "customer_postal_code": "00123",
    "customer_pet_type": "Dog", "customer_pet_breed": "Beagle",
    "seller_first_name": "Sam", "seller_last_name": "Roe", "seller_email": "sam@example.com",
    "seller_country": "Chile", "seller_postal_code": "111",
    "product_name": "Kibble", "product_category": "Dog Food", "product_price": "10.00",
    "product_weight": "2.5", "product_color": "Red", "product_size": "L", "product_brand": "B",
    "product_material": "M", "product_description": "Tasty, \"crunchy\"\nkibble",
    "product_rating": "4.5", "product_reviews": "12", "product_release_date": "2020-01-01",
    "product_expiry_date": "1/2/2030", "supplier_name": "Sup", "supplier_contact": "Con",
    "supplier_email": "sup@example.com", "supplier_phone": "555", "supplier_address": "1 Road",
    "supplier_city": "Oslo", "supplier_country": "Norway", "store_name": "Store A",
    "store_location": "Mall", "store_city": "Oslo", "store_state": "OS", "store_country": "Norway",
    "store_phone": "556", "store_email": "store@example.com", "sale_date": "2021-05-04",
    "sale_quantity": "2", "sale_total_price": "5.00",
}

ARRIVED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def row(**changes):
    r = dict(BASE)
    r.update(changes)
    return r


def make_feed(spark, files: dict[str, list[dict]], headers: dict[str, list[str]] | None = None) -> Feed:
    """``files`` maps a file name to its rows in order; absent header columns become null."""
    headers = headers or {}
    data, meta = [], []
    for i, (name, rows) in enumerate(files.items()):
        header = headers.get(name, list(LOADER_COLUMNS))
        meta.append((name, header, ARRIVED + dt.timedelta(days=i)))
        for n, r in enumerate(rows, start=1):
            data.append((name, n, *[r.get(c) if c in header else None for c in LOADER_COLUMNS]))
    rows_df = spark.createDataFrame(data, FEED_SCHEMA)
    files_df = spark.createDataFrame(meta, "file_name string, header array<string>, arrived_at timestamp")
    return Feed(rows_df, files_df)
