"""Feed profiles and quality checks against plain loops over the same rows."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesmart.jobs import feed, quality, reports
from salesmart.model import CUSTOMERS, DIMENSIONS, FEED_COLUMN_LIMITS, LOADER_COLUMNS, PRODUCTS, WAREHOUSE_TABLES
from salesmart.plans import profiles
from salesmart.plans.staging import clean_rows
from tests import bruteforce as bf
from tests.feedkit import make_feed, row

CONFLICTS = {
    "customer": ("customer_email", ["first_name", "last_name", "age", "country", "postal_code"]),
    "seller": ("seller_email", ["first_name", "last_name", "country", "postal_code"]),
    "supplier": ("supplier_email", ["name", "contact", "phone", "address", "city", "country"]),
    "store": ("store_email", ["name", "location", "city", "state", "country", "phone"]),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows, files = bf.load_rows(folder)
    return folder, rows, files, bf.staged(rows, files)


def rows_of(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


def same(df, want):
    assert rows_of(df) == sorted(map(tuple, want), key=str)


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[r[key]].append(r)
    return out


def test_staging_counts(spark, small):
    folder, _, _, staged = small
    columns = lambda *starts: [c for c in LOADER_COLUMNS if c.startswith(starts)]
    entities = {
        "customers": [c for c in columns("customer_") if "pet" not in c], "pets": columns("customer_pet"), "products": columns("product_", "supplier_"),
        "stores": columns("store_"), "sellers": columns("seller_")}
    value = lambda s, c: s.get("day:" + c, s[c])
    want = [(name, len({tuple(value(s, c) for c in cols) for s in staged})) for name, cols in entities.items()]
    same(feed.staging_counts(spark, folder), [*want, ("sales", len(bf.distinct_sales(staged)[0]))])


def test_categories_in_first_seen_order(spark, small):
    folder, _, _, staged = small
    names = list(dict.fromkeys(s["product_category"] for s in staged if s["product_category"] is not None))
    same(feed.distinct_categories(spark, folder), [(n, i) for i, n in enumerate(names, 1)])


def test_product_rejects(spark, small):
    folder, _, _, staged = small
    want = set()
    for s in staged:
        if s["product_name"] is None:
            continue
        failed = [r for r in ("price", "weight", "rating") if bf.number(s[f"product_{r}"], "decimal")[1] == "not_number"]
        status = bf.number(s["product_reviews"], "int")[1]
        failed += {"missing": ["reviews_missing"], "not_number": ["reviews"]}.get(status, [])
        if failed:
            want.add((s["src_file"], s["src_row"], s["product_name"], failed[0]))
    assert set(rows_of(feed.product_rejects(spark, folder))) == want and want


def test_duplicate_sales(spark, small):
    folder, _, _, staged = small
    copies = defaultdict(list)
    for s in staged:
        copies[bf.identity(s)].append(s)
    want = [(c[0]["src_file"], c[0]["src_row"], len(c), len({s["src_file"] for s in c}), max(s["src_file"] for s in c)) for c in copies.values() if len(c) > 1]
    same(feed.duplicate_sales(spark, folder), want)


def test_product_category_conflicts(spark, small):
    folder, _, _, staged = small
    kept = {k[0]: s["product_category"] for k, (_, s) in bf.build_dimensions(staged)[PRODUCTS.table].items()}
    named = grouped([s for s in staged if s["product_name"] is not None and s["product_category"] is not None], "product_name")
    want = [
        (p, len({s["product_category"] for s in own}), kept.get(p), sum(s["product_category"] != kept.get(p) for s in own))
        for p, own in named.items() if len({s["product_category"] for s in own}) > 1]
    same(feed.product_category_conflicts(spark, folder), want)


def test_email_case_variants(spark, small):
    folder, _, _, staged = small
    folded = defaultdict(list)
    for s in staged:
        if s["customer_email"] is not None:
            folded[s["customer_email"].strip().lower()].append(s["customer_email"])
    same(feed.email_case_variants(spark, folder), [(f, len(set(own)), tuple(sorted(set(own))), len(own)) for f, own in folded.items() if len(set(own)) > 1])


def test_late_sales_and_file_profile(spark, small):
    folder, rows, files, staged = small
    usable, all_rows, by_file = bf.screen(rows, files), grouped(rows, "src_file"), grouped(staged, "src_file")
    late, profile = [], []
    for f in files:
        own = [(bf.parse_date(r["sale_date"])[0], r) for r in all_rows[f["file_name"]]]
        days = [d for d, _ in own if d]
        emails = {r["customer_email"] for _, r in own if not bf.missing(r["customer_email"])}
        cells = sum(bf.missing(r[c]) for _, r in own for c in LOADER_COLUMNS)
        profile.append((f["file_name"], len(own), cells, len(emails), min(days, default=None), max(days, default=None)))
        if usable[f["file_name"]] is None:
            arrival = f["arrived_at"].astimezone(dt.timezone.utc).date() if f["arrived_at"].tzinfo else f["arrived_at"].date()
            days = [s["day:sale_date"] for s in by_file[f["file_name"]] if s["day:sale_date"]]
            late.append((f["file_name"], arrival, len(own), len(days), sum((arrival - d).days > 365 for d in days), min(days, default=None)))
    same(feed.late_sales_by_file(spark, folder), late)
    same(feed.feed_file_profile(spark, folder).drop("arrived_at"), profile)


def test_supplier_product_counts(spark, small):
    folder, _, _, staged = small
    want = [
        (email, own[0]["supplier_name"], len({s["product_name"] for s in own} - {None}), len(own))
        for email, own in grouped(staged, "supplier_email").items() if email is not None]
    same(feed.supplier_product_counts(spark, folder), want)


def test_column_profile(spark, small):
    folder, _, _, staged = small
    want = []
    for c in LOADER_COLUMNS:
        held = [s[c] for s in staged if s[c] is not None]
        limit = FEED_COLUMN_LIMITS.get(c)
        want.append((c, len(staged) - len(held), len(set(held)), max(map(len, held), default=None), sum(bf.too_long(v, limit) for v in held)))
    same(feed.feed_column_profile(spark, folder), want)


def test_key_conflicts(spark, small):
    folder, _, _, staged = small
    asked = [(e, key, c, f"{e}_{c}") for e, (key, names) in CONFLICTS.items() for c in names]
    asked += [("product", "product_name", c, c) for c in ("product_category", "product_price", "product_brand", "supplier_email")]
    want = []
    for entity, key, name, column in asked:
        for value, own in grouped(staged, key).items():
            held = {s[column] for s in own} - {None}
            if value is not None and len(held) > 1:
                want.append((entity, value, name, len(held), own[0][column]))
    same(feed.key_conflicts(spark, folder), want)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_ignored_attribute_changes(spark, small):
    folder, _, _, staged = small
    winners = {k[0]: s for k, (_, s) in bf.build_dimensions(staged)[CUSTOMERS.table].items()}
    stored = {}
    for m in sorted(table(folder, "dim_customers"), key=lambda m: -m["customer_id"]):
        stored[m["email"]] = m
    want = []
    for email, s in winners.items():
        if email in stored:
            for c in ("first_name", "last_name", "age", "country", "postal_code"):
                new = bf.number(s["customer_age"], "int")[0] if c == "age" else s[f"customer_{c}"]
                if stored[email][c] != new:
                    want.append((stored[email]["customer_id"], email, c, *(None if v is None else str(v) for v in (stored[email][c], new))))
    same(feed.ignored_attribute_changes(spark, folder), want)


def test_new_members_get_the_next_ids(spark, small):
    folder, _, _, staged = small
    dims = bf.build_dimensions(staged)
    want = []
    for spec in DIMENSIONS:
        members = table(folder, spec.table)
        known, top = {tuple(m[k] for k in spec.key) for m in members}, max(m[spec.id_col] for m in members)
        found = [k if isinstance(k, tuple) else (k,) for k in dims[spec.table]]
        want += [(spec.table, *key, *([None] * (2 - len(key))), top + i) for i, key in enumerate((k for k in found if k not in known), 1)]
    same(feed.new_members(spark, folder), want)


def plain_violations(folder):
    """Violations by rule: missing values, overlong texts and repeated keys."""
    missing, long, repeated = [], [], []
    for spec in DIMENSIONS:
        members = table(folder, spec.table)
        keys = [tuple(m[k] for k in spec.key) for m in members]
        for m, key in zip(members, keys, strict=True):
            own = m[spec.id_col]
            missing += [(spec.table, "not_null", c.name, own) for c in spec.columns if c.required and m[c.name] is None]
            long += [(spec.table, "too_long", c.name, own) for c in spec.columns if c.kind == "text" and bf.too_long(m[c.name], c.length)]
            if None not in key and keys.count(key) > 1:
                repeated.append((spec.table, "unique", ",".join(spec.key), own))
    missing += [("fact_sales", "not_null", c, f["sale_id"]) for f in table(folder, "fact_sales") for c in ("sale_date", "quantity", "total_price") if f[c] is None]
    return missing, long, repeated


def test_stored_tables_are_checked(spark, small):
    folder = small[0]
    missing, long, repeated = plain_violations(folder)
    same(quality.check_not_null(spark, folder), missing)
    same(quality.check_domain(spark, folder), long)
    same(quality.check_unique(spark, folder), repeated)
    orphans = [tuple(r) for r in quality.check_foreign_keys(spark, folder).collect()]
    counts = defaultdict(int)
    for name, rule, column, _ in [*missing, *long, *repeated, *orphans]:
        counts[name, rule, column] += 1
    sizes = {t: len(table(folder, t)) for t in WAREHOUSE_TABLES}
    same(quality.data_quality_summary(spark, folder), [(*k, n, sizes[k[0]], n / sizes[k[0]]) for k, n in counts.items()])


def test_category_shares_and_monthly_export(spark, small):
    folder = small[0]
    sales = table(folder, "fact_sales")
    products, categories = ({m[i]: m for m in table(folder, t)} for t, i in (("dim_products", "product_id"), ("dim_product_categories", "category_id")))
    customers = {m["customer_id"]: m["country"] for m in table(folder, "dim_customers")}
    revenue, months = defaultdict(Decimal), defaultdict(lambda: [0, Decimal("0.00")])
    for f in sales:
        month = months[f["sale_date"].year, f["sale_date"].month]
        month[0] += 1
        month[1] += f["total_price"] or 0
        category = categories.get(products.get(f["product_id"], {}).get("category_id"))
        if f["total_price"] is not None and f["customer_id"] in customers and category:
            revenue[customers[f["customer_id"]], category["category_name"]] += f["total_price"]
    totals = defaultdict(Decimal)
    for (country, _), r in revenue.items():
        totals[country] += r
    got = {(r.country, r.category_name): (r.revenue, r.share) for r in reports.category_share_by_country(spark, folder).collect()}
    assert got == {k: (r, pytest.approx(float(r / totals[k[0]]))) for k, r in revenue.items()}
    same(quality.export_facts_by_month(spark, folder), [(*k, *v) for k, v in months.items()])


def test_approximate_reports_are_near(spark, small):
    folder = small[0]
    sales, stores = table(folder, "fact_sales"), {m["store_id"]: m for m in table(folder, "dim_stores")}
    buyers = defaultdict(set)
    for f in sales:
        if f["customer_id"] is not None:
            buyers[f["sale_date"].year, f["sale_date"].month].add(f["customer_id"])
    got = {tuple(r)[:2]: r[2] for r in reports.approx_distinct_customers_by_month(spark, folder).collect()}
    assert {k: pytest.approx(len(v), rel=0.05, abs=1) for k, v in buyers.items()} == {k: got[k] for k in buyers}
    checks = defaultdict(list)
    for f in sales:
        if f["store_id"] in stores and f["total_price"] is not None:
            checks[f["store_id"]].append(float(f["total_price"]))
    medians = {r["store_id"]: float(r["median_check"]) for r in reports.approx_median_check_by_store(spark, folder).collect() if r["median_check"] is not None}
    for store, own in checks.items():
        own.sort()
        assert own[(len(own) - 1) // 2] <= medians[store] <= own[len(own) // 2]


def test_segments_cover_every_buyer(spark, small):
    folder = small[0]
    got = reports.customer_segments(spark, folder).toPandas()
    buyers = {f["customer_id"] for f in table(folder, "fact_sales")} & {m["customer_id"] for m in table(folder, "dim_customers")}
    assert set(got.customer_id) == buyers and got.customer_id.is_unique


def test_key_conflicts_merge_values_without_sorting_every_cell(spark):
    staged = clean_rows(make_feed(spark, {"MOCK_DATA.csv": [row(), row(customer_country="Peru")], "MOCK_DATA (1).csv": [row(customer_country=None)]}).rows)
    found = profiles.key_conflicts(staged)
    assert [tuple(r) for r in found.collect()] == [("customer", "ann@example.com", "country", 2, None)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate(keys=[cell" in plan and not re.search(r"SortAggregate\(key=\[[^\]]*value#", plan)
