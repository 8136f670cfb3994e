"""Histories, repairs and retries of a stored warehouse; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.jobs.common import feed_from
from salesmart.model import CUSTOMERS, FACT_SCHEMA, SPEC_BY_TABLE, WAREHOUSE_TABLES, table_schema
from salesmart.operators.quality import check_foreign_keys, check_unique
from salesmart.plans.history import attributes, read_history, update_history
from salesmart.plans import reports
from salesmart.plans.load import  execute_load
from salesmart.plans.repair import ORPHANED_SALES, repair
from salesmart.plans.totals import SALE_TOTALS, TOTALS_SCHEMA, report_totals, sale_totals
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import Warehouse
from tests import bruteforce as bf
from tests.feedkit import make_feed, row


def plain_history(folder):
    rows, files = bf.load_rows(folder)
    out, last = [], {}
    for f in sorted(files, key=lambda f: (f["arrived_at"], f["file_name"].encode())):
        states = {}
        for s in bf.staged([r for r in rows if r["src_file"] == f["file_name"]], [f]):
            if s["customer_email"] is not None and bf.row_ok(s, CUSTOMERS):
                states.setdefault(s["customer_email"], s)
        for email, s in states.items():
            values = (s["customer_first_name"], s["customer_last_name"], bf.number(s["customer_age"], "int")[0], s["customer_country"], s["customer_postal_code"])
            if email not in last or last[email][2] != values:
                if email in last:
                    last[email][4] = f["arrived_at"]
                last[email] = [email, last[email][1] + 1 if email in last else 1, values, f["arrived_at"], None]
                out.append(last[email])
    return sorted((e, v, *values, a, b) for e, v, values, a, b in out)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_equals_a_loop_over_files(spark, data_dir, scratch, tables):
    wh = Warehouse(spark, scratch)
    feed = feed_from(spark, f"{data_dir}/{tables}")
    assert update_history(wh, feed) == feed.files.count()
    got = read_history(wh).collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    want = plain_history(f"{data_dir}/{tables}")
    plain = lambda t: t and (t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t)
    assert sorted((*r[:7], utc(r[7]), utc(r[8])) for r in got) == [(*w[:7], plain(w[7]), plain(w[8])) for w in want]
    assert update_history(wh, feed) == 0


def test_files_one_by_one_give_the_same_history(spark, scratch):
    feed = make_feed(spark, {
        "b.csv": [row(customer_age="30"), row(customer_age="31"), row(customer_email="x@example.com")],
        "a.csv": [row(customer_age="31", customer_country=None), row(customer_email=None)],
        "c.csv": [row(customer_first_name="x" * 51, customer_age="9")],
        "d.csv": [row(customer_age="31", customer_country="NA"), row(customer_email="x@example.com", customer_country="Peru")],
        "e.csv": [row(customer_age="30")],
    })
    whole, single = Warehouse(spark, f"{scratch}/whole"), Warehouse(spark, f"{scratch}/single")
    update_history(whole, feed)
    for name in ("b.csv", "a.csv", "c.csv", "d.csv", "e.csv"):
        update_history(single, Feed(feed.rows.where(f"src_file = '{name}'"), feed.files.where(f"file_name = '{name}'")))
    got = sorted(read_history(single).collect(), key=lambda r: (r.email, r.version))
    assert got == sorted(read_history(whole).collect(), key=lambda r: (r.email, r.version))
    assert [(r.email[0], r.version, r.age, r.country, r.valid_to is None) for r in got] == [
        ("a", 1, 30, "Norway", False), ("a", 2, 31, None, False), ("a", 3, 30, "Norway", True),
        ("x", 1, 30, "Norway", False), ("x", 2, 30, "Peru", True)]
    assert got[0].valid_to == got[1].valid_from and attributes(CUSTOMERS)[0] == "first_name"
    with pytest.raises(ValueError):  # a file from between those known
        update_history(single, make_feed(spark, {"late.csv": [row()]}))


def filled(spark, root, **rows):
    """A warehouse with these rows; columns that aren't given are null."""
    wh = Warehouse(spark, root)
    for table in WAREHOUSE_TABLES:
        schema = table_schema(table)
        wh.stage("made", table, spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(table, [])], schema))
    wh.commit(dict.fromkeys(WAREHOUSE_TABLES, "made"))
    return wh


def test_repair_merges_drops_moves_and_clears(spark, scratch):
    day = dt.date(2024, 3, 1)
    sale = lambda i, **x: {"sale_id": i, "sale_date": day, "customer_id": 1, "product_id": 1, "quantity": 1, "total_price": Decimal("2.00")} | x
    wh = filled(
        spark, scratch,
        dim_product_categories=[{"category_id": 3, "category_name": "Toys"}, {"category_id": 5, "category_name": "Toys"}, {"category_id": 6, "category_name": None}],
        dim_customers=[{"customer_id": 1, "email": "a", "country": "NaN", "first_name": "NaN"}, {"customer_id": 4, "email": "a", "country": "Peru"}, {"customer_id": 7, "email": "b"}],
        dim_products=[{"product_id": 1, "product_name": "p", "category_id": 5}, {"product_id": 2, "product_name": "q", "category_id": 99}, {"product_id": 3, "product_name": "r"}],
        fact_sales=[
            sale(1), sale(2), sale(3, customer_id=4), sale(4, quantity=2, customer_id=4), sale(5, customer_id=8), sale(6, customer_id=8),
            sale(7, pet_id=1, total_price=None), sale(8, customer_id=None, total_price=None), sale(9, customer_id=None, total_price=None)])
    before = {t: sorted(df.collect(), key=str) for t, df in wh.tables().items()}
    steps = []

    class Stopping(Warehouse):
        def commit(self, *args, **kwargs):
            steps.append(1)
            raise ConnectionAbortedError

    with pytest.raises(ConnectionAbortedError):
        repair(Stopping(spark, scratch))
    assert steps and before == {t: sorted(df.collect(), key=str) for t, df in wh.tables().items()}
    got = {r.table_name: tuple(r)[1:] for r in repair(wh).collect()}
    assert got["dim_product_categories"] == (3, 1, 0, 2, 0)
    assert got["dim_customers"] == (3, 1, 0, 2, 1)
    assert got["dim_products"] == (3, 0, 0, 3, 2)
    assert got["fact_sales"] == (9, 4, 2, 3, 1)
    assert sorted((r.sale_id, r.customer_id) for r in wh.read("fact_sales").collect()) == [(1, 1), (4, 1), (8, None)]
    assert sorted(r.sale_id for r in wh.read(ORPHANED_SALES, FACT_SCHEMA).collect()) == [5, 7]
    assert {(r.product_id, r.category_id) for r in wh.read("dim_products").collect()} == {(1, 3), (2, None), (3, None)}
    assert {(r.customer_id, r.first_name, r.country) for r in wh.read("dim_customers").collect()} == {(1, "NaN", None), (7, None, None)}
    assert check_unique(wh.tables()).isEmpty() and check_foreign_keys(wh.tables()).isEmpty()
    version = wh.version()
    assert all(r.rows_before == r.rows_after and not r.changed_rows for r in repair(wh).collect())
    assert wh.version() == version and set(SPEC_BY_TABLE) < set(got)


def test_report_totals_follow_loads_and_repairs(spark, scratch):
    wh = Warehouse(spark, scratch)
    totals = lambda: sorted(map(tuple, report_totals(wh.read(SALE_TOTALS, TOTALS_SCHEMA), wh.tables()).collect()), key=str)
    anew = lambda: sorted(map(tuple, report_totals(sale_totals(wh.read("fact_sales")), wh.tables()).collect()), key=str)
    execute_load(spark, make_feed(spark, {"a.csv": [row(), row(sale_date="2021-06-04", customer_country="NA"), row(product_category=None, product_name="Leash")]}), wh)
    more = make_feed(spark, {"b.csv": [row(), row(customer_email="b@example.com", customer_country="Peru", sale_total_price="7.25")]})
    execute_load(spark, more, wh, replay="append")
    got = totals()
    assert got == anew()
    by_category = {r.category_name: (r.total_sales, r.total_quantity, r.total_revenue) for r in reports.sales_by_category(wh.tables()).collect()}
    assert {g[1]: (g[4], g[5], g[7]) for g in got if g[0] == "sales_by_category"} == by_category == {"Dog Food": (4, 8, Decimal("22.25"))}
    assert [g[1:] for g in got if g[0] == "monthly_seasonality"] == [("5", None, None, 4, 8, 4, Decimal("22.25")), ("6", None, None, 1, 2, 1, Decimal("5.00"))]
    execute_load(spark, more, wh)
    assert totals() == got  # the same file again adds nothing
    assert repair(wh).where("table_name = 'fact_sales'").first().removed_rows == 1
    assert totals() == anew() != got


def test_restoring_an_earlier_version_undoes_later_batches(spark, scratch):
    wh = Warehouse(spark, scratch)
    pets = lambda *ids: spark.createDataFrame([(i, f"type {i}", "breed") for i in ids], table_schema("dim_pets"))
    stored = lambda: sorted(r[0] for r in wh.read("dim_pets").collect())
    wh.append("dim_pets", pets(1, 2), "first")
    first = wh.version()
    wh.append("dim_pets", pets(3), "second")
    wh.stage("third", "dim_pets", pets(9))
    wh.commit(replaced={"dim_pets": "third"})
    assert stored() == [9]
    wh.restore(first)
    assert stored() == [1, 2]
    wh.restore(first + 1)
    assert stored() == [1, 2, 3]
    with pytest.raises(ValueError):
        wh.restore(99)
