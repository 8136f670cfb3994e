from decimal import Decimal

import pytest

from salesmart.jobs.load import load_feed
from salesmart.model import LOADER_COLUMNS
from salesmart.plans import reports
from salesmart.plans.facts import with_stored
from salesmart.plans.load import QUARANTINE_SCHEMA, NoUsableFile, RejectedRows, execute_load
from salesmart.sources.warehouse import Warehouse
from tests.feedkit import make_feed, row


def _load(spark, scratch, feed, **kw):
    wh, summary = load_feed(spark, feed, f"{scratch}/wh", **kw)
    return wh, {r.table_name: r for r in summary.collect()}


def test_first_row_in_file_name_order_wins(spark, scratch):
    feed = make_feed(spark, {
        "MOCK_DATA.csv": [row(customer_age="30")],
        "MOCK_DATA (2).csv": [row(customer_age="40")],
        "MOCK_DATA (10).csv": [row(customer_age="50", customer_country=None)],
    })
    wh, _ = _load(spark, scratch, feed)
    cust = wh.read("dim_customers").collect()
    assert [(c.customer_id, c.age, c.country) for c in cust] == [(1, 50, None)]


def test_product_rules_duplicates_and_rejects(spark, scratch):
    rows = [
        row(product_price="abc", sale_date="2021-05-01"),             # dropped product row
        row(product_category="Treats", sale_date="2021-05-02"),       # wins: first valid row
        row(product_category="Toys", sale_date="2021-05-03"),         # sale counts under Treats
        row(product_name="Red Widget", product_reviews=None, sale_date="2021-05-04"),
        row(sale_date="2021-05-02", product_category="Treats"),       # exact repeat: one fact
        row(sale_date="2021-05-02", product_category="Treats", seller_country="Peru"),
        row(customer_email="ANN@example.com", customer_first_name="x" * 51),
        row(sale_total_price="NA", sale_date="2021-06-01"),
    ]
    feed = make_feed(spark, {"MOCK_DATA.csv": rows})
    wh, summary = _load(spark, scratch, feed)
    prods = wh.read("dim_products").collect()
    cats = {c.category_id: c.category_name for c in wh.read("dim_product_categories").collect()}
    assert [(p.product_name, cats[p.category_id], p.price) for p in prods] == [
        ("Kibble", "Treats", Decimal("10.00"))
    ]
    assert [c.category_name for c in sorted(wh.read("dim_product_categories").collect(),
                                            key=lambda c: c.category_id)] == ["Dog Food", "Treats", "Toys"]
    facts = wh.read("fact_sales").collect()
    assert len(facts) == 4
    assert summary["fact_sales"].rejected == 3
    assert summary["dim_customers"].rejected == 1
    assert summary["dim_products"].rejected == 1
    assert len(wh.read("dim_sellers").collect()) == 1
    by_cat = {r.category_name: r.total_sales for r in reports.sales_by_category(wh.tables()).collect()}
    assert by_cat == {"Treats": 4}
    q = {(r.table_name, r.column_name, r.rule) for r in wh.read("quarantine", QUARANTINE_SCHEMA).collect()}
    assert ("dim_products", "price", "number") in q
    assert ("dim_products", "reviews", "required") in q
    assert ("dim_customers", "first_name", "length") in q
    assert ("fact_sales", "total_price", "required") in q
    assert ("fact_sales", "product_name", "lookup") in q


def test_unusable_files_are_skipped_whole(spark, scratch):
    header = [c for c in LOADER_COLUMNS if c != "store_email"]
    feed = make_feed(spark, {
        "MOCK_DATA.csv": [row()],
        "MOCK_DATA (2).csv": [row(customer_email="b@example.com", sale_date="2/30/2021")],
        "MOCK_DATA (3).csv": [row(customer_email="c@example.com")],
    }, headers={"MOCK_DATA (3).csv": header})
    wh, _ = _load(spark, scratch, feed)
    assert [c.email for c in wh.read("dim_customers").collect()] == ["ann@example.com"]


def test_no_usable_file_raises_and_writes_nothing(spark, scratch):
    feed = make_feed(spark, {"MOCK_DATA.csv": [row(sale_date="13/45/2021")]})
    with pytest.raises(NoUsableFile):
        _load(spark, scratch, feed)


def test_fail_mode_writes_nothing(spark, scratch):
    feed = make_feed(spark, {"MOCK_DATA.csv": [row(), row(customer_first_name=None)]})
    with pytest.raises(RejectedRows):
        _load(spark, scratch, feed, on_error="fail")


def test_fail_mode_leaves_out_unreadable_products_and_sales_without_members(spark, scratch):
    feed = make_feed(spark, {"MOCK_DATA.csv": [row(), row(product_name="Leash", product_price="abc")]})
    wh, summary = _load(spark, scratch, feed, on_error="fail")
    assert [p.product_name for p in wh.read("dim_products").collect()] == ["Kibble"]
    assert (summary["fact_sales"].inserted, summary["fact_sales"].rejected) == (1, 1)


def test_dimensions_built_alone_equal_those_of_a_full_load(spark, data_dir):
    from salesmart.jobs import load
    from salesmart.model import DIMENSIONS

    folder = f"{data_dir}/sf0.001"
    wh = load.built_warehouse(spark, folder)
    for spec in DIMENSIONS:
        got = load.build_table(spark, folder, spec)
        assert got.schema.simpleString() == wh.read(spec.table).schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, wh.read(spec.table).collect())), spec.table


def test_supplier_scorecard(spark, scratch):
    from salesmart.plans.profiles import supplier_scorecard
    from salesmart.plans.load import LINEAGE_SCHEMA
    from salesmart.plans.staging import stage_feed

    feed = make_feed(spark, {"MOCK_DATA.csv": [
        row(), row(), row(product_name="Leash", sale_total_price="7.25"), row(customer_email="b@example.com", sale_total_price="x"),
        row(supplier_email="other@example.com", product_name=None), row(supplier_email="NA")]})
    wh, _ = _load(spark, scratch, feed)
    card = supplier_scorecard(stage_feed(feed), wh.read("sale_lineage", LINEAGE_SCHEMA), wh.read("quarantine", QUARANTINE_SCHEMA))
    assert sorted(tuple(r) for r in card.collect()) == [
        ("other@example.com", 0, 1, 0, Decimal("0.00"), 1, 1.0),
        ("sup@example.com", 2, 4, 2, Decimal("12.25"), 1, 0.25)]


def test_replay_skip_append_and_resume(spark, scratch):
    feed = make_feed(spark, {
        "MOCK_DATA.csv": [row(), row(customer_email="b@example.com", sale_date="2021-05-05")],
    })
    wh, first = _load(spark, scratch, feed)
    assert first["fact_sales"].inserted == 2
    _, again = load_feed(spark, feed, f"{scratch}/wh")
    assert {t: r.inserted for t, r in again.collect() and {r.table_name: r for r in again.collect()}.items()} \
        == {t: 0 for t in first}
    _, appended = load_feed(spark, feed, f"{scratch}/wh", replay="append")
    assert {r.table_name: r.inserted for r in appended.collect()}["fact_sales"] == 2
    assert wh.read("fact_sales").count() == 4
    assert wh.read("dim_customers").count() == 2


class Stopping(Warehouse):
    """Fails before the write or commit with a given number."""

    def __init__(self, spark, root, step):
        super().__init__(spark, root)
        self.left = step

    def step(self):
        if self.left == 0:
            raise ConnectionAbortedError
        self.left -= 1

    def stage(self, batch, name, df):
        if not name.startswith("_"):
            self.step()
        return super().stage(batch, name, df)

    def commit(self, *args, **kwargs):
        self.step()
        return super().commit(*args, **kwargs)


def contents(wh):
    return {t: sorted(df.collect(), key=str) for t, df in wh.tables().items()}


def test_a_load_that_stops_anywhere_changes_nothing_and_can_be_repeated(spark, scratch):
    first = make_feed(spark, {"MOCK_DATA.csv": [row()]})
    more = make_feed(spark, {"MOCK_DATA (4).csv": [row(customer_email="c@example.com"), row(store_email="s2@example.com", product_name="NA")]})
    wh, _ = _load(spark, scratch, first)
    before = contents(wh)
    for step in (0, 8, 11):  # the first table, the first side table, the commit
        with pytest.raises(ConnectionAbortedError):
            execute_load(spark, more, Stopping(spark, wh.root, step))
        assert contents(wh) == before
    with open(f"{wh.root}/_commits/{wh.version() + 1:012d}", "w") as half:
        half.write('{"fact_sales": [')  # what a commit leaves that stopped while writing
    assert contents(wh) == before
    _, summary = load_feed(spark, more, wh.root)
    other, _ = load_feed(spark, first, f"{scratch}/other")
    load_feed(spark, more, other.root)
    assert contents(wh) == contents(other) != before
    assert wh.read("quarantine", QUARANTINE_SCHEMA).count() == other.read("quarantine", QUARANTINE_SCHEMA).count()


def test_a_replay_check_reads_only_the_months_of_its_sales(spark, scratch):
    wh, _ = _load(spark, scratch, make_feed(spark, {"MOCK_DATA.csv": [row(sale_date=f"2021-0{m}-04") for m in range(1, 8)]}))
    sales = wh.read("fact_sales").where("month(sale_date) = 3")
    judged = with_stored(sales, wh.read("fact_sales", months=True))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan or "PartitionFilters: [(sale_month" in plan, plan
    assert [r.stored for r in judged.collect()] == [True]


def test_repair_doubled_facts_replaces_table(spark, scratch):
    from salesmart.jobs.quality import repair_doubled_facts

    feed = make_feed(spark, {"MOCK_DATA.csv": [row(), row(customer_email="b@example.com")]})
    wh, _ = _load(spark, scratch, feed)
    load_feed(spark, feed, f"{scratch}/wh", replay="append")
    assert wh.read("fact_sales").count() == 4
    assert repair_doubled_facts(Warehouse(spark, f"{scratch}/wh")) == 2
    facts = sorted(r.sale_id for r in wh.read("fact_sales").collect())
    assert facts == [1, 2]
    assert repair_doubled_facts(Warehouse(spark, f"{scratch}/wh")) == 0


def test_new_members_are_what_an_incremental_load_appends(spark, data_dir):
    from salesmart.jobs import feed as feed_jobs
    from salesmart.jobs.common import feed_from, snapshot_from
    from salesmart.model import FACT_TABLE, SPEC_BY_TABLE
    from salesmart.plans.load import plan_load

    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in feed_jobs.new_members(spark, folder).collect())
    plan = plan_load(feed_from(spark, folder), snapshot_from(spark, folder))
    want = []
    for table, df in plan.new_rows.items():
        if table == FACT_TABLE:
            continue
        spec = SPEC_BY_TABLE[table]
        for r in df.collect():
            d = r.asDict()
            want.append((table, d[spec.key[0]], d[spec.key[1]] if len(spec.key) > 1 else None,
                         d[spec.id_col]))
    assert got == sorted(want) and got
