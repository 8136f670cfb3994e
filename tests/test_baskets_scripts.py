"""Common buyers of products against a plain count, and SQL scripts; small rows are made up for the tests."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from salesmart.jobs import reports
from salesmart.plans.baskets import CHUNK, also_bought, chunk_pairs
from salesmart.plans.scripts import run_script, statements

SALES = "customer_id long, product_id long"


def plain_partners(sales, k=5):
    baskets, buyers = defaultdict(set), defaultdict(set)
    for customer, product in sales:
        if customer is not None and product is not None:
            baskets[customer].add(product)
            buyers[product].add(customer)
    common = defaultdict(Counter)
    for products in baskets.values():
        for a, b in combinations(products, 2):
            common[a][b] += 1
            common[b][a] += 1
    out = []
    for a, others in common.items():
        for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k], start=1):
            out.append((a, rank, b, len(buyers[a]), n, (n / len(buyers[a])) / (len(buyers[b]) / len(baskets))))
    return sorted(out)


def test_partners_equal_a_plain_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    facts = pq.read_table(f"{folder}/fact_sales.parquet", columns=["customer_id", "product_id"]).to_pylist()
    got = sorted(tuple(r) for r in reports.also_bought(spark, folder).collect())
    assert got == plain_partners([(f["customer_id"], f["product_id"]) for f in facts])


def test_a_heavy_buyer_is_worked_off_in_small_pieces(spark):
    products = CHUNK * 12
    rows = [(1, p) for p in range(products)] + [(c, p) for c in range(2, 30) for p in (c, c + 1)] + [(None, 1), (3, None), (3, 3)]
    sales = spark.createDataFrame(rows, SALES)
    bought = sales.dropna().distinct()
    pieces = [(len(r.one), len(r.two)) for r in chunk_pairs(bought).collect()]
    assert max(max(p) for p in pieces) < 2 * CHUNK and len(pieces) == 28 + 12 * 13 // 2
    assert sorted(tuple(r) for r in also_bought(sales).collect()) == plain_partners(rows)
    assert also_bought(sales.where("false")).collect() == []


def test_statements_end_outside_quotes_and_comments():
    script = "SELECT ';' AS a; -- one; two\nSELECT \"x;y\" /* ; */ ;; ;\n-- only a comment;\n"
    assert [s.split("\n")[-1] for s in statements(script)] == ["SELECT ';' AS a", 'SELECT "x;y" /* ; */']


def test_every_statement_gives_its_rows_or_its_error(spark):
    tables = {"shops": spark.createDataFrame([("a", 2), ("b", None), ("c", 1)], "name string, n int")}
    script = "SELECT name, n FROM shops ORDER BY n DESC NULLS LAST; SELECT absent FROM shops; SELEC 1; SELECT 1 / (n - n) FROM shops; SELECT n FROM shops WHERE n > 5; SELECT CAST(1 AS DECIMAL(9,2)) AS x"
    got = run_script(tables, script).orderBy("statement", "row_number", "column_name").collect()
    assert [tuple(r)[:4] for r in got if r.error is None] == [
        (1, 1, "n", "2"), (1, 1, "name", "a"), (1, 2, "n", "1"), (1, 2, "name", "c"), (1, 3, "n", None), (1, 3, "name", "b"), (6, 1, "x", "1.00")]
    failed = {r.statement: r for r in got if r.error is not None}
    assert list(failed) == [2, 3, 4] and all((r.row_number, r.column_name, r.value) == (0, "", None) for r in failed.values())
    assert "absent" in failed[2].error and "DIVIDE_BY_ZERO" in failed[4].error


def test_the_script_agrees_with_the_report_functions(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cells = defaultdict(dict)
    for r in reports.run_sql_script(spark, folder).collect():
        cells[r.statement].setdefault(r.row_number, {})[r.column_name] = r.value if r.error is None else r.error
    names = ["table_row_counts", "sales_by_category", "top_products", None, "sales_by_pet", "top_stores", "monthly_seasonality", "avg_check_by_country", "revenue_by_category"]
    for number, name in enumerate(names, start=1):
        if name is None:
            assert "missing_table" in cells[number][0][""]
            continue
        want = [{c: None if v is None else str(v) for c, v in r.asDict().items()} for r in getattr(reports, name)(spark, folder).collect()]
        assert [cells[number][i + 1] for i in range(len(want))] == want, name
