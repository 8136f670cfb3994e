"""The Spark load against a row-by-row Python version of the same rules, at sf0.01."""

import pytest

from salesmart.jobs.common import feed_from
from salesmart.jobs.load import load_feed
from salesmart.model import CATEGORIES, DIMENSIONS, PETS
from salesmart.plans import facts
from salesmart.plans.staging import screen_feed_files, stage_feed
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def small(data_dir):
    folder = f"{data_dir}/sf0.01"
    rows, files = bf.load_rows(folder)
    st = bf.staged(rows, files)
    dims = bf.build_dimensions(st)
    return folder, rows, files, st, dims


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    folder = small[0]
    wh, summary = load_feed(spark, feed_from(spark, folder), str(tmp_path_factory.mktemp("wh")),
                            require_empty=True)
    return wh, {r.table_name: r for r in summary.collect()}


def test_screen(spark, small):
    folder, rows, files = small[:3]
    got = {r.file_name: r.reason for r in screen_feed_files(feed_from(spark, folder)).collect()}
    assert got == bf.screen(rows, files)


def test_distinct_sales(spark, small):
    folder, st = small[0], small[3]
    firsts, copies = bf.distinct_sales(st)
    got = facts.distinct_sales(stage_feed(feed_from(spark, folder))).collect()
    want = {(s["src_file"], s["src_row"]): copies[k] for k, s in firsts.items()}
    assert {(r.src_file, r.src_row): r.copies for r in got} == want


def test_dimensions(small, loaded):
    dims = small[4]
    wh = loaded[0]
    cats = {r.category_name: r.category_id for r in wh.read(CATEGORIES.table).collect()}
    assert cats == dims[CATEGORIES.table]
    for spec in DIMENSIONS:
        if spec is CATEGORIES:
            continue
        got = {tuple(getattr(r, k) for k in spec.key): getattr(r, spec.id_col)
               for r in wh.read(spec.table).collect()}
        want = {k: v[0] for k, v in dims[spec.table].items()}
        assert got == want, spec.table
        if spec is PETS:
            continue
        stored = {tuple(getattr(r, k) for k in spec.key): r for r in wh.read(spec.table).collect()}
        for key, (_, s) in dims[spec.table].items():
            for col in spec.columns:
                if col.kind == "text" and col.source is not None:
                    assert getattr(stored[key], col.name) == s[col.source], (spec.table, col.name)


def test_facts_and_rejects(small, loaded):
    st, dims = small[3], small[4]
    wh, summary = loaded
    want_facts, want_rejects = bf.build_facts(st, dims)
    got = sorted(wh.read("fact_sales").collect(), key=lambda r: r.sale_id)
    assert [r.sale_id for r in got] == list(range(1, len(want_facts) + 1))
    assert [(r.sale_date, r.customer_id, r.seller_id, r.product_id, r.store_id, r.pet_id,
             r.quantity, r.total_price) for r in got] == want_facts
    assert summary["fact_sales"].rejected == len(want_rejects)


def test_sale_rejects_and_reconciliation(spark, small):
    from salesmart.jobs import feed as feed_jobs

    folder, st, dims = small[0], small[3], small[4]
    _, want = bf.build_facts(st, dims)
    got = {(r.src_file, r.src_row, r.reason) for r in feed_jobs.sale_rejects(spark, folder).collect()}
    assert got == set(want)
    for r in feed_jobs.load_reconciliation(spark, folder).collect():
        assert r.feed_rows == r.skipped_rows + r.duplicate_rows + r.facts + r.rejected
        assert r.first_occurrences == r.facts + r.rejected


def test_odd_tables_match_the_rules(spark, data_dir, tmp_path_factory):
    """The same comparison on the copy of the tables with nulls and repeated rows and keys."""
    import os

    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    rows, files = bf.load_rows(folder)
    st = bf.staged(rows, files)
    dims = bf.build_dimensions(st)
    want_facts, want_rejects = bf.build_facts(st, dims)
    wh, summary = load_feed(spark, feed_from(spark, folder), str(tmp_path_factory.mktemp("odd")),
                            require_empty=True)
    got = sorted(wh.read("fact_sales").collect(), key=lambda r: r.sale_id)
    assert [(r.sale_date, r.customer_id, r.seller_id, r.product_id, r.store_id, r.pet_id,
             r.quantity, r.total_price) for r in got] == want_facts
    assert {r.table_name: r.rejected for r in summary.collect()}["fact_sales"] == len(want_rejects)
    for spec in DIMENSIONS:
        if spec is CATEGORIES:
            continue
        ids = {tuple(getattr(r, k) for k in spec.key): getattr(r, spec.id_col)
               for r in wh.read(spec.table).collect()}
        assert ids == {k: v[0] for k, v in dims[spec.table].items()}, spec.table
