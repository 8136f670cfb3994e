"""CSV scan: binding by header name, exact values and file order; inputs are made up for the test."""

import csv
import os

import pytest

from salesmart.model import LOADER_COLUMNS
from salesmart.plans.staging import screen_feed_files, screen_malformed_files
from salesmart.sources.feed import scan_csv_feed
from tests.feedkit import BASE


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow([r.get(h, "") for h in header])


def test_scan_binds_by_header_and_keeps_values(spark, scratch):
    plain = list(LOADER_COLUMNS)
    reordered = ["id"] + list(reversed(LOADER_COLUMNS)) + ["customer_pet_name"]
    lacking = [c for c in LOADER_COLUMNS if c != "store_email"]
    odd = dict(BASE, product_description='a, "quoted"\nsecond line', customer_country="",
               customer_first_name=" padded ", id="7", customer_pet_name="Rex")
    _write(os.path.join(scratch, "MOCK_DATA.csv"), plain, [BASE, odd])
    _write(os.path.join(scratch, "MOCK_DATA (2).csv"), reordered, [odd])
    _write(os.path.join(scratch, "MOCK_DATA (10).csv"), lacking, [BASE])
    _write(os.path.join(scratch, "other.csv"), plain, [BASE])
    feed = scan_csv_feed(spark, scratch)
    rows = {(r.src_file, r.src_row): r.asDict() for r in feed.rows.collect()}
    assert sorted(rows) == [("MOCK_DATA (10).csv", 1), ("MOCK_DATA (2).csv", 1),
                            ("MOCK_DATA.csv", 1), ("MOCK_DATA.csv", 2)]
    for key in (("MOCK_DATA.csv", 2), ("MOCK_DATA (2).csv", 1)):
        got = rows[key]
        assert all(got[c] == odd[c] for c in LOADER_COLUMNS), key
    assert rows[("MOCK_DATA (10).csv", 1)]["store_email"] is None
    assert rows[("MOCK_DATA.csv", 1)]["customer_email"] == BASE["customer_email"]
    headers = {r.file_name: r.header for r in feed.files.collect()}
    assert headers["MOCK_DATA (2).csv"] == reordered


def test_scan_raises_without_files(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_csv_feed(spark, scratch)


def test_scan_binds_columns_behind_hundreds_of_others(spark, scratch):
    wide = [f"extra_{i}" for i in range(200)] + list(LOADER_COLUMNS)
    _write(os.path.join(scratch, "MOCK_DATA.csv"), wide, [BASE])
    _write(os.path.join(scratch, "MOCK_DATA (1).csv"), LOADER_COLUMNS, [BASE])
    rows = scan_csv_feed(spark, scratch).rows.collect()
    assert len(rows) == 2 and all(r[c] == BASE[c] for r in rows for c in LOADER_COLUMNS)


def test_lines_with_too_many_fields_make_their_file_unusable(spark, scratch):
    odd = dict(BASE, product_description='a, ""quoted"", text\nwith, a "second" line', customer_country="")
    _write(os.path.join(scratch, "MOCK_DATA.csv"), LOADER_COLUMNS, [odd, BASE, odd])
    good, bad = os.path.join(scratch, "MOCK_DATA.csv"), os.path.join(scratch, "MOCK_DATA (1).csv")
    lines = open(good, encoding="utf-8", newline="").read()
    short = ",".join(["x"] * 5)
    with open(bad, "w", encoding="utf-8", newline="") as fh:  # made-up damage: an empty extra field, then a surplus value
        fh.write(lines + short + "\n" + ",".join(["1"] * len(LOADER_COLUMNS) + [""]) + "\n"
                 + ",".join(["1"] * (len(LOADER_COLUMNS) + 3)) + "\n")
    feed = scan_csv_feed(spark, scratch)
    got = {r.file_name: tuple(r)[1:] for r in screen_malformed_files(feed.files).collect()}
    assert got == {"MOCK_DATA.csv": (3, 0, None, 3), "MOCK_DATA (1).csv": (6, 2, 5, 0)}
    reasons = {r.file_name: r.reason for r in screen_feed_files(feed).collect()}
    assert reasons == {"MOCK_DATA.csv": None, "MOCK_DATA (1).csv": "malformed_line"}


def test_commas_in_quotes_do_not_widen_the_table(spark, scratch):
    rows = [dict(BASE, product_description="," * 50_000), dict(BASE, product_description='","' * 9)]
    _write(os.path.join(scratch, "MOCK_DATA.csv"), LOADER_COLUMNS, rows)
    feed = scan_csv_feed(spark, scratch)
    assert sorted(r.product_description for r in feed.rows.collect()) == sorted(r["product_description"] for r in rows)
    scanned = feed.rows._jdf.queryExecution().analyzed().collectLeaves().apply(0).output().size()
    assert scanned < len(LOADER_COLUMNS) + 5
    assert [r.malformed_lines for r in feed.files.collect()] == [0]
