"""A row-by-row Python version of the load rules, used only to check the Spark jobs.

It is deliberately naive: it reads every row into memory and applies each
rule in plain Python, so it is only fit for small test data.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from salesmart.model import DIMENSIONS, LOADER_COLUMNS, MISSING_TOKENS, PETS, PRODUCTS, CATEGORIES

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
ISO_T = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def missing(v):
    return v is None or v in MISSING_TOKENS


def norm(v):
    return None if missing(v) else v


def parse_date(v):
    """(day, bad)"""
    v = norm(v)
    if v is None or v.strip() == "":
        return None, False
    t = v.strip()
    try:
        if m := US.fullmatch(t):
            return dt.date(int(m[3]), int(m[1]), int(m[2])), False
        if m := ISO.fullmatch(t):
            return dt.date(int(m[1]), int(m[2]), int(m[3])), False
        if m := ISO_T.fullmatch(t):
            dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]))
            return dt.date(int(m[1]), int(m[2]), int(m[3])), False
    except ValueError:
        return None, True
    return None, True


def number(v, kind, precision=10, scale=2):
    """(value, status)"""
    v = norm(v)
    if v is None or v.strip() == "":
        return None, "missing"
    t = v.strip()
    if not NUM.fullmatch(t):
        return None, "not_number"
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None, "not_number"
    if kind == "int":
        if abs(d) >= Decimal("1e20"):
            return None, "out_of_range"
        i = int(d)
        if -(2 ** 31) <= i < 2 ** 31:
            return i, "ok"
        return None, "out_of_range"
    if abs(d) >= Decimal("1e20"):
        return None, "out_of_range"
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None, "out_of_range"
    return q, "ok"


def too_long(v, n):
    return v is not None and n is not None and len(v.rstrip(" ")) > n


def load_rows(folder):
    rows = pq.read_table(f"{folder}/feed_rows.parquet").to_pylist()
    files = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
    return rows, files


def screen(rows, files):
    bad = {}
    for r in rows:
        for c in ("sale_date", "product_release_date", "product_expiry_date"):
            if parse_date(r[c])[1]:
                bad[r["src_file"]] = True
    out = {}
    for f in files:
        absent = sorted(set(LOADER_COLUMNS) - set(f["header"]))
        if absent:
            out[f["file_name"]] = "missing_column:" + absent[0]
        elif bad.get(f["file_name"]):
            out[f["file_name"]] = "bad_date"
        else:
            out[f["file_name"]] = None
    return out


def staged(rows, files):
    reasons = screen(rows, files)
    keep = [r for r in rows if reasons.get(r["src_file"], "x") is None]
    keep.sort(key=lambda r: (r["src_file"].encode("utf-8"), r["src_row"]))
    out = []
    for r in keep:
        s = {c: norm(r[c]) for c in LOADER_COLUMNS}
        s["src_file"], s["src_row"] = r["src_file"], r["src_row"]
        for c in ("sale_date", "product_release_date", "product_expiry_date"):
            s["day:" + c] = parse_date(s[c])[0]
        out.append(s)
    return out


def row_ok(s, spec):
    for col in spec.columns:
        if col.source is None:
            continue
        v = s[col.source]
        if col.kind == "text":
            if col.required and v is None:
                return False
            if too_long(v, col.length):
                return False
        elif col.kind in ("int", "decimal"):
            _, st = number(v, col.kind, col.precision or 10, col.scale or 2)
            if spec is PRODUCTS and col.name == "reviews" and st == "missing":
                return False
            if st in ("not_number", "out_of_range"):
                return False
    return True


def build_dimensions(st):
    dims = {}
    names = []
    seen = set()
    for s in st:
        c = s["product_category"]
        if c is not None and c not in seen:
            seen.add(c)
            if not too_long(c, 100):
                names.append(c)
    dims[CATEGORIES.table] = {n: i + 1 for i, n in enumerate(names)}
    for spec in DIMENSIONS:
        if spec is CATEGORIES:
            continue
        winners = {}
        for s in st:
            key = tuple(s[k] for k in spec.key_sources)
            if any(k is None for k in key) or key in winners:
                continue
            if spec is PETS:
                if any(too_long(k, 50) for k in key):
                    continue
            elif not row_ok(s, spec):
                continue
            winners[key] = s
        dims[spec.table] = {k: (i + 1, s) for i, (k, s) in enumerate(winners.items())}
    return dims


def identity(s):
    q, qs = number(s["sale_quantity"], "int")
    t, ts = number(s["sale_total_price"], "decimal")
    return (
        s["day:sale_date"], s["customer_email"], s["seller_email"], s["product_name"],
        s["store_email"], s["customer_pet_type"], s["customer_pet_breed"],
        ("v", q) if qs == "ok" else ("t", s["sale_quantity"]),
        ("v", t) if ts == "ok" else ("t", s["sale_total_price"]),
        s["seller_first_name"], s["seller_last_name"], s["seller_country"], s["seller_postal_code"],
    )


def distinct_sales(st):
    firsts, copies = {}, {}
    for s in st:
        k = identity(s)
        copies[k] = copies.get(k, 0) + 1
        firsts.setdefault(k, s)
    return firsts, copies


def build_facts(st, dims):
    firsts, _ = distinct_sales(st)
    facts, rejects = [], []
    lookups = [
        ("missing_customer", "dim_customers", ("customer_email",)),
        ("missing_seller", "dim_sellers", ("seller_email",)),
        ("missing_product", "dim_products", ("product_name",)),
        ("missing_store", "dim_stores", ("store_email",)),
        ("missing_pet", "dim_pets", ("customer_pet_type", "customer_pet_breed")),
    ]
    for s in firsts.values():
        ids, reason = [], None
        for name, table, cols in lookups:
            hit = dims[table].get(tuple(s[c] for c in cols))
            ids.append(hit[0] if hit else None)
            if hit is None and reason is None:
                reason = name
        q, qs = number(s["sale_quantity"], "int")
        t, ts = number(s["sale_total_price"], "decimal")
        if reason is None:
            if s["day:sale_date"] is None:
                reason = "bad_date"
            elif qs != "ok":
                reason = "bad_quantity"
            elif ts != "ok":
                reason = "bad_total"
        if reason:
            rejects.append((s["src_file"], s["src_row"], reason))
        else:
            facts.append((s["day:sale_date"], *ids, q, t))
    return facts, rejects
