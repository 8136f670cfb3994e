"""Customer identity clusters against a union-find over the same links."""

import re

import pyarrow.parquet as pq

from salesmart.jobs.common import snapshot_from
from salesmart.operators.graph import connected_components
from salesmart.plans.analytics import email_identity_clusters


def _union_find(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in rows:
        keys = [("e", re.sub(r"^\s+|\s+$", "", r["email"]).lower())]
        if r["first_name"] is not None and r["last_name"] is not None and r["postal_code"] is not None:
            keys.append(("p", r["first_name"].lower(), r["last_name"].lower(), r["postal_code"]))
        for k in keys:
            if k in groups:
                union(groups[k], r["customer_id"])
            else:
                groups[k] = r["customer_id"]
    comp = {c: find(c) for c in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {c: (comp[c], sizes[comp[c]]) for c in comp}


def test_clusters_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{folder}/dim_customers.parquet").to_pylist()
    want = _union_find(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in email_identity_clusters(snapshot_from(spark, folder)).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_components_of_chains_stars_and_single_ids(spark):
    chain, star = list(range(100, 140)), [(7, i) for i in range(8, 30)]
    edges = spark.createDataFrame([*zip(chain, reversed(chain)), *zip(chain, chain[1:]), *star, (7, 7)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*chain, *range(7, 30), 3]], "id long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {3: 3} | dict.fromkeys(range(7, 30), 7) | dict.fromkeys(chain, 100)
