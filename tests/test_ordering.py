import random

from salesmart.operators.ordering import assign_ids, first_per_key


def test_first_per_key_keeps_whole_first_row(spark):
    rows = [("b.csv", 1, "k", "late"), ("a.csv", 9, "k", "early"), ("a.csv", 10, "k", "mid"),
            ("a.csv", 3, "j", None), ("b.csv", 2, "j", "x")]
    df = spark.createDataFrame(rows, "src_file string, src_row long, key string, v string")
    got = {r.key: (r.src_file, r.src_row, r.v) for r in first_per_key(df, ["key"], ["v"]).collect()}
    assert got == {"k": ("a.csv", 9, "early"), "j": ("a.csv", 3, None)}


def test_assign_ids_is_dense_in_feed_order_across_buckets(spark):
    rnd = random.Random(7)
    rows = [(f"MOCK_DATA ({rnd.randint(1, 12)}).csv", rnd.randint(1, 5000)) for _ in range(3000)]
    rows = sorted(set(rows))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "src_file string, src_row long")
    got = assign_ids(df, "id", start=100, bucket_rows=64).collect()
    expected = {pos: 101 + i for i, pos in enumerate(rows)}
    assert {(r.src_file, r.src_row): r.id for r in got} == expected
