import hashlib

from feedkit import make_feed, row

from salesmart.jobs.common import staged_from


def test_feed_rows_are_not_shuffled_to_leave_out_unusable_files(spark, scratch):
    """A feed far above the broadcast limit, whose list of files is far below it."""
    # Made-up descriptions that hardly compress, and one made-up date that makes its file unusable.
    noise = lambda n: "".join(hashlib.sha256(f"{n}-{k}".encode()).hexdigest() for k in range(8))
    feed = make_feed(spark, {
        "MOCK_DATA.csv": [row(product_description=noise(n)) for n in range(1500)],
        "MOCK_DATA (1).csv": [row(sale_date="31/31/2021")],
    })
    feed.rows.write.parquet(f"{scratch}/feed_rows.parquet")
    feed.files.write.parquet(f"{scratch}/feed_files.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16k")
    try:
        staged = staged_from(spark, scratch)
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [tuple(r) for r in staged.groupBy("src_file").count().collect()] == [("MOCK_DATA.csv", 1500)]
    finally:
        spark.conf.set(limit, before)
