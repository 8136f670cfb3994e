"""Complete the "not modified" records of a web archive from earlier captures.

A revisit record says that a page had not changed and has no body.  An as-of
join by canonical URL finds the latest earlier full response.  If validators
agree, the revisit gets that response's body and headers, updated by those
headers that a "not modified" answer may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.url_filter import url_host, url_path

#: Headers that a "not modified" answer updates.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")
#: Captures of one URL are ordered in periods of so many seconds.
PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """Host without `www.` and standard ports, path, and sorted query without tracking parameters."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda x: (x != "") & ~F.regexp(x, F.lit(r"^(utm_[a-z]+|gclid|fbclid)="))))
    path = F.regexp_replace(url_path(url), r"/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def resolve(records: DataFrame, period: int = PERIOD) -> DataFrame:
    """One row per revisit record, completed where possible.

    `records` has `record_id` (unique), `url`, `captured_at` (seconds), `status`,
    `headers` (map with lower-case names), `digest` and `body`.  Status 304 marks
    a revisit and 200 a full response; others are ignored.  Captures of the same
    second follow their ids.  Returns the revisit's `record_id`, `url_key`,
    `captured_at`, `source_id`, `matched` (the validator that agreed: `etag`,
    `last-modified` or `digest`; `none` if the response differs, null if there
    is none), merged `headers` and `body`.  Null URLs match nothing.
    """
    full = F.col("status") == 200
    facts = F.struct("captured_at", "record_id", "digest", F.struct(F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")).alias("marks"))
    slim = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "captured_at", "status", canonical_url(F.col("url")).alias("url_key"), F.floor(F.col("captured_at") / period).alias("period"),
        F.when(full, facts).alias("response"), F.when(~full, facts).alias("own"))
    keyed = slim.where("url_key is not null")
    # Within a period by a window; the last response of earlier periods is carried over.
    ordered = Window.partitionBy("url_key", "period").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = keyed.groupBy("url_key", "period").agg(F.max("response").alias("carried"))
    earlier = Window.partitionBy("url_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("url_key", "period", F.last("carried", ignorenulls=True).over(earlier).alias("carried"))
    found = keyed.withColumn("near", F.last("response", ignorenulls=True).over(ordered)).where("status = 304")
    found = found.join(carried, ["url_key", "period"]).withColumn("source", F.coalesce("near", "carried"))
    found = found.unionByName(slim.where("url_key is null and status = 304"), allowMissingColumns=True)

    tag = lambda side: F.regexp_replace(F.col(side)["marks"]["etag"], "^W/", "")
    both = lambda a, b: a.isNotNull() & b.isNotNull()
    modified = lambda side: F.col(side)["marks"]["modified"]
    matched = (
        F.when(F.col("source").isNull(), None)
        .when(both(tag("own"), tag("source")), F.when(tag("own") == tag("source"), "etag").otherwise("none"))
        .when(both(modified("own"), modified("source")), F.when(modified("own") == modified("source"), "last-modified").otherwise("none"))
        .when(F.col("own.digest") == F.col("source.digest"), "digest").otherwise("none"))
    found = found.select("record_id", "url_key", "captured_at", matched.alias("matched"), F.col("source.record_id").alias("source_id"))
    found = found.withColumn("body_id", F.when(F.col("matched") != "none", F.col("source_id")))

    revisits = records.where("status = 304").select("record_id", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("new"))
    bodies = records.where("status = 200").select(F.col("record_id").alias("body_id"), F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("old"), "body")
    allowed = F.map_filter("new", lambda k, v: k.isin(*UPDATED))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.array_contains(F.map_keys(allowed), k)), allowed)
    return found.join(revisits, "record_id").join(bodies, "body_id", "left").select(
        "record_id", "url_key", "captured_at", "source_id", "matched", F.coalesce(merged, "new").alias("headers"), "body")
