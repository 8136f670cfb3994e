"""URL filters: allow and block rules, looked up by their rarest literal token.

A rule is a host with a path prefix; it fits the host and its subdomains.  Each
rule is indexed under the one of its tokens that the fewest URLs hold.  URL
tokens fetch candidate rules, and only those run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in lower case; empty without `://`."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s:.*?)://", ""))
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s:.*?)://", ""))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels marked by a dot, and path segments that end in a slash marked by one."""
    segments = F.split(path, "/")
    closed = F.slice(segments, 2, F.greatest(F.size(segments) - 2, F.lit(0)))
    return F.array_distinct(F.concat(F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x)), F.transform(closed, lambda x: F.concat(F.lit("/"), x))))


def _literal(text: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, the longest fitting `rule` and its `verdict` to every row.

    `rules` has `host`, `path` and `verdict`.  URLs that no rule fits, null and
    malformed ones among them, get a null rule and the `default` verdict.  Of
    equally long rules the last in text order wins; columns of the same names
    are replaced.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).distinct()
    urls = pages.select(F.col(url_column).alias("_url")).where("_url is not null").distinct()
    urls = urls.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path"))
    held = urls.select("_url", "_host", "_path", F.explode(_tokens(F.col("_host"), F.col("_path"))).alias("token"))
    wanted = rules.select("*", F.explode(_tokens(F.col("rule_host"), F.col("rule_path"))).alias("token"))
    common = held.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    index = wanted.join(common, "token", "left").groupBy("rule_host", "rule_path", "rule_verdict").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?"), _literal(F.col("rule_host")), F.lit("(?![^/])"), _literal(F.col("rule_path")))  # the host ends there
    fits = held.join(index, "token").where(F.regexp(F.concat("_host", "_path"), pattern))
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("_url").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("_best"))
    out = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    return out.join(best, out[url_column] == best["_url"], "left").withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_url", "_best")
