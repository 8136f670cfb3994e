from salesmart.llm import revisits, url_filter


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    want = {
        "http://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://b.a.org/xyz": ("b.a.org", "/xyz", "a.org/x", "block"),
        "a.org/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*want, *want]], "url string, host string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == want
    assert url_filter.judge_urls(pages.where("false"), rules).collect() == []


def test_a_rule_without_a_path_fits_its_own_hosts_only(spark):
    rules = spark.createDataFrame([("example.com", "", "block")], "host string, path string, verdict string")
    want = {"http://example.com": "block", "http://a.example.com/x": "block", "http://example.com/": "block", "http://example.com?x": "block",
            "http://example.com.evil.org/": "allow", "http://example.community/": "allow", "http://example.com:80/": "allow"}
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in want], "url string"), rules).collect()
    assert {r.url: r.verdict for r in got} == want


RECORDS = "record_id string, url string, captured_at long, status int, headers map<string,string>, digest string, body string"


def test_revisits_take_the_latest_earlier_response(spark):
    day = 86_400
    rows = [
        ("a1", "http://www.x.com/p/?utm_source=f", 10, 200, {"etag": '"1"', "server": "s", "date": "d1"}, "h1", "one"),
        ("a2", "https://x.com/p", 20, 304, {"etag": 'W/"1"', "date": "d2", "server": "new"}, None, None),
        ("a3", "https://x.com/p", 3 * day, 304, {}, "h1", None),
        ("a4", "https://x.com/p", 4 * day, 200, {"last-modified": "m"}, "h2", "two"),
        ("a5", "https://x.com/p#top", 4 * day + 1, 304, {"last-modified": "m"}, None, None),
        ("a6", "https://x.com/p", 9 * day, 304, {"last-modified": "other"}, "h2", None),
        ("b1", "https://x.com/q", 5, 304, None, "h1", None),
        ("b2", "https://x.com/q", 6, 200, None, "h1", "late"),
        ("c1", None, 7, 304, None, "h1", None),
    ]
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, RECORDS)).collect()}
    assert {k: (r.source_id, r.matched, r.body) for k, r in got.items()} == {
        "a2": ("a1", "etag", "one"), "a3": ("a1", "digest", "one"), "a5": ("a4", "last-modified", "two"), "a6": ("a4", "none", None),
        "b1": (None, None, None), "c1": (None, None, None)}
    assert got["a2"].headers == {"etag": 'W/"1"', "server": "s", "date": "d2"}
