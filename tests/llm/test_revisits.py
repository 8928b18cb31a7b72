"""Resolution of "not modified" crawl records. All records are made up."""

import datetime as dt

from quillstone.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id string, record_type string, url string, captured_at timestamp, status int, "
          "headers map<string,string>, body binary")


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_revisits_find_the_latest_earlier_response(spark):
    page = "https://www.Example.org/a/?b=2&a=1&utm_source=x#top"
    rows = [
        ("r1", "response", page, at(1), 200, {"ETag": '"1"', "Content-Length": "3", "Age": "0"}, b"old"),
        ("r2", "response", "http://example.org:80/a?a=1&b=2", at(5), 200, {"ETag": '"2"', "Content-Length": "3"}, b"new"),
        ("r3", "response", page, at(6), 404, {}, b"gone"),
        ("v0", "revisit", page, at(1), 304, {}, None),
        ("v1", "revisit", page, at(2), 304, {"etag": 'W/"1"', "content-length": "0", "age": "9"}, None),
        ("v2", "revisit", page, at(9), 304, {"ETag": '"2"'}, None),
        ("v3", "revisit", page, at(9, 1), 304, {"ETag": '"1"'}, None),
        ("v4", "revisit", page, at(5, 2), 304, None, None),
        ("v5", "revisit", None, at(9), 304, {"ETag": '"1"'}, None),
        ("v6", "revisit", page, None, 304, {"ETag": '"1"'}, None),
    ]
    found = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in found.items()} == {
        "v0": ("unseen", None), "v1": ("resolved", "r1"), "v2": ("resolved", "r2"), "v3": ("changed", None),
        "v4": ("resolved", "r2"), "v5": ("unseen", None), "v6": ("unseen", None)}
    assert found["v1"]["headers"] == {"etag": 'W/"1"', "content-length": "3", "age": "9"}
    assert bytes(found["v1"]["body"]) == b"old" and found["v3"]["headers"] is None
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    same = ["http://example.org/a", "HTTPS://WWW.EXAMPLE.ORG:443/a/", "example.org/a#x", "http://u@example.org/a?utm_id=1"]
    out = spark.createDataFrame([(u,) for u in same], "u string")
    assert {r[0] for r in out.select(canonical_url(out["u"])).collect()} == {"example.org/a"}
