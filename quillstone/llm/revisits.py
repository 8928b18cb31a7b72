"""Resolve the "not modified" records of a web crawl to the pages that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstone.llm.common import stored

#: Fields of a 304 answer that never replace the stored ones: those that describe the stored
#: body or belong to the connection.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]
#: Captures of a URL are looked through in stretches of this many seconds.
STRETCH = 6 * 3600


def canonical_url(url: Column) -> Column:
    """The form under which captures of one page meet.

    Leaves out scheme, user, ``www.``, default port, fragment, a last slash and tracking
    parameters; the host is in lower case and the parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^.*@|^www\d*\.|\.?(:80|:443)?$", "")
    host = F.regexp_replace(host, r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike("^utm_")))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def _fields(headers: Column) -> Column:
    """Header fields with names in lower case; of fields that then coincide the last stays."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def merged_headers(kept: Column, fresh: Column) -> Column:
    """The stored response's fields, replaced by those of the 304 answer that may replace them."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(NOT_MERGED))
    return F.map_concat(F.map_filter(kept, lambda name, _: ~F.array_contains(F.map_keys(allowed), name)), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the response that it confirms.

    ``records`` has record_id, record_type ('response' or 'revisit'), url, captured_at,
    status, headers (a map) and body. A revisit belongs to the latest earlier response of
    status 200 with the same canonical URL. If both name an entity tag, or else a date of
    last modification, these must agree (weak tags compare like strong ones).

    Returns record_id, url (canonical), captured_at, outcome, response_id, headers, body.
    ``outcome`` is ``resolved``; ``changed`` if the validators disagree; ``unseen`` if there
    is no earlier response, or the revisit's URL or time is null. Only resolved rows have a
    response, its body and the merged headers. Responses that repeat a record_id count once.

    A URL's captures are split by time: the latest response of every earlier stretch is
    found by aggregation, so no URL's history has to be sorted in one task.
    """
    seen = records.select("record_id", "record_type", "status", "captured_at", canonical_url(F.col("url")).alias("url"),
                          _fields(F.col("headers")).alias("fields"), F.unix_micros("captured_at").alias("at"))
    seen = stored(seen.withColumns({
        "stretch": F.floor(F.col("at") / (STRETCH * 1_000_000)),
        "tag": F.regexp_replace(F.col("fields")["etag"], "^W/", ""),
        "modified": F.col("fields")["last-modified"]}), "captures")
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    response = F.when(full, F.struct("at", "record_id", "tag", "modified"))

    placed = seen.filter("url is not null and at is not null")
    latest = placed.groupBy("url", "stretch").agg(F.max(response).alias("last"))
    before = Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("url", "stretch", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("url", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (placed.withColumn("near", F.max(response).over(earlier)).filter("record_type = 'revisit'")
             .join(carried, ["url", "stretch"]).withColumn("of", F.coalesce("near", "carried")))
    alike = F.coalesce(F.col("tag") == F.col("of.tag"), F.col("modified") == F.col("of.modified"), F.lit(True))
    judged = found.select(
        "record_id", "url", "captured_at", "fields",
        F.when(F.col("of").isNull(), "unseen").when(alike, "resolved").otherwise("changed").alias("outcome"),
        F.when(alike, F.col("of.record_id")).alias("response_id"))
    nowhere = seen.filter("record_type = 'revisit' and (url is null or at is null)").select(
        "record_id", "url", "captured_at", "fields", F.lit("unseen").alias("outcome"),
        F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id"))

    bodies = (records.filter(full).select(F.col("record_id").alias("response_id"), _fields(F.col("headers")).alias("kept"),
                                          "body").dropDuplicates(["response_id"]))
    return (judged.unionByName(nowhere).join(bodies, "response_id", "left")
            .select("record_id", "url", "captured_at", "outcome", "response_id",
                    F.when(F.col("outcome") == "resolved", merged_headers(F.col("kept"), F.col("fields"))).alias("headers"),
                    "body"))
