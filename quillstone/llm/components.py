"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in ``links`` (a, b), the smallest id it is linked with.

    Alternates two steps until nothing changes: each id's larger neighbours are linked to
    its smallest one, then its smaller neighbours are. Every step aggregates before it
    joins, so an id may have any number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.filter("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                roots.select(F.col("b").alias("id"), F.col("b").alias("component")))
        before = now
