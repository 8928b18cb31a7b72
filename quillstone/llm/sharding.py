"""Cut a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm.common import documents, stored, with_running_total

#: Rows sorted together in one step; the number of buckets follows from the row count.
ROWS_PER_BUCKET = 20_000


def interleave_into_shards(rows: DataFrame, id_column: str, source_column: str,
                           n_shards: int, seed: int = 17) -> DataFrame:
    """Proportional stratified interleaving: every shard gets each source's share.

    The rows of each source are shuffled by a seeded hash of their id and ranked. A row's
    fractional rank, (rank + 1/2) / rows of its source, spreads every source evenly over
    (0, 1). All rows are sorted by it and cut into ``n_shards`` stretches whose row counts
    differ by one at most; in each, a source's rows differ from its share by one at most.

    Returns ``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0);
    input columns of those names are replaced. A null source is a source of its own, null
    and repeated ids are rows like others, and an empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*[rows[f"`{c}`"] for c in kept]).alias("row"),
                        F.struct(rows[f"`{source_column}`"].alias("s")).alias("source"),
                        F.xxhash64(F.lit(seed), rows[f"`{id_column}`"]).alias("mixed"))
    keyed = stored(keyed, "shard-rows")
    total = keyed.count()
    bits = max(1, (total // ROWS_PER_BUCKET).bit_length())
    ranked = with_running_total(keyed, ["source"], F.shiftright("mixed", 64 - bits),
                                [F.col("mixed"), F.col("row")], F.lit(1), "rank")
    of_source = keyed.groupBy("source").agg(F.count("*").alias("n"))
    spread = (ranked.join(of_source, "source")
              .withColumn("part", (2 * F.col("rank") + 1) / (2 * F.col("n")))
              .withColumn("everything", F.lit(0)))
    placed = with_running_total(spread, ["everything"], F.floor(F.col("part") * 2 ** bits),
                                [F.col("part"), F.col("source"), F.col("rank")], F.lit(1), "place")
    shard = F.floor(F.col("place") * n_shards / F.lit(max(total, 1)))
    start = F.ceil(F.col("shard") * total / F.lit(n_shards))
    return (placed.withColumn("shard", shard.cast("int"))
            .select("row.*", "shard", (F.col("place") - start).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """All documents in ``n_shards`` shards of equal row counts and equal mixture."""
    docs = documents(spark, data_dir)
    sized = docs.select("doc_id", "source",
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return (interleave_into_shards(sized, "doc_id", "source", n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "source"))
