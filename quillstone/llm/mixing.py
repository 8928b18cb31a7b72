"""Mix the sources of a corpus to target weights with a low-discrepancy schedule."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quillstone.llm.common import documents, stored, with_running_total, word_count

#: Words that one slot of the schedule takes from a source.
BLOCK_WORDS = 4096
#: Multiples of this number modulo 2^32 are golden-ratio points scaled by 2^32.
GOLDEN = 2654435769
MAX_SOURCES = 100_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], cap: float = 3.0) -> list[float]:
    """Share ``sum(sizes)`` by weight, no source above ``cap`` times its size.

    What a capped source leaves is shared again by weight until no source is above its cap.
    """
    limits = [cap * s for s in sizes]
    targets = [0.0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: limits[i] / weights[i])
    left, weight = float(sum(sizes)), float(sum(weights))
    for i in order:
        targets[i] = min(limits[i], left * weights[i] / weight) if weight > 0 else limits[i]
        left -= targets[i]
        weight -= weights[i]
    return targets


def mix_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """One row per source of ``sized`` (source, size): number, source, source_size, target.

    Sources in code-point order, null last, take the weights in turn. The driver holds this
    list; more than ``MAX_SOURCES`` sources are an error.
    """
    found = (sized.groupBy("source").agg(F.sum("size").alias("size"))
             .orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect())
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mixture has at most {MAX_SOURCES} sources")
    sizes = [r["size"] for r in found]
    targets = capped_targets(sizes, [float(weights[i % len(weights)]) for i in range(len(sizes))], cap)
    rows = [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, targets, strict=True))]
    return sized.sparkSession.createDataFrame(
        rows, f"number int, source {dict(sized.dtypes)['source']}, source_size long, target double")


def slot_schedule(plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which source fills which slot of the mix: slot, number, turn (of that source, from 0).

    Slot i falls on the golden-ratio point frac(i * 0.618...) and goes to the source whose
    stretch of the cumulated target weights holds the point, so any run of slots is close
    to the target weights. Slots that a source no longer needs are left out; those that it
    still lacks after as many slots as the mix has blocks follow at the end, source by source
    in turn. The schedule's length thus does not depend on the smallest target.
    """
    spark = plan.sparkSession
    rows = [r for r in plan.orderBy("number").collect() if r["target"] >= 0.5]
    if not rows:
        return spark.createDataFrame([], "slot long, number int, turn long")
    total = sum(r["target"] for r in rows)
    edges = np.cumsum([r["target"] / total for r in rows])
    numbers = np.array([r["number"] for r in rows])
    slots = math.ceil(total / block_words)

    @pandas_udf("int")
    def source_at(point: pd.Series) -> pd.Series:
        at = np.searchsorted(edges, point.to_numpy(), side="right")
        return pd.Series(numbers[np.minimum(at, len(numbers) - 1)])

    point = F.pmod(F.pmod("id", F.lit(2 ** 31)) * F.lit(GOLDEN), F.lit(2 ** 32)) / F.lit(2.0 ** 32)
    dealt = spark.range(slots).select(F.col("id").alias("slot"), source_at(point).alias("number"))
    turns = with_running_total(dealt, ["number"], F.floor(F.col("slot") / 65536), [F.col("slot")],
                               F.lit(1), "turn")
    needed = plan.select("number", F.ceil(F.round("target") / block_words).alias("needed"))
    given = dealt.groupBy("number").agg(F.count("*").alias("given"))
    lacking = (needed.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .filter("needed > given")
               .withColumn("turn", F.explode(F.sequence(F.col("given"), F.col("needed") - 1))))
    place = slots + (F.col("turn") - F.col("given")) * (int(numbers.max()) + 1) + F.col("number")
    return (turns.join(F.broadcast(needed), "number").filter("turn < needed").select("slot", "number", "turn")
            .unionByName(lacking.select(place.alias("slot"), "number", "turn")))


def mix_sources(sized: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS,
                seed: int = 23) -> DataFrame:
    """The mixed stream: slot, doc_id, from_word, to_word (end excluded).

    ``sized`` has doc_id, source and size (words). Each source's documents are shuffled by
    a seeded hash and laid end to end; its n-th slot takes the n-th block of
    ``block_words`` words, starting over at the end, and its last slot stops at the target.
    A source thus passes over all its documents before it repeats any. Documents without
    words are never taken; an empty table gives an empty stream. Reruns agree.
    """
    numbered = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
        "number", "doc_id", "size", F.xxhash64(F.lit(seed), "doc_id").alias("mixed"))
    words_per_bucket = 200 * block_words
    total = sum(r["source_size"] for r in plan.select("source_size").collect())
    bits = max(1, (total // words_per_bucket).bit_length())
    laid = with_running_total(numbered.filter("size > 0"), ["number"], F.shiftright("mixed", 64 - bits),
                              [F.col("mixed"), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    in_blocks = laid.select(
        "number", "doc_id", "start", (F.col("start") + F.col("size")).alias("stop"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words),
                             F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))

    taken = slot_schedule(plan, block_words).join(F.broadcast(plan), "number")
    first = F.col("turn") * block_words
    last = F.least(first + block_words, F.round("target").cast("long"))
    passes = taken.select(
        "slot", "number", "source_size", first.alias("first"), last.alias("last"),
        F.explode(F.sequence(F.floor(first / F.col("source_size")),
                             F.floor((last - 1) / F.col("source_size")))).alias("lap"))
    cut = passes.select(
        "slot", "number", "lap",
        F.greatest(F.col("first") - F.col("lap") * F.col("source_size"), F.lit(0)).alias("low"),
        F.least(F.col("last") - F.col("lap") * F.col("source_size"), F.col("source_size")).alias("high"))
    wanted = cut.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("low") / block_words), F.floor((F.col("high") - 1) / block_words))))
    edge = F.col("block") * block_words
    low = F.greatest("low", "start", edge)
    high = F.least("high", "stop", edge + block_words)
    return (wanted.join(in_blocks, ["number", "block"]).filter(low < high)
            .select("slot", "doc_id", (low - F.col("start")).alias("from_word"),
                    (high - F.col("start")).alias("to_word")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    sized = stored(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mix-sizes")
    plan = mix_plan(sized)
    taken = mix_sources(sized, plan).groupBy("doc_id").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    listed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target")
    return listed.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def take_mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of a mix, whole: one row for each time that the mix begins a document.

    Keeps the columns of ``docs`` (doc_id, source, text and any others). Documents that the
    mix never reaches are left out, those of raised sources repeat. A row with null id stays
    as often as the documents of its id are taken, which is never.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    begun = (mix_sources(sized, mix_plan(sized)).filter("from_word = 0")
             .groupBy(F.col("doc_id").alias("_taken_id")).agg(F.count("*").cast("int").alias("_times")))
    whole = docs.select(F.col("doc_id").alias("id"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return (whole.join(begun, whole["id"] == begun["_taken_id"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*"))
