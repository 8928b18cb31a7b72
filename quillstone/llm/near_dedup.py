"""Near-duplicate documents: MinHash bands find candidates, odd sketches and full sets decide."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm.common import documents, stored
from quillstone.llm.components import connected_components
from quillstone.llm.shingles import shingle_sets

#: The first BANDS * ROWS samples form the bands; all of them go into the sketch.
BANDS, ROWS = 32, 4
SAMPLES = 512
SKETCH_WORDS = 32
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
_FACTORS = np.random.default_rng(3).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(4).integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def most_odd_bits(percent: int = PERCENT) -> int:
    """XOR population count that sketches of linked sets stay under, by four deviations.

    Of the samples of two sets of similarity J about (1 - J) differ, and each difference
    flips two of the sketch's bits; a bit ends odd with probability (1 - exp(-2 flips / bits)) / 2.
    """
    share, bits = 1 - percent / 100, 64 * SKETCH_WORDS
    differing = SAMPLES * share + 4 * math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(bits / 2 * (1 - math.exp(-4 * differing / bits)) + 2 * differing / math.sqrt(bits))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """(set, sample): the smallest value of each sample's hash over the set; none is empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), SAMPLES), dtype=np.uint32)
    for i in range(SAMPLES):
        out[:, i] = np.minimum.reduceat(flat * _FACTORS[i] + _SHIFTS[i], starts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """(set, word): bitmaps in which each sample flips the bit that its value picks."""
    bits = 64 * SKETCH_WORDS
    mixed = (samples ^ np.arange(1, SAMPLES + 1, dtype=np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
    picked = (mixed >> np.uint32(32 - int(math.log2(bits)))) + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(picked.ravel(), minlength=len(samples) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(samples), SKETCH_WORDS)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 1024) -> Iterator[pd.DataFrame]:
    """The batches in slices, so that the sets of fewer texts are held at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _slices(batches):
        sets = list(shingle_sets(batch["text"]))
        full = [i for i, s in enumerate(sets) if len(s)]
        bands, sketch = [[]] * len(sets), [[]] * len(sets)
        for at in range(0, len(full), 256):
            part = full[at:at + 256]
            samples = min_hashes([sets[i] for i in part])
            keys = samples[:, :BANDS * ROWS].reshape(len(part), BANDS, ROWS).astype(np.uint64)
            band = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :]
            for r in range(ROWS):
                band = (band ^ keys[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
                band ^= band >> np.uint64(29)
            for i, b, o in zip(part, band.view(np.int64), odd_sketches(samples), strict=True):
                bands[i], sketch[i] = b, o
        yield pd.DataFrame({"id": batch["id"].array, "n_shingles": [len(s) for s in sets],
                            "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                            "bands": bands, "sketch": sketch})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "items": [s.tobytes() for s in shingle_sets(batch["text"])]})


def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    """Sizes of the intersections of sorted sets."""
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                      for a, b in zip(left, right, strict=True)], dtype="int64")


def _flips(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                for i in range(SKETCH_WORDS)), F.lit(0))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidates")
    named = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = stored(docs.join(named, "id", "left_semi").mapInPandas(_sets, "id long, items binary"), "shingle-sets")
    left, right = (sets.select(F.col("id").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b")
    common = F.pandas_udf(_common, "long")("a_items", "b_items")
    sizes = ((F.octet_length("a_items") + F.octet_length("b_items")) / 8).cast("long")
    return (both.select("a", "b", common.alias("common"), sizes.alias("sizes"))
            .filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept): documents linked by similar five-word shingles.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their sets;
    ``component_id`` is the smallest id that a document reaches over links, and the document
    of that id is kept. Documents without words, or null, are linked with nothing.

    Documents with equal sets are put together first. MinHash samples of the rest form
    bands; documents that agree in a band are candidates. The smallest id of a band's group
    leads it. Every document is compared with the smallest of its leads, then with those that
    it is not yet linked with; groups that are then still in several components compare
    the members outside the largest one with all others, once in the first band that a pair
    shares. No group is paired out in full, and yet none of its links is missed. Before a
    pair's full sets are compared, the parity bitmaps of its samples must be close. Rows with a null id take no part in the
    comparison and come back with themselves as null component, kept. Repeated ids count as
    one document each time they occur.
    """
    texts = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    known = texts.filter("id is not null")
    signed = stored(known.mapInPandas(
        _signatures, "id long, n_shingles long, content binary, bands array<long>, sketch array<long>"), "signatures")
    first = signed.filter("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first_id"))
    grouped = stored(signed.select("id", "n_shingles", "content").join(first, "content", "left")
                     .select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")), "equal-sets")
    distinct = signed.filter("n_shingles > 0").join(
        grouped.filter("id = first_id").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])

    posted = distinct.select("id", F.explode("bands").alias("band"))
    shared = posted.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(shared, "shared-bands")
    members = stored(posted.join(shared.select("band", "lead"), "band"), "band-members")
    sketches = stored(distinct.select("id", "sketch", "bands").join(members.select("id").distinct(), "id", "left_semi"), "sketches")

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose sketches are near enough for their sets to be linked."""
        return (pairs.join(sketches.select(F.col("id").alias("a"), "sketch").alias("x"), "a")
                .join(sketches.select(F.col("id").alias("b"), "sketch").alias("y"), "b")
                .filter(_flips("x", "y") <= most_odd_bits(percent)).select("a", "b"))

    led = members.filter("id != lead")
    nearest = led.groupBy(F.col("id").alias("b")).agg(F.min("lead").alias("a")).select("a", "b")
    links = stored(confirmed(close(nearest), known, percent), "links-to-first-leads")
    parts = connected_components(links)
    # Most documents are now linked with all of their leads. The others try the rest.
    of = lambda x: parts.select(F.col("id").alias(x), F.col("component").alias(f"{x}_part"))
    apart = (led.select(F.col("lead").alias("a"), F.col("id").alias("b")).join(of("a"), "a", "left").join(of("b"), "b", "left")
             .filter(F.coalesce("a_part", "a") != F.coalesce("b_part", "b")).select("a", "b").distinct()
             .join(nearest, ["a", "b"], "left_anti"))
    links = stored(links.unionByName(confirmed(close(apart), known, percent)), "links-to-leads")
    parts = connected_components(links)

    placed = members.join(parts, "id", "left").select("band", "lead", "id", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    open_bands = (sizes.groupBy("band").agg(F.count("*").alias("parts"), F.max_by("part", "n").alias("largest"),
                                            F.sum("n").alias("members"))
                  .filter("parts > 1 and members > 2"))
    placed = stored(placed.join(open_bands.select("band", "largest"), "band").filter("id != lead")
                    .join(sketches, "id"), "open-bands")
    x, y = placed.filter("part != largest").alias("x"), placed.alias("y")
    rest = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") != F.col("y.part"))
                   & ((F.col("y.part") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
                   & (_flips("x", "y") <= most_odd_bits(percent))
                   & (F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.col("x.band")))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = links.unionByName(confirmed(rest, known, percent))

    whole = connected_components(links)
    found = (grouped.join(whole.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
             .withColumn("kept", F.col("id") == F.col("component_id")))
    nameless = texts.filter("id is null").mapInPandas(
        _signatures, "id long, n_shingles long, content binary, bands array<long>, sketch array<long>").select(
        "id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return found.unionByName(nameless)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, the smallest doc_id standing for all."""
    return near_duplicates(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one of smallest doc_id."""
    gone = near_duplicates(docs).filter("not kept").select("id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")
