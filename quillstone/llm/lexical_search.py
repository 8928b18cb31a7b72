"""Ranked search for words: the best documents for every query, found without scoring them all."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.llm.common import documents, stored

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Text that is indexed and searched together, and queries that search it together.
SEGMENT_BYTES = 8 << 20
QUERIES_PER_BLOCK = 256
#: Intervals of at most this many documents are scored and not split.
SCORED_AT_ONCE = 64
#: Intervals that each query splits in one step.
SPLITS_PER_STEP = 8

POSTINGS = "segment long, term string, n long, places binary, ids binary, impacts binary"


# ---- index ------------------------------------------------------------------------
def _index_segment(segment: int, ids: list[int], found: list[Counter], n_docs: int, n_terms: int) -> pd.DataFrame:
    """One row per term with the places, ids and impacts of the documents that hold it.

    Documents are placed by length, so that neighbours have impacts of the same order."""
    lengths = np.array([c.total() for c in found], dtype=np.int64)
    id_array = np.array(ids, dtype=np.int64)
    order = np.lexsort((id_array, lengths))
    place_of = np.empty(len(order), dtype=np.int32)
    place_of[order] = np.arange(len(order), dtype=np.int32)
    doc = np.repeat(np.arange(len(found)), [len(c) for c in found])
    times = np.fromiter((n for c in found for n in c.values()), np.int64, len(doc))
    codes, terms = pd.factorize(np.array([t for c in found for t in c], dtype=object))
    sort = np.lexsort((place_of[doc], codes))
    doc, times, codes = doc[sort], times[sort], codes[sort]
    norm = 12 * (100 - 25 + 25 * lengths[doc] * n_docs // max(n_terms, 1))
    impacts = (1_000_000_000 * times // (1000 * times + norm)).astype(np.int32)
    cuts = np.searchsorted(codes, np.arange(len(terms) + 1)).tolist()
    columns = {"places": place_of[doc], "ids": id_array[doc], "impacts": impacts}
    return pd.DataFrame({"segment": segment, "term": [t.decode() for t in terms], "n": np.diff(cuts)} | {
        name: [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for name, values in columns.items()})


def index_texts(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Posting lists of ``docs`` (id, text), cut into segments of consecutive documents."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"].tolist(), batch["text"], strict=True):
                data = text.encode("utf-8", "replace")
                ids.append(id_)
                found.append(Counter(_TERM_BYTES.findall(data.translate(_LOWER))))
                size += len(data)
                if size >= SEGMENT_BYTES:
                    yield _index_segment(segment, ids, found, n_docs, n_terms)
                    segment, ids, found, size = segment + 1, [], [], 0
        if ids:
            yield _index_segment(segment, ids, found, n_docs, n_terms)

    return docs.mapInPandas(index, POSTINGS)


# ---- search in one segment ----------------------------------------------------------
class Segment:
    """Posting lists of one segment with a range-maximum table over their impacts.

    The lists lie behind one another in one array. Level j of the table holds, for every
    place in it, where the greatest of the next 2^j impacts is."""

    def __init__(self, postings: pd.DataFrame):
        self.number = {term: i for i, term in enumerate(postings["term"])}
        self.starts = np.concatenate([[0], np.cumsum(postings["n"].to_numpy(np.int64))])
        places = np.frombuffer(b"".join(postings["places"]), np.int32).astype(np.int64)
        self.impacts = np.frombuffer(b"".join(postings["impacts"]), np.int32).astype(np.int64)
        self.places, self.n_places = places, int(places.max(initial=-1)) + 1
        self.ids = np.zeros(self.n_places, np.int64)
        self.ids[places] = np.frombuffer(b"".join(postings["ids"]), np.int64)
        self.keys = np.repeat(np.arange(len(postings)), np.diff(self.starts)) * (self.n_places + 1) + places
        level = np.arange(len(places), dtype=np.int32)
        self.table, step = [level], 1
        while 2 * step <= postings["n"].max():
            a, b = level[:-step], level[step:]
            level = np.where(self.impacts[a] >= self.impacts[b], a, b)
            self.table.append(level)
            step *= 2

    def ranges(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents from ``low`` to before ``high`` lie in the terms' lists."""
        base = term * (self.n_places + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def greatest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the greatest impact in each range [a, b); none may be empty."""
        out, levels = np.empty(len(a), np.int64), np.frexp(b - a)[1] - 1
        for j, level in enumerate(self.table):
            at = np.flatnonzero(levels == j)
            x, y = level[a[at]], level[b[at] - (1 << j)]
            out[at] = np.where(self.impacts[x] >= self.impacts[y], x, y)
        return out


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for ``sizes[0]`` numbers, then the same for the next."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def search_segment(segment: Segment, queries: list[tuple[list[str], list[int]]], k: int):
    """Arrays (query, id, score) of the ``k`` best documents for each query (terms, weights).

    Every query begins with one interval, all documents. The sum of its terms' greatest
    impacts bounds the score of any document inside. The intervals with the highest bounds are
    split first, at the document with the greatest weighted impact, which is scored; those
    whose bound falls below the k-th best score found are dropped."""
    known = [[(segment.number[t], w) for t, w in zip(*q, strict=True) if w and t in segment.number] for q in queries]
    n_terms = np.array([len(q) for q in known], np.int64)
    first = np.cumsum(n_terms) - n_terms
    term = np.array([t for q in known for t, _ in q], np.int64)
    weight = np.array([w for q in known for _, w in q], np.int64)
    best = tuple(np.empty(0, np.int64) for _ in range(3))
    floor = np.ones(len(queries), np.int64)

    def lists_of(query, low, high):
        """The parts of the queries' lists inside their intervals: interval, term, from, to."""
        at = np.repeat(np.arange(len(query)), n_terms[query])
        of = _spread(first[query], n_terms[query])
        a, b = segment.ranges(term[of], low[at], high[at])
        filled = b > a
        return at[filled], of[filled], a[filled], b[filled]

    def bound(query, low, high):
        """Open intervals (query, low, high, bound, document to split at)."""
        at, of, a, b = lists_of(query, low, high)
        top = segment.greatest(a, b)
        worth = weight[of] * segment.impacts[top]
        bounds, split = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
        np.add.at(bounds, at, worth)
        rising = np.argsort(worth, kind="stable")
        split[at[rising]] = segment.places[top[rising]]
        return np.stack([query, low, high, bounds, split])

    def score(query, low, high):
        """(query, id, score) of the documents in short intervals that may be among the best."""
        at, of, a, b = lists_of(query, low, high)
        entry, owner = _spread(a, b - a), np.repeat(np.arange(len(a)), b - a)
        cell = at[owner] * SCORED_AT_ONCE + segment.places[entry] - low[at[owner]]
        sums = np.bincount(cell, weight[of][owner] * segment.impacts[entry],
                           minlength=len(query) * SCORED_AT_ONCE).astype(np.int64)
        hit = np.flatnonzero(sums.reshape(-1, SCORED_AT_ONCE) >= floor[query][:, None])
        row, place = np.divmod(hit, SCORED_AT_ONCE)
        return query[row], segment.ids[low[row] + place], sums[hit]

    everyone = np.flatnonzero(n_terms)
    new = np.stack([everyone, np.zeros_like(everyone), np.full_like(everyone, segment.n_places)])
    open_ = np.empty((5, 0), np.int64)
    while new.shape[1] or open_.shape[1]:
        short = new[2] - new[1] <= SCORED_AT_ONCE
        query, ids, scores = (np.concatenate(x) for x in zip(best, score(*new[:, short]), strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = query[place < k], ids[place < k], scores[place < k]
        floor[query[place == k - 1]] = scores[place == k - 1]

        open_ = np.concatenate([open_, bound(*new[:, ~short])], axis=1)
        open_ = open_[:, open_[3] >= floor[open_[0]]]
        open_ = open_[:, np.lexsort((-open_[3], open_[0]))]
        turn = np.arange(open_.shape[1]) - np.searchsorted(open_[0], open_[0])
        query, low, high, _, split = open_[:, turn < SPLITS_PER_STEP]
        open_ = open_[:, turn >= SPLITS_PER_STEP]
        new = np.concatenate([np.stack([query, low, split]), np.stack([query, split, split + 1]),
                              np.stack([query, split + 1, high])], axis=1)
        new = new[:, new[2] > new[1]]
    return best


# ---- the operator -----------------------------------------------------------------
def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(query, term, times). Of rows that share an id, the one with the smallest text counts."""
    texts = queries.groupBy(queries[f"`{id_column}`"].alias("query")).agg(F.min(queries[f"`{text_column}`"]).alias("text"))
    found = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0))
    return (texts.select("query", F.explode(found).alias("term"))
            .groupBy("query", "term").agg(F.count("*").alias("times")))


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", doc_text: str = "text",
                 query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for every query: query, rank (from 1), id, score.

    A document's score sums, over the query's terms with repeats, the term's weight (higher
    for rarer terms) times its impact, which grows with its occurrences and falls with the
    document's length; both are whole numbers. Equal scores are ordered by id, and documents
    that share no weighted term with a query are not returned. Texts that are null or hold no
    term match nothing; documents that repeat an id count one by one; empty tables give an
    empty result.

    Documents are indexed in segments, within the tasks that read them. Only the posting lists
    of terms that some query holds are stored. Each segment is then searched by each block of
    queries that shares a term with it (see ``search_segment``).
    """
    texts = docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), docs[f"`{doc_text}`"].alias("text")).dropna()
    length = F.regexp_count("text", F.lit(TERM)).cast("long")
    n_docs, n_terms = texts.select(length.alias("n")).agg(F.count_if(F.col("n") > 0),
                                                         F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = stored(query_terms(queries, query_id, query_text), "query-terms")
    postings = stored(index_texts(texts, n_docs, n_terms)
                      .join(asked.select("term").distinct(), "term", "left_semi"), "postings")

    held = postings.groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    blocks = max(1, -(-asked.select("query").distinct().count() // QUERIES_PER_BLOCK))
    weighted = stored(asked.join(held, "term").select(
        "query", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), "term",
        (F.col("times") * weight).alias("weight")), "query-weights")
    wanted = postings.join(weighted.select("term", "block").distinct(), "term")
    packed = weighted.groupBy("block", "query").agg(F.collect_list(F.struct("term", "weight")).alias("pairs"))
    packed = packed.select("block", "query", F.col("pairs.term").alias("terms"), F.col("pairs.weight").alias("weights"))
    visits = stored(wanted.select("segment", "block").distinct().join(packed, "block"), "query-visits")

    def search(lists: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        given = list(zip(asking["terms"], asking["weights"], strict=True))
        query, ids, scores = search_segment(Segment(lists), given, k)
        return pd.DataFrame({"query": asking["query"].to_numpy()[query], "id": ids, "score": scores})

    schema = T.StructType([asked.schema["query"], T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (wanted.groupBy("segment", "block").cogroup(visits.groupBy("segment", "block")).applyInPandas(search, schema)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The documents closest in wording to each benchmark item, such as those that quote it."""
    found = search_texts(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
