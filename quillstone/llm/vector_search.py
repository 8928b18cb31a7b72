"""Exact top-k inner-product search that prunes by vector length and partial sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.llm.common import stored

#: The longest vectors; they give each query its first threshold and the rotation its axes.
HEAD_ROWS = 2048
CHUNK_ROWS = 4096
SLICE_ROWS = 1024
QUERIES_PER_BLOCK = 1024


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """(id, v, length) with each component x as floor(scale * x), x read as a double.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    read = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("id"),
                          vectors[f"`{vector_column}`"].cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (read.filter(F.col("v").isNotNull() & fine)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("long")))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0),
                                                     lambda a, x: a + x.cast("double") * x))))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of whole numbers as doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


class Pruned:
    """Scores of query blocks against vectors in falling order of length.

    A rotation puts most of a vector's length into its first axes. The inner product over
    those axes plus the product of the lengths of what remains (Cauchy-Schwarz) bounds the
    score from above; only pairs whose bound reaches the query's k-th best score so far are
    scored in full. Whole numbers below 2^53 make the scores exact.
    """

    def __init__(self, head: np.ndarray, k: int):
        self.k, width = k, head.shape[1]
        self.axes = np.linalg.svd(head, full_matrices=True)[2].T if len(head) and width else np.eye(width)
        self.lead = max(1, width // 4)

    def turned(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leading rotated parts, the lengths of the rest, and the whole lengths."""
        all_axes = rows @ self.axes
        return (all_axes[:, :self.lead], np.linalg.norm(all_axes[:, self.lead:], axis=1),
                np.linalg.norm(rows, axis=1))

    def search(self, query_ids, queries, floor, ids, vectors):
        """Arrays (query place, id, score) that hold each query's k best among ``vectors``."""
        floor = floor.copy()
        q_lead, q_rest, q_length = self.turned(queries)
        found = [(np.empty(0, int), np.empty(0, np.int64), np.empty(0))]
        for at in range(0, len(ids), SLICE_ROWS):
            part, part_ids = vectors[at:at + SLICE_ROWS], ids[at:at + SLICE_ROWS]
            lead, rest, length = self.turned(part)
            slack = 1e-9 * (1 + q_length.max(initial=0) * length.max(initial=0))
            if not np.any(q_length * length.max(initial=0) + slack >= floor):
                break
            open_pairs = q_lead @ lead.T + np.outer(q_rest, rest) + slack >= floor[:, None]
            open_pairs &= query_ids[:, None] != part_ids[None, :]
            if open_pairs.mean() > 0.05:
                scores = np.where(open_pairs, np.rint(queries @ part.T), -np.inf)
                if len(part_ids) > self.k:
                    floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
                q, v = np.nonzero((scores >= floor[:, None]) & open_pairs)
                s = scores[q, v]
            else:
                q, v = np.nonzero(open_pairs)
                s = np.rint(np.einsum("ij,ij->i", queries[q], part[v]))
            found.append((q, part_ids[v], s))
        q, v, s = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = (place < self.k) & (s >= floor[q])
        return q[best], v[best], s[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: float = 64) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    Queries are the rows for which ``is_query`` holds (a condition on the column ``id``);
    candidates are all rows but those of the query's own id. Components become
    floor(scale * x), so scores are whole numbers; ties go to the smaller id, and a query
    with fewer candidates gets them all. Vectors that are null or hold null or non-finite
    components take no part; shorter vectors count as ending in zeros.

    Vectors are range-partitioned by falling length and packed into chunks. Blocks of
    queries are sent only to chunks whose longest vector can still reach a query's k-th best
    score among the longest vectors of all.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, id_column, vector_column, scale), "vectors")
    width = whole.agg(F.max(F.size("v"))).first()[0] or 0
    head = whole.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).select("id", "v").collect()
    head_ids = np.array([r["id"] for r in head], dtype=np.int64)
    head_rows = _matrix([r["v"] for r in head], width)
    pruned = Pruned(head_rows, k)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[at:at + CHUNK_ROWS]
                yield pd.DataFrame({"top": [part["length"].max()], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [_matrix(part["v"], width).astype(np.int64).tobytes()]})

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = stored(whole.repartitionByRange(parts, F.desc("length"), "id")
                    .sortWithinPartitions(F.desc("length"), "id")
                    .mapInPandas(pack, "top double, ids binary, vectors binary")
                    .withColumn("chunk", F.monotonically_increasing_id()), "vector-chunks")
    tops = [(r["chunk"], r["top"]) for r in chunks.select("chunk", "top").collect()]
    numbers, longest = (np.array(x) for x in zip(*tops, strict=True)) if tops else (np.empty(0, int), np.empty(0))

    def address(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES_PER_BLOCK):
                part = batch.iloc[at:at + QUERIES_PER_BLOCK]
                ids, rows = part["id"].to_numpy(np.int64), _matrix(part["v"], width)
                scores = np.where(ids[:, None] == head_ids[None, :], -np.inf, np.rint(rows @ head_rows.T))
                floor = (np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k
                         else np.full(len(ids), -np.inf))
                lengths = np.linalg.norm(rows, axis=1)
                reach = (np.outer(longest, lengths) * (1 + 1e-9) + 1e-9 >= floor).any(axis=1)
                yield pd.DataFrame({"query_ids": [ids.tobytes()], "queries": [rows.astype(np.int64).tobytes()],
                                    "floor": [floor.tobytes()], "visits": [numbers[reach].tolist()]})

    blocks = (whole.filter(is_query).mapInPandas(
        address, "query_ids binary, queries binary, floor binary, visits array<long>")
        .withColumn("chunk", F.explode("visits")).drop("visits"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                q, v, s = pruned.search(
                    query_ids, np.frombuffer(row.queries, np.int64).reshape(-1, width).astype(float),
                    np.frombuffer(row.floor), ids,
                    np.frombuffer(row.vectors, np.int64).reshape(-1, width).astype(float))
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": v, "score": s.astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks.join(chunks, "chunk").mapInPandas(score, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 best-scoring embeddings for every embedding whose id is divisible by 20."""
    return top_inner_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 20 == 0, k)
