"""Hard negatives for contrastive training: near misses of other classes for every anchor."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.llm.common import stored

#: Vectors, and anchors, that meet in one task; the number of tasks follows from the row counts.
VECTORS_PER_CHUNK = 65_536
ANCHORS_PER_BLOCK = 65_536
#: Anchors scored at a time within a task.
ANCHORS_PER_STEP = 128
FOUND = "anchor_id long, other_id long, score long"


def labelled_vectors(vectors: DataFrame, id_column: str, label_column: str, vector_column: str,
                     scale: float) -> DataFrame:
    """(id, label, v) with each component x as floor(scale * x), x read as a double.

    Rows with a null id, label or vector, or a null or non-finite component, are left out. Of
    rows that share an id, the one with the smallest label and vector counts."""
    read = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("id"), vectors[f"`{label_column}`"].alias("label"),
                          vectors[f"`{vector_column}`"].cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = read.dropna().filter(fine).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("long")))
    return whole.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers as doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``k`` highest finite scores of each row, the first of
    equals first. Overwrites ``scores``."""
    rows, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        found.append((rows, best, scores[rows, best]))
        scores[rows, best] = -np.inf
    row, column, score = (np.concatenate(x) for x in zip(*found, strict=True))
    real = score > -np.inf
    return row[real], column[real], score[real]


def _against_all(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int, width: int,
                 pick: Callable[[np.ndarray, np.ndarray, pd.DataFrame], list]) -> DataFrame:
    """(anchor_id, other_id, score) that ``pick`` takes from the scores of every block of
    anchors against every chunk of vectors.

    ``pick`` gets the scores (one row per anchor; minus infinity for the anchor itself), which
    of them are of the anchor's label, and the anchors' rows."""
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    chunks = max(2 * tasks, math.ceil(n_vectors / VECTORS_PER_CHUNK))
    blocks = max(1, math.ceil(n_anchors / ANCHORS_PER_BLOCK))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("id", ignore_index=True)
        ids, matrix = right["id"].to_numpy(), _matrix(right["v"], width).T
        labels = pd.factorize(pd.concat([right["label"], left["label"]]))[0]
        found = [(np.empty(0, np.int64),) * 3]
        for at in range(0, len(left) if len(ids) else 0, ANCHORS_PER_STEP):
            part = left.iloc[at:at + ANCHORS_PER_STEP]
            own = part["id"].to_numpy()
            scores = np.rint(_matrix(part["v"], width) @ matrix)
            scores[own[:, None] == ids[None, :]] = -np.inf
            alike = labels[len(ids) + at:len(ids) + at + len(part), None] == labels[None, :len(ids)]
            found += [(own[a], ids[o], s.astype(np.int64)) for a, o, s in pick(scores, alike, part)]
        anchor, other, value = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"anchor_id": anchor, "other_id": other, "score": value}).drop_duplicates()

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = anchors.withColumns({"block": dealt(blocks), "chunk": F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))})
    right = vectors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "chunk": dealt(chunks)})
    return (left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block"))
            .applyInPandas(score, FOUND))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding", scale: float = 256) -> DataFrame:
    """Other-label rows that score a little below an anchor's positives.

    Anchors are the rows for which ``is_anchor`` holds (a condition on the column ``id``). A
    row's score is its whole-number inner product with the anchor; equal scores are ordered
    by id. The positives are the anchor's ``n_positives`` best other rows of its label. For
    each, the first ``n_negatives`` rows of other labels are returned whose score lies within
    ``percent`` of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Anchors without positives, and positives without
    negatives, give no rows; neither does an empty table. See ``labelled_vectors`` for rows
    that take no part. Shorter vectors count as ending in zeros.

    Every task scores one block of anchors against one chunk of vectors and passes on what may
    still be among the first of its kind. These pairs are then shuffled by anchor with a
    secondary sort: under the key (anchor, falling score, id) they stream past, each positive
    opens a window, and negatives are handed out as they come, so no anchor's pairs are ever
    held together.
    """
    low, high = percent
    whole = stored(labelled_vectors(vectors, id_column, label_column, vector_column, scale), "labelled-vectors")
    anchors = whole.filter(is_anchor)
    n_vectors, width = whole.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    sizes = (anchors.count(), n_vectors, width)

    def positives(scores, alike, part):
        yield _highest(np.where(alike, scores, -np.inf), n_positives)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = stored(_against_all(anchors, whole, *sizes, positives)
                  .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n_positives), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("score")).alias("positives"))

    def negatives(scores, alike, part):
        scores[alike] = -np.inf
        goals = np.full((len(part), n_positives), np.nan)
        for row, found in zip(goals, part["positives"], strict=True):
            row[:len(found)] = found
        for goal in goals.T[:, :, None]:
            inside = (100 * scores >= low * goal) & (100 * scores <= high * goal)
            if inside.any():
                yield _highest(np.where(inside, scores, -np.inf), n_negatives)

    far = _against_all(stored(anchors.join(wanted, "id"), "anchors"), whole, *sizes, negatives)
    key = [F.col("anchor_id"), (-F.col("score")).alias("falling"), F.col("is_negative"), F.col("other_id")]
    pairs = near.withColumn("is_negative", F.lit(False)).select(F.struct(*key).alias("key")).unionByName(
        far.withColumn("is_negative", F.lit(True)).select(F.struct(*key).alias("key")))

    def open_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            given = []
            for of, falling, is_negative, other in batch.itertuples(index=False, name=None):
                if of != anchor:
                    anchor, windows = of, []
                if not is_negative:
                    windows.append([other, -falling, 0])
                    continue
                for window in windows:
                    positive, goal, count = window
                    if count < n_negatives and low * goal <= -100 * falling <= high * goal:
                        window[2] += 1
                        given.append((anchor, positive, count + 1, other, goal, -falling))
            yield pd.DataFrame(given, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                               "negative_score"])

    return (pairs.repartition("key.anchor_id").sortWithinPartitions("key").select("key.*")
            .mapInPandas(open_windows, "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 50.

    Every seventh id first moves to the next of the ten classes, so that classes do not
    simply follow the direction of the vectors and near misses exist."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("id") % 50 == 0)
