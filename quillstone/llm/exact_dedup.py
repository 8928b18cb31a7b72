"""Find identical texts by sorting the corpus by content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm.common import documents, stored

#: Bytes of a text that the sort looks at first. The driver samples no more of any text.
HEAD_BYTES = 64


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted stretch.

    Each text is compared in full with the one before it, across batch borders too.
    """
    stretch, run, before = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("content")
        new = np.ones(len(content), dtype=bool)
        new[0] = before is None or content[0].as_py() != before
        if len(content) > 1:
            new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        run, before = int(runs[-1]), content[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"),
             pa.array(np.full(len(runs), stretch, dtype=np.int32)), pa.array(runs.astype(np.int64))],
            names=["id", "digest", "stretch", "run"])


def group_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Sampled splitters range-partition the texts by their first bytes and, where these agree,
    by digest; an external sort in the same order puts equal texts side by side, and
    neighbours are compared in full. Ids are part of the sort key, so a
    text that fills a large part of the corpus spreads over many tasks; runs that touch the
    border of a sorted stretch are put together by the digest of their text. ``keep`` says
    whether the smallest or the largest id of a group stays.

    Null texts count as empty ones. A null id is never the one that stays unless its whole
    group has none; rows that repeat an id are counted each.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    content = F.coalesce(docs[f"`{text_column}`"], F.lit("")).cast("binary")
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), content.alias("content"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["head", "digest", "id"]
    placed = (rows.withColumns({"head": F.substring("content", 1, HEAD_BYTES),
                                "digest": F.unhex(F.sha2("content", 256))})
              .repartitionByRange(parts, *key).sortWithinPartitions(*key).select("id", "content", "digest"))
    kind = placed.schema["id"].dataType.simpleString()
    marked = stored(placed.mapInArrow(_mark_runs, f"id {kind}, digest binary, stretch int, run long"),
                    "equal-texts")

    chosen = F.min("id") if keep == "smallest" else F.max("id")
    runs = marked.groupBy("stretch", "run").agg(
        F.first("digest").alias("digest"), chosen.alias("id"), F.count("*").alias("n"))
    last = marked.groupBy("stretch").agg(F.max("run").alias("last_run"))
    runs = stored(runs.join(F.broadcast(last), "stretch")
                  .withColumn("at_border", (F.col("run") == 0) | (F.col("run") == F.col("last_run"))), "text-runs")
    joined = runs.filter("at_border").groupBy("digest").agg(
        chosen.alias("keep_id"), F.sum("n").alias("group_size"))
    groups = (runs.filter("not at_border").select("stretch", "run", F.col("id").alias("keep_id"),
                                                  F.col("n").alias("group_size"))
              .unionByName(runs.filter("at_border").join(joined, "digest")
                           .select("stretch", "run", "keep_id", "group_size")))
    return (marked.join(groups, ["stretch", "run"])
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents; of each group the row with the largest doc_id stays."""
    return (group_equal_texts(documents(spark, data_dir), keep="largest")
            .withColumnRenamed("id", "doc_id"))
