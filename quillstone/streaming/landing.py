"""Landing folder as a file stream: each new file is parsed once, appended to bronze and
merged into silver.

Every micro-batch appends its rows to bronze under its own batch id (a replayed batch
overwrites its own partition), then re-selects the winning row of each transaction it
touched from all rows this stream has landed so far and upserts those into silver. Rows
of one landing run share one ingestion time, so the winner is decided by the same
tie-break as the batch build and does not depend on how files fall into micro-batches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import cleaning
from quillstone.sources import silver as silver_table
from quillstone.sources.landing import parse_lines, relative_source, with_lineage
from quillstone.sources.tables import Lakehouse

BRONZE = ("bronze", "sales", "txn_bronze")


#: A merge may rewrite much of silver, however few rows it brings. So a micro-batch takes as many
#: files as hold about this many bytes.
BATCH_BYTES = 4 << 30


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder (searched recursively) as a stream of parsed JSON lines.

    Micro-batches hold about ``BATCH_BYTES``, or ``files_per_batch`` files if that is given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = (spark.readStream
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json")
              .option(*limit))
    lines = reader.text(landing_dir).select("value", F.col("_metadata.file_path").alias("_path"))
    return parse_lines(lines, "value")


def merge_landing_batch(lake: Lakehouse, batch: DataFrame, batch_id: str, prefix: str,
                        landing_dir: str, ingested_at: dt.datetime,
                        processed_at: dt.datetime) -> None:
    """One micro-batch: append to bronze, re-decide the touched transactions, merge into
    silver. Running it again with the same ``batch_id`` changes nothing."""
    rows = with_lineage(batch.withColumn("_src", relative_source("_path", landing_dir)),
                        batch_id, ingested_at, source_col="_src")
    lake.append(rows, *BRONZE, batch_col="_batch_id")
    landed = lake.read_appended(*BRONZE, batch_col="_batch_id")
    this = landed.filter(F.col("_batch_id") == batch_id)
    ours = landed.filter(F.col("_batch_id").startswith(prefix))
    touched = cleaning.drop_corrupt(this).select("transaction_id").distinct()
    # Non-NULL ids: re-decide against every row of this run; NULL ids: this batch only.
    candidates = ours.join(touched.filter(F.col("transaction_id").isNotNull()),
                           "transaction_id", "left_semi") \
        .unionByName(this.filter(F.col("transaction_id").isNull()))
    source = cleaning.clean_sales(candidates, processed_at)
    existing = silver_table.read_or_none(lake)
    if existing is not None:
        # A NULL id never matches, so a replayed batch would insert its NULL-id row again;
        # skip a NULL-id row that silver already holds with the same values.
        same = [c for c in source.columns if c != "_processed_timestamp"]
        held = existing.filter(F.col("transaction_id").isNull()).select(*[F.col(c).alias(f"_held_{c}") for c in same])
        alike = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in same])
        source = source.join(held, alike, "left_anti")
    silver_table.merge(lake, source)


def ingest_stream(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str,
                  run_id: str, ingested_at: dt.datetime, processed_at: dt.datetime,
                  files_per_batch: int | None = None):
    """Start the stream and run it until every file present has been taken
    (``availableNow``). Returns the finished query."""
    prefix = f"{run_id}-"

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        merge_landing_batch(lake, batch, f"{prefix}{epoch:06d}", prefix, landing_dir,
                            ingested_at, processed_at)

    query = (landing_stream(spark, landing_dir, files_per_batch).writeStream
             .foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
