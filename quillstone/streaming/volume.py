"""Snapshot volume monitor on a stream of feature rows.

Rows are counted per snapshot date in Spark's checkpointed streaming state; every
micro-batch stores the updated totals in a table keyed by date. Verdicts are published once
everything that has arrived is counted, so a snapshot spread over several files or
micro-batches is never judged on a part of them. A replayed batch rewrites the same totals,
and a restart resumes from the saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators.drift import volume_drift
from quillstone.sources.tables import Lakehouse

COUNTS = ("monitoring", "volume", "snapshot_counts")
SIGNALS = ("monitoring", "volume", "snapshot_signals")


def monitor_volume(spark: SparkSession, stream: DataFrame, baseline_daily: float,
                   lake: Lakehouse, checkpoint: str, threshold: float = 0.15,
                   date_col: str = "snapshot_date"):
    """Run the monitor over everything available; returns the finished query.

    The state is one count per snapshot date, so it grows by one row a day."""
    counts = (stream.groupBy(F.col(date_col).alias("snapshot_date"))
              .agg(F.count(F.lit(1)).alias("n_rows")))

    def store(batch: DataFrame, epoch: int) -> None:
        old = lake.read_or_none(*COUNTS)
        kept = batch if old is None else old.join(batch.select("snapshot_date"), "snapshot_date",
                                                  "left_anti").unionByName(batch)
        lake.replace(kept, *COUNTS)

    query = (counts.writeStream.outputMode("update")
             .foreachBatch(store)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    counted = lake.read_or_none(*COUNTS)
    if counted is not None:
        n_rows = F.col("n_rows")
        lake.replace(counted.select("snapshot_date", n_rows, *volume_drift(
            F.lit(float(baseline_daily)), n_rows.cast("double"), threshold)), *SIGNALS)
    return query
