"""Audits of the sales tables: what changed, what was restated, what was refused."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import cleaning, history
from quillstone.plans import sales
from quillstone.plans.common import (AS_OF, LANDING_AGGREGATED_AT, LANDING_AS_OF, LANDING_BATCH_ID,
                                     LANDING_PROCESSED_AT, lakehouse, table)
from quillstone.sources.landing import BRONZE_COLUMNS, ingest_lines, rejected_lines
from quillstone.sources.tables import Lakehouse

#: A change in any of these opens a new version of a sale; the amounts follow from them.
VERSIONED = ["customer_id", "product_id", "store_id", "transaction_date", "quantity", "unit_price",
             "discount_amount", "payment_method"]
QUARANTINED_LINES = ("quarantine", "sales", "landing_lines")
QUARANTINED_SALES = ("quarantine", "sales", "silver_sales")
USABLE_SALES = ("silver", "sales", "usable_sales")
LANDING_REPORT = ("quality", "sales", "landing_files")


def transaction_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each sale has had in bronze, with the time it held.

    A run's rows are cleaned and de-duplicated on their own, as if silver were built from that
    run only. Bronze is shuffled once, by transaction: both the choice within a run and the
    comparison with the run before it find their rows there."""
    bronze = table(spark, data_dir, "txn_bronze").filter(F.col("transaction_id").isNotNull())
    states = cleaning.clean_sales(bronze.repartition("transaction_id"), F.col("_ingestion_timestamp"),
                                  dedup_keys=["transaction_id", "_ingestion_timestamp"])
    versions = history.version_intervals(states, "transaction_id", "_ingestion_timestamp", VERSIONED)
    return versions.select("transaction_id", "version", "valid_from", "valid_to", "customer_id", "product_id",
                           "store_id", "transaction_date", "quantity", "unit_price", "discount_amount",
                           "net_amount", "payment_method")


def daily_sales_restatement(spark: SparkSession, data_dir: str, batch_id: str = LANDING_BATCH_ID,
                            as_of: dt.datetime = AS_OF, ingested_at: dt.datetime = LANDING_AS_OF,
                            processed_at: dt.datetime = LANDING_PROCESSED_AT,
                            aggregated_at: dt.datetime = LANDING_AGGREGATED_AT,
                            lake: Lakehouse | None = None) -> DataFrame:
    """Published day-and-store figures that a landing batch changes, with old and new values.

    The published mart (built first if there is none) stays as it is; the new one is written
    as its next version, and the two versions are compared."""
    lake = lake or lakehouse(spark)
    mart = sales.gold("daily_sales_summary")
    before = lake.read_or_none(*mart)
    if before is None:
        before = sales.daily_sales_summary(spark, data_dir, as_of, lake)
    lake.append(ingest_lines(table(spark, data_dir, "landing_lines"), batch_id, ingested_at), *sales.BRONZE,
                batch_col="_batch_id")
    silver = sales.write_silver(lake, cleaning.clean_sales(sales.bronze_table(spark, data_dir, lake), processed_at))
    after = lake.replace(sales.marts.daily_sales_summary(silver, aggregated_at), *mart)
    keys = ["transaction_date_only", "store_id"]
    measures = [c for c in before.columns if c not in (*keys, "avg_transaction_value", "_aggregated_timestamp")]
    found = history.table_difference(before, after, keys, measures)
    return found.select(*keys, "change", *[F.col(f"{side}.{c}").alias(f"{c}_{side}")
                                           for c in ("transaction_count", "net_revenue") for side in ("before", "after")])


def validate_ingestion(spark: SparkSession, data_dir: str, batch_id: str = LANDING_BATCH_ID,
                       as_of: dt.datetime = LANDING_AS_OF, lake: Lakehouse | None = None) -> DataFrame:
    """Lines of a landing batch that gave no usable sale, each with the reason.

    They are also written to a quarantine table. A second table accounts for every file:
    lines landed, accepted and rejected, and how many are missing from bronze or stand there
    too often (``landing_report``). Bronze is compared row by row with what the lines give, as
    multisets. The batch is ingested first if bronze does not hold it."""
    lake = lake or lakehouse(spark)
    lines = table(spark, data_dir, "landing_lines")
    stored = sales.landed_batch(lake, batch_id)
    if stored is None or stored.isEmpty():
        stored = sales.ingest_landing_batch(spark, data_dir, batch_id, as_of, lake)
    refused = rejected_lines(lines)
    lake.append(refused.withColumn("_batch_id", F.lit(batch_id)), *QUARANTINED_LINES, batch_col="_batch_id")
    quarantined = lake.read_appended(*QUARANTINED_LINES, batch_col="_batch_id").filter(F.col("_batch_id") == batch_id)

    record = F.struct(*[c for c in BRONZE_COLUMNS if c not in ("_source_file", "_ingestion_timestamp", "_batch_id")])
    side = lambda df, n: df.select(F.col("_source_file").alias("file_path"), record.alias("record"), F.lit(n).alias("n"))
    balance = (side(ingest_lines(lines, batch_id, as_of), 1).unionByName(side(stored, -1))
               .groupBy("file_path", "record").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("landed")))
    per_file = balance.groupBy("file_path").agg(
        F.sum("landed").alias("landed"), F.sum(F.greatest("n", F.lit(0))).alias("missing_in_bronze"),
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus_in_bronze"))
    rejected = quarantined.groupBy("file_path").agg(F.count("*").alias("rejected"))
    count = F.coalesce("rejected", F.lit(0))
    report = per_file.join(rejected, "file_path", "left").select(
        "file_path", "landed", (F.col("landed") - count).alias("accepted"), count.alias("rejected"),
        "missing_in_bronze", "surplus_in_bronze")
    lake.append(report.withColumn("_batch_id", F.lit(batch_id)), *LANDING_REPORT, batch_col="_batch_id")
    return quarantined.select("file_path", "line_no", "line", "reason", "bad_fields")


def landing_report(lake: Lakehouse, batch_id: str = LANDING_BATCH_ID) -> DataFrame:
    """What ``validate_ingestion`` found for each file of a batch."""
    return lake.read_appended(*LANDING_REPORT, batch_col="_batch_id").filter(
        F.col("_batch_id") == batch_id).drop("_batch_id")


def reconcile_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every bronze row, counted per run and file.

    A row is corrupt, kept in silver, superseded by a later run, or a repeat of another row of
    its run. The same window that picks silver's rows tells them apart, in one pass."""
    ranked = cleaning.rank_versions(table(spark, data_dir, "txn_bronze"))
    is_valid, first = F.col("_corrupt_record").isNull(), F.col("_rank") == 1
    replaced = F.col("_ingestion_timestamp") < F.col("_newest")
    return ranked.groupBy("_ingestion_timestamp", "_source_file").agg(
        F.count("*").alias("bronze_rows"), F.count_if(is_valid & first).alias("kept_rows"),
        F.count_if(~is_valid).alias("corrupt_rows"), F.count_if(is_valid & replaced).alias("superseded_rows"),
        F.count_if(is_valid & ~first & ~replaced).alias("repeated_rows"))


def late_arrival_profile(spark: SparkSession, data_dir: str, days: int = 1, lake: Lakehouse | None = None) -> DataFrame:
    """Per ingestion run, silver's rows and those that came more than ``days`` times 24 hours
    after their sale."""
    _, silver = sales.current_silver(spark, data_dir, lake)
    delay = F.unix_micros("_ingestion_timestamp") - F.unix_micros("transaction_date")
    return silver.groupBy("_ingestion_timestamp").agg(
        F.count("*").alias("silver_rows"), F.count_if(delay > days * 86_400_000_000).alias("late_rows"))


def quarantine_silver_sales(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                            lake: Lakehouse | None = None) -> DataFrame:
    """Silver sales that break a critical rule, with the rules they break.

    They are written to a table of their own and the remaining sales to another, from which
    marts can be built; together the two are silver."""
    lake, silver = sales.current_silver(spark, data_dir, lake, as_of)
    broken = lambda rules: F.array_compact(F.array(*[F.when(holds, name) for name, holds in rules.items()]))
    critical = {"bronze_transaction_id_not_null": F.col("transaction_id").isNull(),
                "silver_net_amount_valid": F.col("net_amount") < 0,
                "silver_no_future_dates": F.col("transaction_date") > F.lit(as_of).cast("timestamp")}
    warning = {"silver_customer_id_format": ~F.col("customer_id").rlike(r"\ACUST[0-9]{4}\z")}
    judged = silver.withColumns({"errors": broken(critical), "warnings": broken(warning)})
    aside = lake.replace(judged.filter(F.size("errors") > 0), *QUARANTINED_SALES)
    lake.replace(judged.filter(F.size("errors") == 0).drop("errors", "warnings"), *USABLE_SALES)
    return aside.select("transaction_id", "customer_id", "store_id", "transaction_date", "net_amount",
                        "_ingestion_timestamp", "_source_file", "errors", "warnings")
