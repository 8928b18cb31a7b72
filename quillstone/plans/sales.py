"""Sales lakehouse jobs: landing → bronze → silver → gold, and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.functions.money import exact_sum, r2, round_half_up
from quillstone.operators import cleaning, marts
from quillstone.operators.profile import (quality_profile, table_counts,
                                          validity_counts)
from quillstone.plans.common import (AS_OF, LANDING_AGGREGATED_AT, LANDING_AS_OF,
                                     LANDING_BATCH_ID, LANDING_PROCESSED_AT,
                                     lakehouse, table)
from quillstone.sources import silver as silver_table
from quillstone.sources.landing import (BRONZE_COLUMNS, ingest_lines, read_landing, relative_source,
                                        with_lineage)
from quillstone.sources.tables import Lakehouse

BRONZE = ("bronze", "sales", "txn_bronze")
SILVER = silver_table.SILVER
# Reports that the end-to-end flow stores beside its tables.
BRONZE_STATS = ("quality", "sales", "bronze_ingestion_stats")
SILVER_PROFILE = ("quality", "sales", "silver_quality_profile")


def gold(name: str) -> tuple[str, str, str]:
    return ("gold", "sales", name)


# ---- building blocks with I/O ----------------------------------------------------
def bronze_table(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Bronze as the job sees it: the existing history plus any batch appended in
    ``lake``. The history is only read, never rewritten."""
    history = table(spark, data_dir, "txn_bronze")
    if lake is None:
        return history
    appended = lake.read_appended(*BRONZE, batch_col="_batch_id", columns=BRONZE_COLUMNS)
    if appended is None:
        return history
    fresh = appended.select("_batch_id").distinct()
    # A batch appended here supersedes any copy of the same batch in the history.
    return (history.join(F.broadcast(fresh), "_batch_id", "left_anti")
                   .unionByName(appended, allowMissingColumns=True))


def write_silver(lake: Lakehouse, rebuilt: DataFrame) -> DataFrame:
    """Replace silver with rows cleaned from the whole of bronze.

    This equals an upsert of all transactions, except that the row without an id, which no
    upsert can match, is replaced as well: a repeated build changes nothing."""
    return silver_table.replace(lake, rebuilt)


def write_marts(lake: Lakehouse, silver: DataFrame, as_of) -> dict[str, DataFrame]:
    """Recompute the four marts and replace each one.

    Silver is a stored table: each mart scans only the columns it needs, which is cheaper than
    keeping most of the table in memory for all four."""
    return {name: lake.replace(df, *gold(name)) for name, df in marts.build_marts(silver, as_of).items()}


def silver_for(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
               lake: Lakehouse | None = None) -> tuple[Lakehouse, DataFrame]:
    lake = lake or lakehouse(spark)
    source = cleaning.clean_sales(bronze_table(spark, data_dir, lake), as_of)
    return lake, write_silver(lake, source)


def current_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None,
                   as_of: dt.datetime = AS_OF) -> tuple[Lakehouse, DataFrame]:
    """Silver as the lakehouse holds it, built from bronze if there is none yet."""
    if lake is not None and silver_table.exists(lake):
        return lake, silver_table.read(lake)
    return silver_for(spark, data_dir, as_of, lake)


# ---- jobs ------------------------------------------------------------------------
def build_silver_sales(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Clean and de-duplicate the whole of bronze into silver: one row per transaction."""
    return silver_for(spark, data_dir, as_of, lake)[1]


def _mart_job(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
            lake: Lakehouse | None = None) -> DataFrame:
        lake, silver = silver_for(spark, data_dir, as_of, lake)
        mart = getattr(marts, name)(silver, as_of)
        return lake.replace(mart, *gold(name))
    job.__name__ = name
    job.__doc__ = f"Build silver from bronze, then recompute and replace the {name} mart."
    return job


daily_sales_summary = _mart_job("daily_sales_summary")
product_performance = _mart_job("product_performance")
store_performance = _mart_job("store_performance")
customer_lifetime_value = _mart_job("customer_lifetime_value")


def store_month_revenue_change(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                               lake: Lakehouse | None = None) -> DataFrame:
    """Each store's revenue against the calendar month before, from the store mart.

    The window looks back by calendar distance, so a missing month gives NULL and is never
    replaced by an older one. Rows without a month neither have nor are a month before."""
    mart = store_performance(spark, data_dir, as_of, lake)
    month = (F.col("transaction_year") * 12 + F.col("transaction_month")).cast("int")
    before = Window.partitionBy("store_id").orderBy("_month").rangeBetween(-1, -1)
    found = mart.withColumn("_month", month).withColumn(
        "previous_revenue", F.when(F.col("_month").isNotNull(), F.max("total_revenue").over(before)))
    change = r2(F.col("total_revenue") - F.col("previous_revenue"))
    return found.withColumn("revenue_change", change).select(
        "store_id", "transaction_year", "transaction_month", "total_revenue", "previous_revenue", "revenue_change",
        F.try_divide(100 * F.col("revenue_change"), F.abs("previous_revenue")).alias("change_pct"))


def refresh_gold_marts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Recompute all four marts from one read of silver; report each mart's size."""
    lake, silver = silver_for(spark, data_dir, as_of, lake)
    written = write_marts(lake, silver, as_of)
    return table_counts(written)


def sales_table_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Row counts of bronze, silver and the four marts after a build."""
    lake, silver = silver_for(spark, data_dir, as_of, lake)
    written = write_marts(lake, silver, as_of)
    return table_counts({"bronze": bronze_table(spark, data_dir, lake), "silver": silver, **written})


def ingestion_stats(bronze: DataFrame) -> DataFrame:
    """Rows in bronze and the first and last ingestion time."""
    return bronze.agg(F.count(F.lit(1)).alias("total_records"),
                      F.min("_ingestion_timestamp").alias("first_ingestion"),
                      F.max("_ingestion_timestamp").alias("last_ingestion"))


def bronze_ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion_stats(table(spark, data_dir, "txn_bronze"))


def silver_quality_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Four counts over silver; non-zero issue counts are warnings. Removes nothing."""
    _, silver = silver_for(spark, data_dir, as_of)
    return quality_profile(silver, as_of)


def rows_per_store(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    _, silver = silver_for(spark, data_dir, as_of)
    return silver.groupBy("store_id").agg(F.count(F.lit(1)).alias("row_count"))


def silver_preview(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, n: int = 5) -> DataFrame:
    """The first ``n`` silver rows by transaction id (code-point order, NULL last).

    ``orderBy().limit()`` plans a distributed top-k; only ``n`` rows reach the final sort."""
    _, silver = silver_for(spark, data_dir, as_of)
    order = F.col("transaction_id").asc_nulls_last()
    top = silver.orderBy(order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(order)))


def bronze_validity_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return validity_counts(table(spark, data_dir, "txn_bronze"), as_of)


def ingest_landing_batch(spark: SparkSession, data_dir: str, batch_id: str = LANDING_BATCH_ID,
                         as_of: dt.datetime = LANDING_AS_OF, lake: Lakehouse | None = None) -> DataFrame:
    """Parse a landing batch into bronze rows and append them to bronze, idempotently
    per batch id. Returns the batch as stored."""
    rows = ingest_lines(table(spark, data_dir, "landing_lines"), batch_id, as_of)
    return _append_batch(lake or lakehouse(spark), rows, batch_id)


def ingest_landing_folder(spark: SparkSession, data_dir: str, landing_dir: str, batch_id: str = LANDING_BATCH_ID,
                          as_of: dt.datetime = LANDING_AS_OF, lake: Lakehouse | None = None) -> DataFrame:
    """Append every JSON line of every file below ``landing_dir`` to bronze as one batch.

    ``_source_file`` is the file's path below the folder. Bronze's ingestion statistics are
    stored; the whole bronze table is returned. The same batch id again changes nothing."""
    lake = lake or lakehouse(spark)
    rows = read_landing(spark, landing_dir)
    _append_batch(lake, with_lineage(rows.withColumn("_source_file", relative_source("_source_file", landing_dir)),
                                     batch_id, as_of), batch_id)
    bronze = bronze_table(spark, data_dir, lake).select(*BRONZE_COLUMNS)
    lake.replace(ingestion_stats(bronze), *BRONZE_STATS)
    return bronze


def landed_batch(lake: Lakehouse, batch_id: str) -> DataFrame | None:
    """The rows of one batch as appended to bronze; None before the first batch."""
    stored = lake.read_appended(*BRONZE, batch_col="_batch_id", columns=BRONZE_COLUMNS)
    return None if stored is None else stored.filter(F.col("_batch_id") == batch_id).select(*BRONZE_COLUMNS)


def _append_batch(lake: Lakehouse, rows: DataFrame, batch_id: str) -> DataFrame:
    lake.append(rows, *BRONZE, batch_col="_batch_id")
    return landed_batch(lake, batch_id)


def upsert_landing_into_silver(spark: SparkSession, data_dir: str,
                               batch_id: str = LANDING_BATCH_ID,
                               ingested_at: dt.datetime = LANDING_AS_OF,
                               processed_at: dt.datetime = LANDING_PROCESSED_AT,
                               as_of: dt.datetime = AS_OF,
                               lake: Lakehouse | None = None) -> DataFrame:
    """Silver as of ``as_of``, then the landing batch appended to bronze, cleaned,
    de-duplicated and merged into silver."""
    lake, _ = silver_for(spark, data_dir, as_of, lake)
    rows = ingest_lines(table(spark, data_dir, "landing_lines"), batch_id, ingested_at)
    lake.append(rows, *BRONZE, batch_col="_batch_id")
    batch = lake.read_appended(*BRONZE, batch_col="_batch_id", columns=BRONZE_COLUMNS) \
        .filter(F.col("_batch_id") == batch_id)
    return silver_table.merge(lake, cleaning.clean_sales(batch, processed_at))


def replay_bronze_runs_into_silver(spark: SparkSession, data_dir: str,
                                   delay: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Silver as the daily job grows it when every bronze run is upserted in order.

    Rather than one merge per run, the replay is one set-based plan with the same result:
    within a run, rows are de-duplicated as in silver; across runs, the latest run of a
    transaction wins; a NULL id never matches, so each run keeps its own NULL-id row.
    Each row is stamped as processed ``delay`` after its run's ingestion."""
    bronze = cleaning.drop_corrupt(table(spark, data_dir, "txn_bronze"))
    per_run_null = F.when(F.col("transaction_id").isNull(), F.col("_ingestion_timestamp"))
    keyed = bronze.withColumn("_null_run", per_run_null)
    processed = F.col("_ingestion_timestamp") + F.make_dt_interval(
        mins=F.lit(int(delay.total_seconds() // 60)))
    rebuilt = cleaning.clean_sales(keyed, processed, dedup_keys=["transaction_id", "_null_run"])
    return silver_table.replace(lakehouse(spark), rebuilt)


def run_sales_flow(spark: SparkSession, data_dir: str, batch_id: str = LANDING_BATCH_ID,
                   as_of: dt.datetime = LANDING_AS_OF,
                   processed_at: dt.datetime = LANDING_PROCESSED_AT,
                   aggregated_at: dt.datetime = LANDING_AGGREGATED_AT,
                   lake: Lakehouse | None = None, env: str = "prod") -> DataFrame:
    """End to end: append the landing batch to bronze with lineage, rebuild silver, store
    bronze's ingestion statistics and silver's quality profile, replace the four marts, and
    report each table's size.

    Re-running with the same batch id changes no table: the append replaces the batch's
    own partition and silver and the marts are rebuilt from the same bronze."""
    lake = lake or lakehouse(spark, env=env)
    rows = ingest_lines(table(spark, data_dir, "landing_lines"), batch_id, as_of)
    lake.append(rows, *BRONZE, batch_col="_batch_id")
    bronze = bronze_table(spark, data_dir, lake)
    silver = write_silver(lake, cleaning.clean_sales(bronze, processed_at))
    lake.replace(ingestion_stats(bronze), *BRONZE_STATS)
    lake.replace(quality_profile(silver, processed_at), *SILVER_PROFILE)
    written = write_marts(lake, silver, aggregated_at)
    return table_counts({"bronze": bronze, "silver": silver, **written})


def customer_cohort_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                              lake: Lakehouse | None = None) -> DataFrame:
    """How many customers of each first-purchase month bought again later, and for how much.

    Sales are first added up per customer and month, so the window that finds a customer's
    first month sees at most one row a month, also for a card that many share."""
    _, silver = current_silver(spark, data_dir, lake, as_of)
    counted = silver.filter(F.col("customer_id").isNotNull() & (F.col("transaction_date") <= F.lit(as_of).cast("timestamp")))
    monthly = counted.groupBy("customer_id", F.trunc("transaction_date_only", "month").alias("month")).agg(
        exact_sum("net_amount").alias("revenue"))
    started = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    found = started.groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count("*").alias("active_customers"), round_half_up(F.sum("revenue")).alias("net_revenue"))
    # Every customer is active in month 0.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "net_revenue")
