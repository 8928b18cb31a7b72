"""Lakehouse tables: upserts under skew, schemas, expiry and file sizes."""

import datetime as dt

from pyspark.sql import functions as F

from quillstone.plans import sales
from quillstone.plans.common import LANDING_AS_OF, LANDING_PROCESSED_AT, lakehouse
from quillstone.sources import silver
from quillstone.sources.landing import parse_lines
from quillstone.sources.tables import Lakehouse
from quillstone.streaming.landing import merge_landing_batch

TABLE = ("silver", "test", "rows")


#: Some joins shuffle and some broadcast, in partitions that are not merged alike.
UNEVEN = {"autoBroadcastJoinThreshold": "100k", "adaptive.autoBroadcastJoinThreshold": "100k", "shuffle.partitions": 12}


def test_merge_with_unevenly_filled_partitions(spark, sql_settings):
    """Both sides of the upsert are joined by key, and their partitions are merged differently."""
    lake = lakehouse(spark)
    old = spark.range(200_000).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"),
                                      F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("filler"))
    lake.replace_merged(old, *TABLE, F.substring("k", -1, 1))
    sql_settings(UNEVEN)
    new = spark.range(199_000, 203_000).select(F.col("id").cast("string").alias("k"), F.lit("new").alias("v"),
                                               F.lit("").alias("filler"))
    new = new.unionByName(new.limit(1).withColumn("k", F.lit(None).cast("string")))
    merged = lake.merge(new, *TABLE, ["k"], F.substring("k", -1, 1))
    assert sorted(merged.groupBy("v").count().collect()) == [("new", 4001), ("old", 199_000)]
    assert merged.filter("v = 'new'").select("k").distinct().count() == 4001


def test_landing_batches_join_by_shuffle_and_broadcast(spark, data_root, sql_settings):
    data_dir, lake = f"{data_root}/sf0.1", lakehouse(spark)
    sales.build_silver_sales(spark, data_dir, lake=lake)
    lines = spark.read.parquet(f"{data_dir}/landing_lines.parquet").select("line", F.col("file_path").alias("_path"))
    sql_settings(UNEVEN)
    for number in range(2):
        part = parse_lines(lines.filter(F.pmod(F.hash("_path"), F.lit(2)) == number))
        merge_landing_batch(lake, part, f"run-{number}", "run-", "/nowhere", LANDING_AS_OF, LANDING_PROCESSED_AT)
    known = F.col("transaction_id").isNotNull()
    batch = sales.upsert_landing_into_silver(spark, data_dir).filter(known)
    streamed = silver.read(lake).filter(known)
    columns = [c for c in batch.columns if c != "_source_file"]
    assert streamed.count() == batch.count()
    assert streamed.select(*columns).exceptAll(batch.select(*columns)).isEmpty()


def test_appended_columns_widen_the_table(spark):
    lake, table = lakehouse(spark), ("ml", "test", "runs")
    assert lake.read_appended(*table, batch_col="run") is None
    lake.append(spark.createDataFrame([(1, "007")], "a int, run string"), *table, batch_col="run")
    lake.append(spark.createDataFrame([("x", "8")], "b string, run string"), *table, batch_col="run")
    assert sorted(lake.read_appended(*table, batch_col="run").select("run", "a", "b").collect()) == [
        ("007", 1, None), ("8", None, "x")]


def test_only_own_outdated_versions_are_deleted(spark):
    lake, table = lakehouse(spark), ("gold", "test", "mart")
    for number in range(3):
        last = lake.replace(spark.range(number + 1), *table)
    other = Lakehouse(spark, lake.root)
    assert len(other.drop_outdated(*table)) == 2
    assert len(lake.drop_outdated(*table, keep_for=dt.timedelta(hours=1))) == 2
    assert lake.drop_outdated(*table) == [] and last.count() == other.read(*table).count() == 3
