"""Helpers shared by the corpus operators: stored steps and exact distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.session import new_workspace

#: Words are maximal runs of bytes other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs a re-read and not a recomputation, and joins know the table's true size.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(df: DataFrame, **columns: str) -> DataFrame:
    """The named columns under new names; other columns, whatever their names, are left out."""
    return df.select(*[df[f"`{name}`"].alias(alias) for alias, name in columns.items()])


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(df: DataFrame, within: Sequence[str], bucket: Column,
                       order: Sequence[Column], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows that come before, within each group.

    ``bucket`` is an integer that never falls along ``order``. Rows are sorted bucket by
    bucket in parallel and offset by the totals of the earlier buckets, so one group may
    hold most of the rows. Columns in ``within`` must not be null. Rows equal in all of
    ``order`` may change places between runs.
    """
    keys = [*within, "_bucket"]
    rows = df.withColumns({"_bucket": bucket, "_amount": amount})
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(offsets, keys)
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_amount", "_inside", "_offset"))
