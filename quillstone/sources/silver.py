"""The silver sales table: one row per transaction, merged by ``transaction_id``.

Rows are placed in monthly partitions by sale date when a transaction is first
written; corrections replace the row in place. A daily batch, whose sales are mostly
recent, therefore rewrites only a few recent months instead of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstone.operators.cleaning import SILVER_COLUMNS, with_amounts, with_date_parts
from quillstone.sources.tables import Lakehouse

SILVER = ("silver", "sales", "silver_sales")
KEYS = ["transaction_id"]


def placement() -> Column:
    """The month a new transaction is filed under (NULL dates share one partition)."""
    return F.date_format(F.col("transaction_date_only"), "yyyy-MM")


def exists(lake: Lakehouse) -> bool:
    return lake.exists(*SILVER)


def read(lake: Lakehouse) -> DataFrame:
    df = lake.read_merged(*SILVER)
    if df is None:
        raise FileNotFoundError("silver table does not exist")
    return df.select(*SILVER_COLUMNS)


def read_or_none(lake: Lakehouse) -> DataFrame | None:
    return read(lake) if exists(lake) else None


def merge(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Upsert cleaned rows (a missing table counts as empty)."""
    lake.merge(source.select(*SILVER_COLUMNS), *SILVER, KEYS, placement())
    return read(lake)


def replace(lake: Lakehouse, rebuilt: DataFrame) -> DataFrame:
    """Replace silver with a table rebuilt from the whole of bronze.

    Amounts and date parts follow from other columns, so they are worked out after the rows
    have moved to their month."""
    lake.replace_merged(rebuilt.select(*SILVER_COLUMNS), *SILVER, placement(),
                        lambda df: df.transform(with_amounts).transform(with_date_parts))
    return read(lake)
