"""Bronze → silver: drop corrupt lines, keep one row per transaction, normalise ids,
fill defaults, derive amounts and date parts.

Every function is a pure DataFrame transformation; Catalyst collapses the chain into
one projection over the scan, and only the de-duplication shuffles (on
``transaction_id``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstone.functions.money import r2
from quillstone.sources.landing import CORRUPT, SALES_FIELDS

ID_COLUMNS = ["customer_id", "product_id", "store_id"]
CATEGORY_COLUMNS = ["payment_method"]
# Defaults for missing values: one item, no price, no discount.
DEFAULTS = {"quantity": 1, "unit_price": 0.0, "discount_amount": 0.0}

SILVER_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "store_id",
    "transaction_date", "transaction_date_only", "transaction_year", "transaction_month",
    "transaction_day_of_week", "quantity", "unit_price", "discount_amount",
    "gross_amount", "net_amount", "payment_method",
    "_ingestion_timestamp", "_processed_timestamp", "_source_file",
]

# Tie-break for rows of one transaction ingested at the same time: the raw business
# and lineage columns in table order, smallest first, NULLs first.
TIEBREAK_COLUMNS = [n for n, _ in SALES_FIELDS if n != "transaction_id"] + [
    CORRUPT, "_source_file", "_batch_id"]


def drop_corrupt(df: DataFrame) -> DataFrame:
    return df.filter(F.col(CORRUPT).isNull())


def _latest_first(df: DataFrame, order_by: str, tiebreak: list[str]) -> list[Column]:
    return [F.col(order_by).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak if c in df.columns]]


def dedup_latest(df: DataFrame, keys: list[str] | None = None,
                 order_by: str = "_ingestion_timestamp",
                 tiebreak: list[str] | None = None) -> DataFrame:
    """Keep the most recently ingested row per key; NULL keys form one group.

    ``row_number() == 1`` lets Spark plan a partial group limit before the shuffle, so a
    hot key is cut to one row per map task before it moves."""
    keys = keys or ["transaction_id"]
    tiebreak = TIEBREAK_COLUMNS if tiebreak is None else tiebreak
    w = Window.partitionBy(*keys).orderBy(*_latest_first(df, order_by, tiebreak))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def rank_versions(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its ``_rank`` among the sound rows of its transaction, 1 being the
    one that silver keeps, and ``_newest``, the latest ingestion of these rows."""
    same = Window.partitionBy("transaction_id", F.col(CORRUPT).isNull())
    order = same.orderBy(*_latest_first(bronze, "_ingestion_timestamp", TIEBREAK_COLUMNS))
    return bronze.withColumns({"_rank": F.row_number().over(order), "_newest": F.first("_ingestion_timestamp").over(order)})


def normalize_ids(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Upper-case and trim spaces (U+0020 only; tabs stay) from id columns."""
    cols = ID_COLUMNS if cols is None else cols
    return df.withColumns({c: F.trim(F.upper(F.col(c))) for c in cols})


def normalize_categories(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = CATEGORY_COLUMNS if cols is None else cols
    return df.withColumns({c: F.trim(F.lower(F.col(c))) for c in cols})


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    defaults = DEFAULTS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def with_amounts(df: DataFrame) -> DataFrame:
    """gross = r2(quantity * unit_price); net = r2(gross - discount), possibly negative."""
    gross = r2(F.col("quantity") * F.col("unit_price"))
    return (df.withColumn("gross_amount", gross)
              .withColumn("net_amount", r2(F.col("gross_amount") - F.col("discount_amount"))))


def with_date_parts(df: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Date, year, month and day of week (Sunday = 1) in the session zone (UTC)."""
    return df.withColumns({
        "transaction_date_only": F.to_date(F.col(ts)),
        "transaction_year": F.year(F.col(ts)),
        "transaction_month": F.month(F.col(ts)),
        "transaction_day_of_week": F.dayofweek(F.col(ts)),
    })


def with_audit_time(df: DataFrame, name: str, as_of: dt.datetime | Column) -> DataFrame:
    value = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return df.withColumn(name, value)


def project_silver(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)


def clean_sales(bronze: DataFrame, processed_at: dt.datetime | Column,
                dedup_keys: list[str] | None = None) -> DataFrame:
    """The silver transformation of a set of bronze rows, in one lazy plan."""
    return (bronze.transform(drop_corrupt)
                  .transform(lambda d: dedup_latest(d, dedup_keys))
                  .transform(normalize_ids)
                  .transform(normalize_categories)
                  .transform(fill_defaults)
                  .transform(with_amounts)
                  .transform(with_date_parts)
                  .transform(lambda d: with_audit_time(d, "_processed_timestamp", processed_at))
                  .transform(project_silver))
