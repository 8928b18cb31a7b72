"""Silver → gold: the four sales marts, recomputed in full each run.

Each mart is one ``groupBy().agg()``: Spark aggregates partially before the shuffle,
so a hot store, product or customer (the walk-in card holds about a tenth of all sales)
costs one partial row per map task, not one task holding all its rows. Distinct counts
expand rows once per distinct column and de-duplicate before the final shuffle. Only the
daily mart gathers sets instead: what one store sells in one day is small, and its rows
are then shuffled once.

Money sums and means run on exact decimals (see ``functions.money``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstone.functions.money import exact_sum, r2_avg, r2_sum

MARTS = ["daily_sales_summary", "product_performance", "store_performance",
         "customer_lifetime_value"]


def _stamp(df: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    value = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return df.withColumn("_aggregated_timestamp", value)


def _n_different(c: str) -> Column:
    """Number of different values, NULL aside, where a group has few: they are held in memory."""
    return F.size(F.collect_set(c)).cast("bigint")


def daily_sales_summary(silver: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    out = silver.groupBy("transaction_date_only", "store_id").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        r2_sum("gross_amount").alias("gross_revenue"),
        r2_sum("discount_amount").alias("total_discounts"),
        r2_sum("net_amount").alias("net_revenue"),
        _n_different("customer_id").alias("unique_customers"),
        _n_different("product_id").alias("unique_products"),
        r2_avg("net_amount").alias("avg_transaction_value"),
    )
    return _stamp(out, as_of)


def product_performance(silver: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    out = silver.groupBy("product_id", "transaction_year", "transaction_month").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        r2_sum("net_amount").alias("total_revenue"),
        r2_avg("unit_price").alias("avg_unit_price"),
        r2_avg("discount_amount").alias("avg_discount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("store_id").alias("stores_sold_in"),
    )
    return _stamp(out, as_of)


def store_performance(silver: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    out = silver.groupBy("store_id", "transaction_year", "transaction_month").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.round(exact_sum("net_amount"), 2).alias("_revenue"),
        r2_avg("net_amount").alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("products_sold"),
        r2_sum("discount_amount").alias("total_discounts_given"),
    )
    # Revenue per customer divides the already rounded revenue (a double, as stored);
    # no customers → NULL.
    revenue = F.col("_revenue").cast("double")
    per_customer = F.try_divide(revenue, F.col("unique_customers").cast("double"))
    out = out.select(
        "store_id", "transaction_year", "transaction_month", "transaction_count",
        revenue.alias("total_revenue"),
        "avg_transaction_value", "unique_customers", "products_sold", "total_discounts_given",
        F.round(per_customer, 2).alias("revenue_per_customer"),
    )
    return _stamp(out, as_of)


def customer_lifetime_value(silver: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    out = silver.groupBy("customer_id").agg(
        F.count("transaction_id").alias("total_transactions"),
        F.sum("quantity").cast("bigint").alias("total_items_purchased"),
        r2_sum("net_amount").alias("lifetime_value"),
        r2_avg("net_amount").alias("avg_transaction_value"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("product_id").alias("unique_products_purchased"),
        F.count_distinct("store_id").alias("stores_visited"),
    )
    tenure = F.datediff(F.to_date("last_purchase_date"), F.to_date("first_purchase_date"))
    out = out.withColumn("customer_tenure_days", tenure)
    freq = F.try_divide(F.col("total_transactions").cast("double"),
                        (F.col("customer_tenure_days") + 1).cast("double"))
    out = out.withColumn("purchase_frequency", F.round(freq, 4))
    return _stamp(out, as_of)


def build_marts(silver: DataFrame, as_of: dt.datetime | Column) -> dict[str, DataFrame]:
    return {
        "daily_sales_summary": daily_sales_summary(silver, as_of),
        "product_performance": product_performance(silver, as_of),
        "store_performance": store_performance(silver, as_of),
        "customer_lifetime_value": customer_lifetime_value(silver, as_of),
    }
