"""Silver and gold jobs against reference SQL, and the lakehouse write semantics."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quillstone.functions import money
from quillstone.operators import marts
from quillstone.plans import sales, sales_sql
from quillstone.plans.common import AS_OF
from tests.compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("job,sql", [
    ("build_silver_sales", sales_sql.SILVER_SALES_SQL),
    ("daily_sales_summary", sales_sql.DAILY_SALES_SUMMARY_SQL),
    ("product_performance", sales_sql.PRODUCT_PERFORMANCE_SQL),
    ("store_performance", sales_sql.STORE_PERFORMANCE_SQL),
    ("customer_lifetime_value", sales_sql.CUSTOMER_LIFETIME_VALUE_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_against_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    actual = getattr(sales, job)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, sql)
    assert_same_rows(actual, expected)


def test_daily_mart_moves_each_sale_once(spark):
    """Different customers and products are counted without copies of the rows; NULL is none."""
    sales_of_a_day = [("T1", "C1", "P1"), ("T2", "C1", "P2"), ("T3", None, "P2"), ("T4", "C2", None)]
    silver = spark.createDataFrame(sales_of_a_day, "transaction_id string, customer_id string, product_id string").selectExpr(
        "*", "DATE'2026-05-01' AS transaction_date_only", "'S1' AS store_id", "1 AS quantity",
        "2D AS gross_amount", "0D AS discount_amount", "2D AS net_amount")
    mart = marts.daily_sales_summary(silver, AS_OF)
    row = mart.first()
    assert (row["transaction_count"], row["unique_customers"], row["unique_products"]) == (4, 2, 2)
    plan = mart._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_sums_and_means_are_those_of_exact_decimals(spark):
    draw = random.Random(1)
    odd = [None, -0.0, 0.005, 1.005, 2.5e-7, -5e-7, 0.1 + 0.2, 123456789.125, 8.5e17]
    rows = [(i % 50, draw.choice([*odd, round(draw.uniform(-900, 900), draw.randint(0, 9))])) for i in range(600)]
    values = spark.createDataFrame([*rows, (50, None)], "k int, v double")
    found = values.groupBy("k").agg(money.exact_sum("v").alias("total"), F.sum(money.exact("v")).alias("total_want"),
                                    money.r2_avg("v").alias("mean"), money.round_half_up(F.avg(money.exact("v"))).alias("mean_want"))
    for r in found.collect():
        assert (r["total"], r["mean"]) == (r["total_want"], r["mean_want"])


def test_amounts_and_date_parts_do_not_move_with_silver(spark, sf0001, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def seen(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    sales.build_silver_sales(spark, sf0001)
    above, below = plans[-1].split("RebalancePartitions")
    for name in ("gross_amount", "net_amount", "transaction_year"):
        assert name in above and name not in below
