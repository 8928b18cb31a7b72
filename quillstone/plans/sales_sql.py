"""Reference SQL (DuckDB dialect) for the sales jobs, used to test them.

Each constant states what one job returns, over views named like the input tables.
Money is rounded on exact decimals taken from each double's shortest text form, which
is how the jobs round."""

# Silver: corrupt lines dropped, latest ingestion per transaction id (ties by the raw
# columns in table order, NULLs first), ids upper-cased and space-trimmed, defaults
# filled, amounts and UTC date parts derived.
SILVER_SALES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _ingestion_timestamp DESC, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
             quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, transaction_date ASC NULLS FIRST,
             store_id ASC NULLS FIRST, payment_method ASC NULLS FIRST,
             discount_amount ASC NULLS FIRST, _source_file ASC NULLS FIRST,
             _batch_id ASC NULLS FIRST) AS rn
  FROM txn_bronze WHERE _corrupt_record IS NULL
), filled AS (
  SELECT transaction_id,
         trim(upper(customer_id), ' ') AS customer_id,
         trim(upper(product_id), ' ') AS product_id,
         trim(upper(store_id), ' ') AS store_id,
         transaction_date,
         timezone('UTC', transaction_date) AS utc_date,
         coalesce(quantity, 1) AS quantity,
         coalesce(unit_price, 0.0) AS unit_price,
         coalesce(discount_amount, 0.0) AS discount_amount,
         trim(lower(payment_method), ' ') AS payment_method,
         _ingestion_timestamp, _source_file
  FROM ranked WHERE rn = 1
), amounts AS (
  SELECT *, CAST(round(CAST(CAST(quantity * unit_price AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS gross_amount
  FROM filled
)
SELECT transaction_id, customer_id, product_id, store_id, transaction_date,
       CAST(utc_date AS DATE) AS transaction_date_only,
       CAST(year(utc_date) AS INTEGER) AS transaction_year,
       CAST(month(utc_date) AS INTEGER) AS transaction_month,
       CAST(dayofweek(utc_date) + 1 AS INTEGER) AS transaction_day_of_week,
       quantity, unit_price, discount_amount, gross_amount,
       CAST(round(CAST(CAST(gross_amount - discount_amount AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         AS net_amount,
       payment_method, _ingestion_timestamp,
       TIMESTAMPTZ '2026-07-01 09:00:00+00' AS _processed_timestamp, _source_file
FROM amounts
"""

_EXACT = "CAST(CAST({c} AS VARCHAR) AS DECIMAL(28, 6))"


def _sum2(c: str) -> str:
    return f"CAST(round(sum({_EXACT.format(c=c)}), 2) AS DOUBLE)"


def _avg2(c: str) -> str:
    # Mean in cents rounded half away from zero on integers: s micro-units over n rows.
    s = f"sum(CAST({_EXACT.format(c=c)} * 1000000 AS HUGEINT))"
    n = f"count({c})"
    return (f"CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) AS DOUBLE) / 100")


DAILY_SALES_SUMMARY_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL})
SELECT transaction_date_only, store_id,
       count(transaction_id) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_sum2('gross_amount')} AS gross_revenue,
       {_sum2('discount_amount')} AS total_discounts,
       {_sum2('net_amount')} AS net_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       {_avg2('net_amount')} AS avg_transaction_value,
       TIMESTAMPTZ '2026-07-01 09:00:00+00' AS _aggregated_timestamp
FROM silver GROUP BY transaction_date_only, store_id
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL})
SELECT product_id, transaction_year, transaction_month,
       count(transaction_id) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       {_sum2('net_amount')} AS total_revenue,
       {_avg2('unit_price')} AS avg_unit_price,
       {_avg2('discount_amount')} AS avg_discount,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT store_id) AS stores_sold_in,
       TIMESTAMPTZ '2026-07-01 09:00:00+00' AS _aggregated_timestamp
FROM silver GROUP BY product_id, transaction_year, transaction_month
"""

STORE_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL}),
agg AS (
  SELECT store_id, transaction_year, transaction_month,
         count(transaction_id) AS transaction_count,
         round(sum({_EXACT.format(c='net_amount')}), 2) AS revenue,
         {_avg2('net_amount')} AS avg_transaction_value,
         count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT product_id) AS products_sold,
         {_sum2('discount_amount')} AS total_discounts_given
  FROM silver GROUP BY store_id, transaction_year, transaction_month
)
SELECT store_id, transaction_year, transaction_month, transaction_count,
       CAST(revenue AS DOUBLE) AS total_revenue, avg_transaction_value, unique_customers,
       products_sold, total_discounts_given,
       CASE WHEN unique_customers = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(CAST(revenue AS DOUBLE) / unique_customers AS VARCHAR)
                                 AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS revenue_per_customer,
       TIMESTAMPTZ '2026-07-01 09:00:00+00' AS _aggregated_timestamp
FROM agg
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL}),
agg AS (
  SELECT customer_id,
         count(transaction_id) AS total_transactions,
         CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
         {_sum2('net_amount')} AS lifetime_value,
         {_avg2('net_amount')} AS avg_transaction_value,
         min(transaction_date) AS first_purchase_date,
         max(transaction_date) AS last_purchase_date,
         count(DISTINCT product_id) AS unique_products_purchased,
         count(DISTINCT store_id) AS stores_visited
  FROM silver GROUP BY customer_id
)
SELECT *, CAST(CAST(timezone('UTC', last_purchase_date) AS DATE)
               - CAST(timezone('UTC', first_purchase_date) AS DATE) AS INTEGER) AS customer_tenure_days,
       CAST(round(CAST(CAST(CAST(total_transactions AS DOUBLE)
            / (CAST(timezone('UTC', last_purchase_date) AS DATE)
               - CAST(timezone('UTC', first_purchase_date) AS DATE) + 1) AS VARCHAR) AS DECIMAL(38, 20)), 4)
            AS DOUBLE) AS purchase_frequency,
       TIMESTAMPTZ '2026-07-01 09:00:00+00' AS _aggregated_timestamp
FROM agg
"""

BRONZE_INGESTION_STATS_SQL = """
SELECT count(*) AS total_records, min(_ingestion_timestamp) AS first_ingestion,
       max(_ingestion_timestamp) AS last_ingestion
FROM txn_bronze
"""

# Raw bronze values against the validity predicates; NULL counts as invalid.
BRONZE_VALIDITY_COUNTS_SQL = """
WITH flags AS (
  SELECT coalesce(starts_with(transaction_id, 'TXN') AND length(transaction_id) = 9, false) AS t_ok,
         coalesce(starts_with(customer_id, 'CUST') AND length(customer_id) = 8, false) AS c_ok,
         coalesce(quantity > 0, false) AS q_ok,
         coalesce(transaction_date >= TIMESTAMPTZ '2026-07-01 09:00:00+00' - INTERVAL 366 DAY, false) AS d_ok
  FROM txn_bronze
)
SELECT 'transaction_id_format' AS check_name, count(*) FILTER (WHERE NOT t_ok) AS invalid_rows, count(*) AS total_rows FROM flags
UNION ALL SELECT 'customer_id_format', count(*) FILTER (WHERE NOT c_ok), count(*) FROM flags
UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE NOT q_ok), count(*) FROM flags
UNION ALL SELECT 'date_recent', count(*) FILTER (WHERE NOT d_ok), count(*) FROM flags
"""

SILVER_QUALITY_PROFILE_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL}),
c AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
         count(*) FILTER (WHERE net_amount < 0) AS negative_amounts,
         count(*) FILTER (WHERE transaction_date > TIMESTAMPTZ '2026-07-01 09:00:00+00') AS future_dates
  FROM silver
)
SELECT 'total_records' AS check_name, total_records AS value, 'PASS' AS status FROM c
UNION ALL SELECT 'null_customer_ids', null_customer_ids,
                 CASE WHEN null_customer_ids = 0 THEN 'PASS' ELSE 'WARNING' END FROM c
UNION ALL SELECT 'negative_amounts', negative_amounts,
                 CASE WHEN negative_amounts = 0 THEN 'PASS' ELSE 'WARNING' END FROM c
UNION ALL SELECT 'future_dates', future_dates,
                 CASE WHEN future_dates = 0 THEN 'PASS' ELSE 'WARNING' END FROM c
"""

ROWS_PER_STORE_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL})
SELECT store_id, count(*) AS row_count FROM silver GROUP BY store_id
"""

SILVER_PREVIEW_SQL = f"""
WITH silver AS ({SILVER_SALES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY transaction_id COLLATE "C" ASC NULLS LAST) AS INTEGER) AS position
FROM silver ORDER BY transaction_id COLLATE "C" ASC NULLS LAST LIMIT 5
"""

SALES_TABLE_COUNTS_SQL = f"""
SELECT 'bronze' AS table_name, (SELECT count(*) FROM txn_bronze) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({SILVER_SALES_SQL}))
UNION ALL SELECT 'daily_sales_summary', (SELECT count(*) FROM ({DAILY_SALES_SUMMARY_SQL}))
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM ({PRODUCT_PERFORMANCE_SQL}))
UNION ALL SELECT 'store_performance', (SELECT count(*) FROM ({STORE_PERFORMANCE_SQL}))
UNION ALL SELECT 'customer_lifetime_value', (SELECT count(*) FROM ({CUSTOMER_LIFETIME_VALUE_SQL}))
"""

REFRESH_GOLD_MARTS_SQL = f"""
SELECT * FROM ({SALES_TABLE_COUNTS_SQL}) WHERE table_name NOT IN ('bronze', 'silver')
"""

DISTINCT_CUSTOMER_COUNT_MATCH_SQL = f"""
WITH l AS (SELECT count(DISTINCT customer_id) AS left_count FROM ({SILVER_SALES_SQL})),
     r AS (SELECT count(DISTINCT customer_id) AS right_count FROM ({CUSTOMER_LIFETIME_VALUE_SQL}))
SELECT left_count, right_count, CAST(CASE WHEN left_count = right_count THEN 0 ELSE 1 END AS INTEGER)
       AS violations
FROM l, r
"""

# Revenue of the calendar month before, by a self-join on the month's number.
STORE_MONTH_REVENUE_CHANGE_SQL = f"""
WITH mart AS (
  SELECT store_id, transaction_year, transaction_month, total_revenue,
         transaction_year * 12 + transaction_month AS month
  FROM ({STORE_PERFORMANCE_SQL})
), pairs AS (
  SELECT a.*, b.total_revenue AS previous_revenue,
         CAST(round(CAST(CAST(a.total_revenue - b.total_revenue AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
           AS revenue_change
  FROM mart a LEFT JOIN mart b ON a.store_id IS NOT DISTINCT FROM b.store_id AND b.month = a.month - 1
)
SELECT store_id, transaction_year, transaction_month, total_revenue, previous_revenue, revenue_change,
       CASE WHEN previous_revenue <> 0 THEN 100 * revenue_change / abs(previous_revenue) END AS change_pct
FROM pairs
"""

# Customers on 2026-07-01, from the sales dated before that day.
UPDATE_ML_FEATURES_SQL = f"""
WITH sales AS (
  SELECT * FROM ({SILVER_SALES_SQL})
  WHERE customer_id IS NOT NULL AND transaction_date_only < DATE '2026-07-01'
), totals AS (
  SELECT customer_id, {_avg2('net_amount')} AS basket_value,
         CAST(count(*) FILTER (WHERE transaction_date_only >= DATE '2026-06-01') AS INTEGER) AS visits_30d,
         CAST(DATE '2026-07-01' - max(transaction_date_only) AS DOUBLE) AS days_since_visit,
         {_sum2('discount_amount')} AS discounts, {_sum2('gross_amount')} AS gross,
         min(transaction_date_only) AS first_day
  FROM sales GROUP BY customer_id
)
SELECT DATE '2026-07-01' AS snapshot_date, customer_id, basket_value, visits_30d, days_since_visit,
       CASE WHEN gross <> 0 THEN discounts / gross END AS discount_share,
       CAST(datesub('month', first_day, DATE '2026-07-01') AS INTEGER) AS tenure_months
FROM totals
"""

# One state per transaction and run; a version wherever the state differs from the last one.
TRANSACTION_CHANGE_HISTORY_SQL = f"""
WITH states AS (
  {SILVER_SALES_SQL.replace('PARTITION BY transaction_id', 'PARTITION BY transaction_id, _ingestion_timestamp')}
), marked AS (
  SELECT *, ROW(customer_id, product_id, store_id, transaction_date, quantity, unit_price, discount_amount,
                payment_method) AS state,
         lag(ROW(customer_id, product_id, store_id, transaction_date, quantity, unit_price, discount_amount,
                 payment_method)) OVER w AS before,
         row_number() OVER w AS n
  FROM states WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_id ORDER BY _ingestion_timestamp)
)
SELECT transaction_id,
       CAST(row_number() OVER w AS INTEGER) AS version, _ingestion_timestamp AS valid_from,
       lead(_ingestion_timestamp) OVER w AS valid_to, customer_id, product_id, store_id, transaction_date,
       quantity, unit_price, discount_amount, net_amount, payment_method
FROM marked WHERE n = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY transaction_id ORDER BY _ingestion_timestamp)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH sales AS (
  SELECT *, date_trunc('month', transaction_date_only) AS month FROM ({SILVER_SALES_SQL})
  WHERE customer_id IS NOT NULL AND transaction_date <= TIMESTAMPTZ '2026-07-01 09:00:00+00'
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since_first,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, {_sum2('net_amount')} AS net_revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT _ingestion_timestamp, count(*) AS silver_rows,
       count(*) FILTER (WHERE _ingestion_timestamp > transaction_date + INTERVAL 24 HOUR) AS late_rows
FROM ({SILVER_SALES_SQL}) GROUP BY _ingestion_timestamp
"""

QUARANTINE_SILVER_SALES_SQL = f"""
WITH judged AS (
  SELECT *, list_filter([CASE WHEN transaction_id IS NULL THEN 'bronze_transaction_id_not_null' END,
                         CASE WHEN net_amount < 0 THEN 'silver_net_amount_valid' END,
                         CASE WHEN transaction_date > TIMESTAMPTZ '2026-07-01 09:00:00+00'
                              THEN 'silver_no_future_dates' END], lambda x: x IS NOT NULL) AS errors,
         CASE WHEN NOT regexp_full_match(customer_id, 'CUST[0-9]{{4}}') THEN ['silver_customer_id_format']
              ELSE CAST([] AS VARCHAR[]) END AS warnings
  FROM ({SILVER_SALES_SQL})
)
SELECT transaction_id, customer_id, store_id, transaction_date, net_amount, _ingestion_timestamp, _source_file,
       errors, warnings
FROM judged WHERE len(errors) > 0
"""

# Silver's latest ingestion per transaction decides which rows were superseded.
RECONCILE_BRONZE_TO_SILVER_SQL = f"""
WITH silver AS (SELECT transaction_id, _ingestion_timestamp AS taken, _source_file AS taken_from FROM ({SILVER_SALES_SQL})),
kept AS (
  SELECT taken AS _ingestion_timestamp, taken_from AS _source_file, count(*) AS kept_rows FROM silver GROUP BY ALL
), fates AS (
  SELECT b._ingestion_timestamp, b._source_file, count(*) AS bronze_rows,
         count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS corrupt_rows,
         count(*) FILTER (WHERE _corrupt_record IS NULL AND taken > b._ingestion_timestamp) AS superseded_rows
  FROM txn_bronze b LEFT JOIN silver s ON b.transaction_id IS NOT DISTINCT FROM s.transaction_id
  GROUP BY ALL
)
SELECT _ingestion_timestamp, _source_file, bronze_rows, coalesce(kept_rows, 0) AS kept_rows, corrupt_rows,
       superseded_rows, bronze_rows - corrupt_rows - superseded_rows - coalesce(kept_rows, 0) AS repeated_rows
FROM fates LEFT JOIN kept USING (_ingestion_timestamp, _source_file)
"""
