"""Landing parse, bronze append, upsert and replay against direct Python versions."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillstone.operators import cleaning
from quillstone.plans import sales
from quillstone.plans.common import lakehouse
from quillstone.sources import silver as silver_table
from quillstone.sources.landing import parse_lines, read_landing

STRINGS = ["transaction_id", "customer_id", "product_id", "store_id", "payment_method"]


def _parse(line):
    """Brute-force reading of one landing line: (fields, corrupt)."""
    try:
        obj = json.loads(line)
    except ValueError:
        try:
            obj = json.loads(line.replace("'", '"')) if line.startswith("{'") else None
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        return {}, True
    out, bad = {}, False
    for k in STRINGS:
        v = obj.get(k)
        ok = v is None or isinstance(v, str)
        out[k], bad = (v if ok else None), bad or not ok
    v = obj.get("quantity")
    ok = v is None or (isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31)
    out["quantity"], bad = (v if ok else None), bad or not ok
    for k in ("unit_price", "discount_amount"):
        v = obj.get(k)
        ok = v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))
        out[k], bad = (float(v) if ok and v is not None else None), bad or not ok
    v = obj.get("transaction_date")
    try:
        ts = None if v is None else pd.Timestamp(v)
        if ts is not None and ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        out["transaction_date"] = None if ts is None else ts.tz_convert("UTC").tz_localize(None)
    except (ValueError, TypeError):
        out["transaction_date"], bad = None, True
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = sales.ingest_landing_batch(spark, data_dir).select(
        "_source_file", "transaction_id", "customer_id", "quantity", "unit_price",
        "transaction_date", "_corrupt_record").toPandas()
    lines = spark.read.parquet(f"{data_dir}/landing_lines.parquet").toPandas()
    assert len(got) == len(lines)
    expected = [(r.file_path, r.line) for r in lines.itertuples()]
    exp_corrupt = sorted(line for _, line in expected if _parse(line)[1])
    got_corrupt = sorted(got["_corrupt_record"].dropna())
    assert got_corrupt == exp_corrupt
    ok_rows = sorted((str(_parse(line)[0].get("transaction_id")), str(_parse(line)[0].get("quantity")))
                     for _, line in expected if not _parse(line)[1])
    got_ok = got[got["_corrupt_record"].isna()]
    got_rows = sorted((str(t), str(None if pd.isna(q) else int(q)))
                      for t, q in zip(got_ok["transaction_id"], got_ok["quantity"]))
    assert got_rows == ok_rows


def test_append_is_idempotent_per_batch(spark, sf001):
    lake = lakehouse(spark)
    first = sales.ingest_landing_batch(spark, sf001, lake=lake).count()
    second = sales.ingest_landing_batch(spark, sf001, lake=lake).count()
    assert first == second
    assert sales.bronze_table(spark, sf001, lake).count() == \
        spark.read.parquet(f"{sf001}/txn_bronze.parquet").count() + first


def test_dedup_tie_break_on_raw_columns(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("T1", " cust1", 1, ts), ("T1", "CUST1", 1, ts), ("T1", None, 5, ts),
            ("T2", "X", 1, ts), ("T2", "A", 1, ts - dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, quantity int, "
                                     "_ingestion_timestamp timestamp")
    got = {r.transaction_id: (r.customer_id, r.quantity) for r in cleaning.dedup_latest(
        df, tiebreak=["customer_id", "quantity"]).collect()}
    assert got == {"T1": (None, 5), "T2": ("X", 1)}


def test_replay_matches_sequential_upserts(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/txn_bronze.parquet").toPandas()
    bronze = bronze[bronze["_corrupt_record"].isna()]
    state, null_rows = {}, 0
    for ts, run in sorted(bronze.groupby("_ingestion_timestamp"), key=lambda kv: kv[0]):
        ids = run["transaction_id"]
        null_rows += int(ids.isna().any())
        for tid in ids.dropna().unique():
            state[tid] = ts
    got = sales.replay_bronze_runs_into_silver(spark, sf0001).toPandas()
    assert int(got["transaction_id"].isna().sum()) == null_rows
    non_null = got.dropna(subset=["transaction_id"])
    assert len(non_null) == len(state)
    for tid, ts, processed in zip(non_null["transaction_id"], non_null["_ingestion_timestamp"],
                                  non_null["_processed_timestamp"]):
        assert pd.Timestamp(ts) == pd.Timestamp(state[tid])
        assert pd.Timestamp(processed) - pd.Timestamp(ts) == pd.Timedelta(minutes=30)
    silver = sales.build_silver_sales(spark, sf0001).drop("_processed_timestamp")
    replay = sales.replay_bronze_runs_into_silver(spark, sf0001).drop("_processed_timestamp")
    assert silver.filter(F.col("transaction_id").isNotNull()).exceptAll(replay).count() == 0


def test_sales_flow_rerun_changes_nothing(spark, sf0001):
    lake = lakehouse(spark)
    first = {r.table_name: r.row_count for r in sales.run_sales_flow(spark, sf0001, lake=lake).collect()}
    second = {r.table_name: r.row_count for r in sales.run_sales_flow(spark, sf0001, lake=lake).collect()}
    assert first == second
    assert lake.read(*sales.BRONZE_STATS).first().total_records == first["bronze"]
    assert lake.read(*sales.SILVER_PROFILE).count() == 4


def test_repeated_build_leaves_silver_and_marts_alone(spark, data_root):
    lake, names = lakehouse(spark), ["daily_sales_summary", "customer_lifetime_value"]
    seen = []
    for _ in range(2):
        sales.refresh_gold_marts(spark, f"{data_root}/odd", lake=lake)
        tables = [silver_table.read(lake), *[lake.read(*sales.gold(n)) for n in names]]
        seen.append([sorted(map(repr, t.collect())) for t in tables])
    assert seen[0] == seen[1]


def test_malformed_lines_keep_their_text_and_typed_fields(spark, tmp_path):
    # Landing lines made up for the test: each but the first and last breaks one rule.
    sale = '{"transaction_id": "T1", "quantity": 2, "unit_price": 3}'
    no_object = [sale + " " + sale, sale + "," + sale, sale + "] x", "", "5", "[]", sale[:-1],
                 '{"unit_price": NaN}']
    wrong = {'{"transaction_id": 7, "quantity": 2}': (None, 2, None, None),
             '{"transaction_id": "T1", "quantity": "2"}': ("T1", None, None, None),
             '{"transaction_id": "T1", "quantity": 2.5}': ("T1", None, None, None),
             '{"transaction_id": "T1", "quantity": 3000000000}': ("T1", None, None, None),
             '{"transaction_id": "T1", "unit_price": "NaN"}': ("T1", None, None, None),
             '{"transaction_id": {"a": 1}, "unit_price": 1.5}': (None, None, 1.5, None),
             '{"transaction_id": "T1", "transaction_date": 20260701}': ("T1", None, None, None),
             '{"transaction_id": "T1", "transaction_date": "soon"}': ("T1", None, None, None)}
    right = {sale: ("T1", 2, 3.0, None),
             "{'transaction_id': null, 'transaction_date': '2026-07-01T12:00:00+02:00', 'new': [1]}":
                 (None, None, None, dt.datetime(2026, 7, 1, 10))}
    lines = [*right, *no_object, *wrong]
    path = tmp_path / "day" / "a.json"
    path.parent.mkdir()
    path.write_text("\n".join(lines) + "\n")
    expected = sorted([*((*v, None) for v in right.values()), *((None,) * 4 + (t,) for t in no_object),
                       *((*v, t) for t, v in wrong.items())], key=repr)
    for parsed in (parse_lines(spark.createDataFrame([(t,) for t in lines], "line string")),
                   read_landing(spark, str(tmp_path))):
        rows = parsed.select("transaction_id", "quantity", "unit_price", "transaction_date", "_corrupt_record")
        assert sorted(map(tuple, rows.collect()), key=repr) == expected
    assert parse_lines(spark.createDataFrame([(None,)], "line string")).first()["_corrupt_record"] == ""


def test_merge_table_keeps_keys_in_place(spark):
    from pyspark.sql import functions as F
    from quillstone.sources.tables import Lakehouse
    lake = Lakehouse(spark, lakehouse(spark).root)
    schema = "transaction_id string, d date, v int"
    place = F.date_format("d", "yyyy-MM")
    first = spark.createDataFrame([("a", dt.date(2026, 1, 5), 1), ("b", None, 1),
                                   ("c", dt.date(2026, 2, 1), 1), (None, None, 1)], schema)
    lake.merge(first, "silver", "s", "t", ["transaction_id"], place)
    # 'a' changes month, 'b' gets a date, 'd' is new, a NULL key is inserted again.
    second = spark.createDataFrame([("a", dt.date(2026, 3, 1), 2), ("b", dt.date(2026, 3, 2), 2),
                                    ("d", dt.date(2026, 3, 3), 2), (None, None, 2)], schema)
    out = lake.merge(second, "silver", "s", "t", ["transaction_id"], place)
    got = sorted((r.transaction_id or "", r.v) for r in out.collect())
    assert got == [("", 1), ("", 2), ("a", 2), ("b", 2), ("c", 1), ("d", 2)]
    again = lake.merge(second.filter("transaction_id IS NOT NULL"), "silver", "s", "t",
                       ["transaction_id"], place)
    assert again.count() == 6


def test_append_widens_schema(spark):
    from pyspark.sql import functions as F
    lake = lakehouse(spark)
    base = spark.createDataFrame([("t1", "b1")], "transaction_id string, _batch_id string")
    lake.append(base, "bronze", "sales", "wide", "_batch_id")
    wider = base.withColumn("_batch_id", F.lit("b2")).withColumn("channel", F.lit("web"))
    lake.append(wider, "bronze", "sales", "wide", "_batch_id")
    got = {r._batch_id: r.channel for r in lake.read_appended("bronze", "sales", "wide", "_batch_id").collect()}
    assert got == {"b1": None, "b2": "web"}


def test_replayed_stream_batch_changes_nothing(spark):
    from quillstone.streaming.landing import merge_landing_batch
    lake = lakehouse(spark)
    # Landing lines made up for the test: a sale, a NULL id and a broken line.
    lines = spark.createDataFrame([
        ('{"transaction_id": "TXN1", "customer_id": "cust0001", "quantity": 2, "unit_price": 1.5, '
         '"transaction_date": "2026-07-01T10:00:00Z"}', "/land/a.json"),
        ('{"transaction_id": null, "customer_id": "CUST0002", "quantity": 1, "unit_price": 3.0, '
         '"transaction_date": "2026-07-01T11:00:00Z"}', "/land/a.json"),
        ('{"transaction_id": "TXN2", "cust', "/land/a.json"),
    ], "line string, _path string")
    batch = parse_lines(lines)
    when = dt.datetime(2026, 7, 3, 6, tzinfo=dt.timezone.utc)
    for _ in range(2):
        merge_landing_batch(lake, batch, "run-000000", "run-", "/land", when,
                            when + dt.timedelta(minutes=30))
    rows = silver_table.read(lake).collect()
    assert sorted(r.transaction_id or "" for r in rows) == ["", "TXN1"]


def test_many_small_files_are_merged_at_once(spark, tmp_path):
    from quillstone.streaming.landing import BRONZE, ingest_stream
    for n in range(70):  # made-up sales, one to a file
        (tmp_path / f"{n}.json").write_text(json.dumps({"transaction_id": f"T{n}", "quantity": 1}))
    lake, at = lakehouse(spark), dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
    ingest_stream(spark, str(tmp_path), lake, f"{lake.root}/_checkpoints/landing", "run", at, at)
    landed = lake.read_appended(*BRONZE, batch_col="_batch_id")
    assert (landed.count(), landed.select("_batch_id").distinct().count()) == (70, 1)
    assert silver_table.read(lake).count() == 70
