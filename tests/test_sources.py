"""Feed reads: declared schemas, missing columns, CSV seeds, column alignment."""

import datetime as dt

import pytest

from mrrflow.sources.feeds import FEED_SCHEMAS, MissingColumnsError, read_feed, read_seed
from mrrflow.sources.tables import sync_columns


def test_read_feed_enforces_declared_schema(spark, small_feeds):
    df = read_feed(spark, "raw_subscriptions", small_feeds)
    assert df.schema == FEED_SCHEMAS["raw_subscriptions"]


def test_missing_column_is_refused(spark, tmp_path):
    folder = tmp_path / "feeds"
    spark.createDataFrame([(1, "c")], "transaction_id long, customer_id string").write.parquet(
        str(folder / "raw_transactions.parquet")
    )
    with pytest.raises(MissingColumnsError):
        read_feed(spark, "raw_transactions", str(folder))


def test_seed_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "customers.csv"
    # A made-up two-row customer list, starting with a UTF-8 byte-order mark.
    path.write_bytes("﻿customer_id,signup_date,acquisition_channel,country\nc1,2024-01-02,organic,DE\nc2,,email,\n".encode())
    rows = read_seed(spark, str(path), FEED_SCHEMAS["raw_customers"]).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [("c1", dt.date(2024, 1, 2), "organic", "DE"), ("c2", None, "email", None)]


def test_sync_columns_adds_drops_and_casts(spark):
    from pyspark.sql import types as T

    old = spark.createDataFrame([(1, "x")], "a int, gone string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("new", T.StringType())])
    out = sync_columns(old, schema)
    assert out.schema == schema and tuple(out.first()) == (1, None)


def test_upsert_replaces_matching_keys_and_keeps_the_rest(spark, tmp_path):
    import datetime as dt

    from mrrflow.sources.tables import upsert

    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    target = str(tmp_path / "t")
    first = spark.createDataFrame([("a", day1, 1), (None, day1, 2), ("b", day2, 3)], "k string, date date, v int")
    upsert(first, target, ["k", "date"], "date", str(tmp_path / "w1"))
    updates = spark.createDataFrame([(None, day1, 20), ("c", day1, 30)], "k string, date date, v int")
    upsert(updates, target, ["k", "date"], "date", str(tmp_path / "w2"))
    got = sorted((r.k or "", r.date, r.v) for r in spark.read.parquet(target).collect())
    assert got == [("", day1, 20), ("a", day1, 1), ("b", day2, 3), ("c", day1, 30)]


def test_days_are_stored_with_short_times_whatever_the_session_says(spark, tmp_path):
    import pyarrow.parquet as pq

    from mrrflow.sources.tables import write_partitioned

    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    rows = spark.sql("SELECT DATE'2026-01-01' AS date, concat('c', id) AS customer_id, timestamp_seconds(id) AS updated_at FROM range(50)")
    stored = write_partitioned(rows, str(tmp_path / "days"), "date", ["customer_id"])
    files = [pq.ParquetFile(f).schema for f in (tmp_path / "days").glob("date=*/*.parquet")]
    assert files and {s.column(1).physical_type for s in files} == {"INT64"}
    assert spark.conf.get(setting) == before
    assert stored.select(rows.columns).exceptAll(rows).isEmpty() and stored.count() == 50
