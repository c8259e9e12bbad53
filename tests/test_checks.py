"""Every check finds a fault planted in made-up rows, and passes clean rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mrrflow.functions import local_date

DAY = dt.date(2024, 1, 1)


def _state(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, date date, status string, mrr decimal(28,9), is_active boolean")


def test_reporting_zone_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 3, 30),)], "ts timestamp")
    for session_zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            r = df.select(
                local_date(F.col("ts")).alias("utc"), local_date(F.col("ts"), "America/New_York").alias("ny")
            ).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert r.utc == dt.date(2024, 3, 10) and r.ny == dt.date(2024, 3, 9), session_zone


def test_duplicate_check_reads_the_stored_table(spark, small_feeds, tmp_path):
    from mrrflow.plans.quality import duplicate_customer_day_check

    day = dt.date(2026, 1, 5)
    rows = [("A", "s1", day), ("A", "s2", day), ("B", "s3", day), (None, "s4", day), (None, "s5", day)]
    spark.createDataFrame(rows, "customer_id string, subscription_id string, date date").write.parquet(str(tmp_path / "state"))
    found = duplicate_customer_day_check(spark, small_feeds, target=str(tmp_path / "state")).collect()
    assert {tuple(r) for r in found} == {("A", day, 2), (None, day, 2)}
