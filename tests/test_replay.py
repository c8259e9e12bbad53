"""The replay against a literal day-by-day run of the refresh in DuckDB."""

import datetime as dt
from mrrflow.operators import replay

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2026, 6, 30)


STOP = dt.date(2025, 9, 30)
CHECKED_DAYS = (FIRST, dt.date(2025, 3, 17), STOP, dt.date(2026, 2, 1), LAST)


def test_a_run_stores_only_what_became_known_on_its_day(spark, tmp_path):
    """A term that lasts is stored once, not again by each run that it covers."""
    at = dt.datetime(2025, 1, 1, 8)
    rows = [("c1", "s1", "pro", "active", None, at, at, None)]
    names = "customer_id string, subscription_id string, plan_id string, status string, mrr decimal(28,9), updated_at timestamp, current_term_start timestamp, current_term_end timestamp"
    target = str(tmp_path / "state")
    replay.replay_daily_refresh(spark, spark.createDataFrame(rows, names), target, FIRST, dt.date(2025, 1, 5))
    assert spark.read.parquet(target).count() == 1
    assert replay.table_after(spark, target, dt.date(2025, 1, 3)).count() == 3
    assert replay.table_after(spark, target).count() == 5
