"""Data-quality jobs over the staged and built relations, and feed freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrflow.functions import CHANNEL_GROUPS, CUSTOMER_CLASSES, STAGED_EVENT_NAMES, STATUS_RANKS
from mrrflow.operators import quality
from mrrflow.operators.incremental import write_spans
from mrrflow.plans.build import Build
from mrrflow.plans.reference_sql import STAGING_CTES, STATE_CTES, with_ctes
from mrrflow.session import new_workspace
from mrrflow.settings import REPORTING_CLOSE, Settings
from mrrflow.sources.tables import publish_view

# Freshness is judged at the start of the day after the reporting close.
FRESHNESS_CHECKED_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

STATUSES = tuple(STATUS_RANKS)


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# The stored relations of a build by the name that reports use.
RELATIONS = {
    "stg_subscriptions": "stg_subscriptions",
    "stg_transactions": "stg_transactions",
    "stg_marketing_spend": "stg_marketing_spend",
    "stg_web_events": "stg_web_events",
    "customer_day_state": "customer_days",
    "subscription_lifecycle": "lifecycle",
    "user_attribution": "attribution",
    "daily_subscription_kpis": "daily_kpis",
}
# Columns declared never NULL.
NOT_NULL = {
    "stg_subscriptions": ["subscription_id", "customer_id", "status", "updated_at"],
    "stg_transactions": ["transaction_id", "customer_id"],
    "stg_marketing_spend": ["spend_date", "campaign", "cost"],
    "stg_web_events": ["user_id", "event_name"],
    "customer_day_state": ["customer_id", "date", "status"],
    "subscription_lifecycle": ["customer_id", "date"],
    "user_attribution": ["customer_id"],
    "daily_subscription_kpis": ["date", "daily_active_subscriptions", "trial_to_paid_conversion_rate"],
}
# NULLs that only warn.
MAY_BE_NULL = {"trial_to_paid_conversion_rate"}
# Columns with a declared set of values.
ACCEPTED = {
    ("stg_subscriptions", "status"): STATUSES,
    ("customer_day_state", "status"): STATUSES,
    ("stg_transactions", "type"): ("purchase",),
    ("stg_web_events", "event_name"): STAGED_EVENT_NAMES,
    ("customer_day_state", "is_active"): (True, False),
    ("customer_day_state", "is_trial"): (True, False),
    ("subscription_lifecycle", "new_vs_returning_customer_flag"): CUSTOMER_CLASSES,
    ("user_attribution", "first_touch_channel_group"): CHANNEL_GROUPS,
    ("user_attribution", "trial_channel_group"): CHANNEL_GROUPS,
    ("user_attribution", "purchase_channel_group"): CHANNEL_GROUPS,
}
CHECK_REPORT = "check string, relation string, column_name string, failing long, severity string"


def not_null_checks(build: Build) -> DataFrame:
    """NULL counts of the twenty columns declared never NULL."""
    return _stack([quality.null_counts(getattr(build, RELATIONS[r]), r, columns, MAY_BE_NULL) for r, columns in NOT_NULL.items()])


class RowChecks:
    """The declared checks of single rows, counted for each relation while it is written."""

    def __init__(self):
        self.counters: dict[str, quality.FaultCounter] = {}

    def of(self, relation: str):
        """What to pass as ``watch`` when ``relation`` is stored."""
        faults = {f"not_null {c}": F.col(c).isNull() for c in NOT_NULL[relation]}
        for (name, column), accepted in ACCEPTED.items():
            if name == relation:
                faults[f"accepted_values {column}"] = ~F.col(column).isin(*accepted)
        if relation == "customer_day_state":
            faults["non_negative_mrr mrr"] = F.col("mrr") < 0
        self.counters[relation] = quality.FaultCounter(faults)
        return self.counters[relation].watch

    def report(self, spark: SparkSession) -> DataFrame:
        rows = []
        for relation, counter in self.counters.items():
            for name, failing in counter.counts.items():
                check, column = name.split(" ")
                rows.append((check, relation, column, failing, "warn" if column in MAY_BE_NULL else "error"))
        return spark.createDataFrame(rows, CHECK_REPORT)


def _stored_once(build: Build) -> Build:
    """``build`` with what several checks read stored first, the customer-days as spans."""
    staged = ("stg_subscriptions", "stg_transactions", "stg_web_events", "stg_marketing_spend")
    return build.store(new_workspace(build.spark, "checked_relations"), *staged, "customer_spans", "lifecycle", "attribution")


def check_not_null_columns(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """NULL counts of the declared never-NULL columns (0 is a pass)."""
    return not_null_checks(_stored_once(Build(spark, feeds_dir, settings)))


def unique_key_checks(build: Build) -> DataFrame:
    return _stack(
        [
            quality.repeated_values(build.stg_transactions, "stg_transactions", "transaction_id"),
            quality.repeated_values(build.attribution, "user_attribution", "customer_id"),
            quality.repeated_values(build.daily_kpis, "daily_subscription_kpis", "date"),
        ]
    )


def check_unique_keys(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Repeated values of the three columns declared unique."""
    return unique_key_checks(Build(spark, feeds_dir, settings))


def accepted_value_checks(build: Build) -> DataFrame:
    return _stack([quality.rejected_values(getattr(build, RELATIONS[r]), r, c, accepted) for (r, c), accepted in ACCEPTED.items()])


def check_accepted_values(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Values outside the declared sets, with row counts."""
    return accepted_value_checks(_stored_once(Build(spark, feeds_dir, settings)))


CHECK_ACCEPTED_VALUES_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT 'stg_subscriptions' AS relation, 'status' AS column_name, status AS value, count(*) AS rows
FROM stg_subscriptions WHERE status NOT IN ('active', 'trialing', 'non_renewing', 'cancelled') GROUP BY status
UNION ALL
SELECT 'customer_day_state', 'status', status, count(*)
FROM customer_day_state WHERE status NOT IN ('active', 'trialing', 'non_renewing', 'cancelled') GROUP BY status
UNION ALL
SELECT 'stg_transactions', 'type', type, count(*) FROM stg_transactions WHERE type <> 'purchase' GROUP BY type
UNION ALL
SELECT 'stg_web_events', 'event_name', event_name, count(*)
FROM stg_web_events WHERE event_name NOT IN ('signup', 'start_trial', 'purchase') GROUP BY event_name""",
)


def combination_checks(build: Build) -> DataFrame:
    return _stack(
        [
            quality.repeated_combinations(build.stg_marketing_spend, "stg_marketing_spend", ["spend_date", "campaign"]),
            quality.repeated_combinations(build.customer_days, "customer_day_state", ["customer_id", "date"]),
        ]
    )


def check_unique_combinations(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Repeated composite keys of staged spend and customer-day state."""
    return combination_checks(Build(spark, feeds_dir, settings))


def duplicate_customer_day_check(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, target: str | None = None
) -> DataFrame:
    """Customer-days held by more than one row of the stored state table (none in a correct one).

    ``target`` is the stored table to check; without it the state is built and stored first.
    """
    if target is None:
        target = new_workspace(spark, "duplicate_customer_days") + "/customer_day_state"
        write_spans(Build(spark, feeds_dir, settings).customer_spans, target)
    return quality.duplicate_customer_days(spark.read.parquet(target))


def negative_mrr_check(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """State rows whose winning version carries negative MRR."""
    return quality.negative_mrr(Build(spark, feeds_dir, settings).customer_days)


NEGATIVE_MRR_SQL = with_ctes(STAGING_CTES, STATE_CTES, final="SELECT * FROM customer_day_state WHERE mrr < 0")


def source_freshness_check(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Staleness of each raw feed graded against its warn and error limits."""
    build = Build(spark, feeds_dir, settings)
    feeds = {
        "raw_web_events": build.feeds.web_events(),
        "raw_subscriptions": build.feeds.subscriptions(),
        "raw_transactions": build.feeds.transactions(),
        "raw_marketing_spend": build.feeds.spend(),
    }
    return quality.source_freshness(feeds, FRESHNESS_CHECKED_AT)


SOURCE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'raw_web_events' AS feed, 'event_timestamp' AS loaded_at_field, max(event_timestamp) AS newest,
         36 AS warn_after_hours, 72 AS error_after_hours FROM raw_web_events
  UNION ALL SELECT 'raw_subscriptions', 'updated_at', max(updated_at), 12, 24 FROM raw_subscriptions
  UNION ALL SELECT 'raw_transactions', 'transaction_date', max(transaction_date), 24, 48 FROM raw_transactions
  UNION ALL SELECT 'raw_marketing_spend', 'date', max(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'), 36, 72
    FROM raw_marketing_spend
)
SELECT feed, loaded_at_field, newest,
  (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
  CAST(warn_after_hours AS INTEGER) AS warn_after_hours, CAST(error_after_hours AS INTEGER) AS error_after_hours,
  CASE WHEN newest IS NULL THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 > error_after_hours
         THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 > warn_after_hours
         THEN 'warn'
       ELSE 'pass' END AS status
FROM newest
"""


def row_checks(build: Build) -> DataFrame:
    """The not-null, accepted-value and non-negative checks, by reading every relation."""
    nn = not_null_checks(build).select(
        F.lit("not_null").alias("check"), "relation", "column_name", F.col("null_rows").alias("failing"), "severity"
    )
    rejected = accepted_value_checks(build).groupBy("relation", "column_name").agg(F.sum("rows").cast("long").alias("failing"))
    declared = build.spark.createDataFrame(list(ACCEPTED), "relation string, column_name string")
    av = declared.join(rejected, ["relation", "column_name"], "left").select(
        F.lit("accepted_values").alias("check"), "relation", "column_name",
        F.coalesce("failing", F.lit(0)).cast("long").alias("failing"), F.lit("error").alias("severity"),
    )
    neg = quality.negative_mrr(build.customer_days).agg(F.count(F.lit(1)).alias("failing")).select(
        F.lit("non_negative_mrr").alias("check"), F.lit("customer_day_state").alias("relation"),
        F.lit("mrr").alias("column_name"), "failing", F.lit("error").alias("severity"),
    )
    return _stack([nn, av, neg])


def quality_suite(build: Build, counted: DataFrame | None = None) -> DataFrame:
    """All declared checks in one report: check, relation, column, failing count, severity, status.

    ``counted`` has the results of the checks of single rows where they were counted on writing (``RowChecks``).
    """
    uk = unique_key_checks(build).select(
        F.lit("unique").alias("check"), "relation", "column_name", F.col("repeated_values").alias("failing"),
        F.lit("error").alias("severity"),
    )
    uc = combination_checks(build).select(
        F.lit("unique_combination").alias("check"), "relation", F.lit(None).cast("string").alias("column_name"),
        F.col("repeated_keys").alias("failing"), F.lit("error").alias("severity"),
    )
    dup = quality.duplicate_customer_days(build.customer_days).agg(F.count(F.lit(1)).alias("failing")).select(
        F.lit("no_duplicate_customer_day").alias("check"), F.lit("customer_day_state").alias("relation"),
        F.lit(None).cast("string").alias("column_name"), "failing", F.lit("error").alias("severity"),
    )
    report = _stack([row_checks(build) if counted is None else counted, uk, uc, dup])
    status = F.when(F.col("failing") == 0, "pass").otherwise(F.col("severity"))
    return report.withColumn("status", status)


def data_quality_suite(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Every declared check over staged and built relations, with pass, warn or error."""
    build = Build(spark, feeds_dir, settings).store(
        new_workspace(spark, "data_quality"),
        "stg_subscriptions",
        "stg_transactions",
        "stg_web_events",
        "stg_marketing_spend",
        "customer_spans",
        "lifecycle",
        "attribution",
    )
    return quality_suite(build)


def staging_checks(stored: dict[str, DataFrame]) -> DataFrame:
    """The declared not-null, unique and accepted-value checks of the staged relations."""
    subs, tx = stored["stg_subscriptions"], stored["stg_transactions"]
    spend, events = stored["stg_marketing_spend"], stored["stg_web_events"]
    nn = _stack(
        [
            quality.null_counts(subs, "stg_subscriptions", ["subscription_id", "customer_id", "status", "updated_at"]),
            quality.null_counts(tx, "stg_transactions", ["transaction_id", "customer_id"]),
            quality.null_counts(spend, "stg_marketing_spend", ["spend_date", "campaign", "cost"]),
            quality.null_counts(events, "stg_web_events", ["user_id", "event_name"]),
        ]
    ).select(F.lit("not_null").alias("check"), "relation", "column_name", F.col("null_rows").alias("failing"))
    uk = quality.repeated_values(tx, "stg_transactions", "transaction_id").select(
        F.lit("unique").alias("check"), "relation", "column_name", F.col("repeated_values").alias("failing")
    )
    uc = quality.repeated_combinations(spend, "stg_marketing_spend", ["spend_date", "campaign"]).select(
        F.lit("unique_combination").alias("check"), "relation", F.lit("spend_date, campaign").alias("column_name"),
        F.col("repeated_keys").alias("failing"),
    )
    av = _stack(
        [
            quality.rejected_values(subs, "stg_subscriptions", "status", STATUSES),
            quality.rejected_values(tx, "stg_transactions", "type", ("purchase",)),
            quality.rejected_values(events, "stg_web_events", "event_name", STAGED_EVENT_NAMES),
        ]
    ).groupBy("relation", "column_name").agg(F.sum("rows").cast("long").alias("failing"))
    av = av.select(F.lit("accepted_values").alias("check"), "relation", "column_name", "failing")
    out = _stack([nn, uk, uc, av])
    return out.withColumn("status", F.when(F.col("failing") == 0, "pass").otherwise("error"))


def _nulls(relation: str, table: str, columns: list[str], warn: tuple[str, ...] = ()) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{relation}' AS relation, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"'{'warn' if c in warn else 'error'}' AS severity FROM {table}"
        for c in columns
    )


def _reference_ctes():
    from mrrflow.plans.reference_sql import ATTRIBUTION_CTES, KPI_CTES, LIFECYCLE_CTES

    return (STAGING_CTES, STATE_CTES, LIFECYCLE_CTES, ATTRIBUTION_CTES, KPI_CTES)


CHECK_NOT_NULL_COLUMNS_SQL = with_ctes(
    *_reference_ctes(),
    final="\nUNION ALL\n".join(
        [
            _nulls("stg_subscriptions", "stg_subscriptions", ["subscription_id", "customer_id", "status", "updated_at"]),
            _nulls("stg_transactions", "stg_transactions", ["transaction_id", "customer_id"]),
            _nulls("stg_marketing_spend", "stg_marketing_spend", ["spend_date", "campaign", "cost"]),
            _nulls("stg_web_events", "stg_web_events", ["user_id", "event_name"]),
            _nulls("customer_day_state", "customer_day_state", ["customer_id", "date", "status"]),
            _nulls("subscription_lifecycle", "subscription_lifecycle", ["customer_id", "date"]),
            _nulls("user_attribution", "user_attribution", ["customer_id"]),
            _nulls(
                "daily_subscription_kpis",
                "daily_subscription_kpis",
                ["date", "daily_active_subscriptions", "trial_to_paid_conversion_rate"],
                ("trial_to_paid_conversion_rate",),
            ),
        ]
    ),
)


def _repeated(relation: str, table: str, column: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, '{column}' AS column_name, count(*) AS repeated_values FROM "
        f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )


CHECK_UNIQUE_KEYS_SQL = with_ctes(
    *_reference_ctes(),
    final="\nUNION ALL\n".join(
        [
            _repeated("stg_transactions", "stg_transactions", "transaction_id"),
            _repeated("user_attribution", "user_attribution", "customer_id"),
            _repeated("daily_subscription_kpis", "daily_subscription_kpis", "date"),
        ]
    ),
)

CHECK_UNIQUE_COMBINATIONS_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT 'stg_marketing_spend' AS relation, count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) AS keys
FROM (SELECT spend_date, campaign, count(*) AS n FROM stg_marketing_spend GROUP BY 1, 2)
UNION ALL
SELECT 'customer_day_state', count(*) FILTER (WHERE n > 1), count(*)
FROM (SELECT customer_id, date, count(*) AS n FROM customer_day_state GROUP BY 1, 2)""",
)

DUPLICATE_CUSTOMER_DAY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT customer_id, date, count(*) AS records FROM customer_day_state GROUP BY 1, 2 HAVING count(*) > 1""",
)


def staged_view_profile(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Every column of the staged relations, published as views and read by name, profiled."""
    build = Build(spark, feeds_dir, settings)
    profiles = []
    for name in ("stg_subscriptions", "stg_transactions", "stg_web_events", "stg_marketing_spend"):
        publish_view(getattr(build, name), name)
        profiles.append(quality.profile_relation(spark.table(name), name))
    return _stack(profiles)


def _column_profile_sql(relation: str, column: str, text: str = "{}") -> str:
    low, high = text.format(f"min({column})"), text.format(f"max({column})")
    return f"""SELECT '{relation}' AS relation, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS null_rows,
  count(DISTINCT {column}) AS distinct_values, CAST({low} AS VARCHAR) AS min_value, CAST({high} AS VARCHAR) AS max_value FROM {relation}"""


_INSTANT = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
_STAGED_COLUMNS = {
    "stg_subscriptions": "subscription_id customer_id plan_id status current_term_start current_term_end mrr updated_at"
    " current_term_start_date current_term_end_date updated_date",
    "stg_transactions": "transaction_id customer_id transaction_timestamp transaction_date amount type",
    "stg_web_events": "event_timestamp user_id event_name utm_source utm_medium utm_campaign event_date",
    "stg_marketing_spend": "spend_date campaign cost clicks impressions",
}
_INSTANTS = ("current_term_start", "current_term_end", "updated_at", "transaction_timestamp", "event_timestamp")
STAGED_VIEW_PROFILE_SQL = with_ctes(
    STAGING_CTES,
    final="\nUNION ALL\n".join(
        _column_profile_sql(relation, column, _INSTANT if column in _INSTANTS else "{}")
        for relation, columns in _STAGED_COLUMNS.items()
        for column in columns.split()
    ),
)
