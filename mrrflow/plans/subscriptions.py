"""Subscription jobs: staging, end-of-day state, lifecycle and their reports.

Each job reads the raw feeds under ``feeds_dir`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrflow.operators import incremental, kpis, reports, state
from mrrflow.plans.build import Build
from mrrflow.plans.reference_sql import (
    AS_OF,
    LIFECYCLE_CTES,
    STAGING_CTES,
    STATE_CTES,
    with_ctes,
)
from mrrflow.session import new_workspace
from mrrflow.settings import REPORTING_CLOSE, Settings
from mrrflow.sources.tables import publish_table


def stage_subscriptions(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Typed, lower-cased and de-duplicated subscription versions."""
    return Build(spark, feeds_dir, settings).stg_subscriptions


STAGED_SUBSCRIPTIONS_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM stg_subscriptions")


def customer_day_state_build(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, target: str | None = None
) -> DataFrame:
    """Full build of end-of-day state, stored with one partition per day.

    Files inside each day are sorted by customer and subscription, so lookups
    of one customer read few row groups.  Returns the stored table.
    """
    build = Build(spark, feeds_dir, settings)
    target = target or new_workspace(spark, "customer_day_state") + "/customer_day_state"
    stored = incremental.write_spans(build.customer_spans, target)
    return stored.select(*state.STATE_COLUMNS)


CUSTOMER_DAY_STATE_SQL = with_ctes(STAGING_CTES, STATE_CTES, final="SELECT * FROM customer_day_state")


def daily_active_subscriptions(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Distinct active subscriptions per day of the end-of-day state."""
    return kpis.daily_active_subscriptions(Build(spark, feeds_dir, settings).customer_days)


DAILY_ACTIVE_SUBSCRIPTIONS_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT date, count(DISTINCT CASE WHEN is_active THEN subscription_id END) AS daily_active_subscriptions
FROM customer_day_state GROUP BY date""",
)


def subscription_lifecycle(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, target: str | None = None
) -> DataFrame:
    """The lifecycle table, replaced in full at ``target`` and returned from storage."""
    build = Build(spark, feeds_dir, settings)
    target = target or new_workspace(spark, "subscription_lifecycle") + "/subscription_lifecycle"
    return publish_table(build.lifecycle, target)


SUBSCRIPTION_LIFECYCLE_SQL = with_ctes(
    STAGING_CTES, STATE_CTES, LIFECYCLE_CTES, final="SELECT * FROM subscription_lifecycle"
)


def mrr_movements_daily(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Each day's net MRR change split by movement class."""
    return reports.mrr_movements(Build(spark, feeds_dir, settings).lifecycle)


MRR_MOVEMENTS_DAILY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    final="""
SELECT date,
  CAST(sum(CASE WHEN cls = 'new' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS new_mrr,
  CAST(sum(CASE WHEN cls = 'reactivation' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS reactivation_mrr,
  CAST(sum(CASE WHEN cls = 'churn' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS churned_mrr,
  CAST(sum(CASE WHEN cls = 'expansion' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS expansion_mrr,
  CAST(sum(CASE WHEN cls = 'contraction' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS contraction_mrr,
  CAST(sum(CASE WHEN cls = 'other' THEN delta ELSE 0 END) AS DECIMAL(38, 9)) AS other_mrr,
  CAST(sum(delta) AS DECIMAL(38, 9)) AS net_mrr_change
FROM (
  SELECT date, coalesce(mrr, 0) - coalesce(prev_mrr, 0) AS delta,
    CASE WHEN new_vs_returning_customer_flag = 'new_customer' THEN 'new'
         WHEN reactivation_flag = 1 THEN 'reactivation'
         WHEN churn_flag = 1 THEN 'churn'
         WHEN upgrade_flag = 1 THEN 'expansion'
         WHEN downgrade_flag = 1 THEN 'contraction'
         ELSE 'other' END AS cls
  FROM subscription_lifecycle)
GROUP BY date""",
)


def mrr_by_plan_daily(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Active customers and MRR per plan per day."""
    return reports.mrr_by_plan(Build(spark, feeds_dir, settings).customer_days)


MRR_BY_PLAN_DAILY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT date, plan_id, count(*) AS active_customers, CAST(sum(mrr) AS DECIMAL(38, 9)) AS mrr
FROM customer_day_state WHERE is_active GROUP BY date, plan_id""",
)


def active_customers_by_country(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Month-end active customers and MRR per country of the customer list."""
    build = Build(spark, feeds_dir, settings)
    return reports.active_by_country(build.customer_days, build.feeds.customers(), build.as_of)


ACTIVE_CUSTOMERS_BY_COUNTRY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final=f"""
SELECT s.date AS month_end, c.country, count(*) AS active_customers, CAST(sum(s.mrr) AS DECIMAL(38, 9)) AS mrr
FROM customer_day_state s
LEFT JOIN (SELECT DISTINCT customer_id, upper(trim(country)) AS country FROM raw_customers) c
  ON c.customer_id = s.customer_id
WHERE s.is_active AND (s.date = last_day(s.date) OR s.date = {AS_OF})
GROUP BY s.date, c.country""",
)


def monthly_cohort_retention(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Share of each monthly first-row cohort active in each later month."""
    build = Build(spark, feeds_dir, settings)
    return reports.monthly_cohort_retention(build.customer_days, build.as_of)


MONTHLY_COHORT_RETENTION_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    f"""
cohorts AS (
  SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month
  FROM customer_day_state WHERE customer_id IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size, CAST(k AS INTEGER) AS months_since FROM (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, date_trunc('month', {AS_OF})::DATE))) AS k
    FROM sizes)
),
act AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, date_trunc('month', s.date)::DATE) AS months_since,
         count(DISTINCT s.customer_id) AS active_customers
  FROM customer_day_state s JOIN cohorts c ON c.customer_id = s.customer_id
  WHERE s.is_active GROUP BY 1, 2
)""",
    final="""
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since""",
)


def monthly_mrr_retention(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Month-end MRR of each cohort relative to its first month-end."""
    build = Build(spark, feeds_dir, settings)
    return reports.monthly_mrr_retention(build.customer_days, build.as_of)


def customer_lifetime_summary(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """One lifetime summary per customer."""
    build = Build(spark, feeds_dir, settings)
    return reports.customer_lifetime_summary(build.lifecycle, build.stg_transactions)


def customer_status_spells(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Status spells (gaps-and-islands) per customer."""
    return reports.status_spells(Build(spark, feeds_dir, settings).customer_spans)


def coverage_gaps(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Breaks between consecutive covered days of each customer."""
    return reports.coverage_gaps(Build(spark, feeds_dir, settings).customer_days, settings.reactivation_window_days)


def late_update_profile(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """How late versions arrive after their term start, per term-start month."""
    return reports.late_update_profile(Build(spark, feeds_dir, settings).stg_subscriptions)


def status_transition_matrix(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Day-to-day status transition counts and shares."""
    return reports.status_transitions(Build(spark, feeds_dir, settings).lifecycle)


def plan_change_matrix(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Plan migrations between consecutive customer-day rows."""
    return reports.plan_changes(Build(spark, feeds_dir, settings).customer_days)


def trial_cohort_conversion(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Monthly trial cohorts and their 30-day conversion."""
    return reports.trial_cohort_conversion(Build(spark, feeds_dir, settings).lifecycle)


def competing_terms_report(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Customer-days where several eligible versions compete."""
    build = Build(spark, feeds_dir, settings)
    return reports.competing_terms(state.clip_terms(build.stg_subscriptions, None, build.as_of))


def transaction_mrr_reconciliation(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE
) -> DataFrame:
    """Monthly purchase payments against month-end active MRR."""
    build = Build(spark, feeds_dir, settings)
    return reports.month_end_mrr_reconciliation(build.stg_transactions, build.customer_days, build.as_of)


COHORTS_CTE = """
cohorts AS (
  SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month
  FROM customer_day_state WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

MONTHLY_MRR_RETENTION_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    COHORTS_CTE,
    f"""
grid AS (
  SELECT cohort_month, CAST(k AS INTEGER) AS months_since FROM (
    SELECT cohort_month,
      unnest(generate_series(0, date_diff('month', cohort_month, date_trunc('month', {AS_OF})::DATE))) AS k
    FROM (SELECT DISTINCT cohort_month FROM cohorts))
),
m AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, date_trunc('month', s.date)::DATE) AS months_since,
         sum(s.mrr) AS mrr
  FROM customer_day_state s JOIN cohorts c ON c.customer_id = s.customer_id
  WHERE s.is_active AND (s.date = last_day(s.date) OR s.date = {AS_OF})
  GROUP BY 1, 2
),
filled AS (
  SELECT g.cohort_month, g.months_since, CAST(coalesce(m.mrr, 0) AS DECIMAL(38, 9)) AS mrr
  FROM grid g LEFT JOIN m ON m.cohort_month = g.cohort_month AND m.months_since = g.months_since
)""",
    final="""
SELECT cohort_month, months_since, mrr,
  CAST(mrr AS DOUBLE) / nullif(CAST(first_value(mrr) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE), 0)
    AS net_retention
FROM filled""",
)

CUSTOMER_LIFETIME_SUMMARY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    final="""
SELECT l.customer_id, l.first_date, l.last_date, l.covered_days, l.active_days, l.churns, l.reactivations,
  l.current_status, l.current_mrr, coalesce(p.purchases, 0) AS purchases,
  CAST(coalesce(p.amount, 0) AS DECIMAL(38, 9)) AS purchase_amount
FROM (
  SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS covered_days,
    count(*) FILTER (WHERE is_active) AS active_days, CAST(sum(churn_flag) AS BIGINT) AS churns,
    CAST(sum(reactivation_flag) AS BIGINT) AS reactivations,
    arg_max_null(status, date) AS current_status, arg_max_null(mrr, date) AS current_mrr
  FROM subscription_lifecycle GROUP BY customer_id) l
LEFT JOIN (
  SELECT customer_id, count(*) AS purchases, sum(amount) AS amount
  FROM stg_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id) p
  ON p.customer_id = l.customer_id""",
)

CUSTOMER_STATUS_SPELLS_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    """
spell_rows AS (
  SELECT *, sum(CASE WHEN status <> coalesce(prev_status, status) THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_number
  FROM (SELECT customer_id, date, status, mrr,
          lag(status) OVER (PARTITION BY customer_id ORDER BY date) AS prev_status
        FROM customer_day_state)
)""",
    final="""
SELECT customer_id, CAST(spell_number AS BIGINT) AS spell_number, arg_min_null(status, date) AS status,
  min(date) AS start_date, max(date) AS end_date, count(*) AS rows, min(mrr) AS mrr_min, max(mrr) AS mrr_max
FROM spell_rows GROUP BY customer_id, spell_number""",
)

COVERAGE_GAPS_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT customer_id, last_covered_date, next_covered_date,
  CAST(date_diff('day', last_covered_date, next_covered_date) - 1 AS INTEGER) AS gap_days,
  last_status, next_status, date_diff('day', last_covered_date, next_covered_date) > 60 AS beyond_reactivation_window
FROM (SELECT customer_id, date AS next_covered_date, status AS next_status,
        lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS last_covered_date,
        lag(status) OVER (PARTITION BY customer_id ORDER BY date) AS last_status
      FROM customer_day_state)
WHERE date_diff('day', last_covered_date, next_covered_date) > 1""",
)

LATE_UPDATE_PROFILE_SQL = with_ctes(
    STAGING_CTES,
    final="""
SELECT date_trunc('month', current_term_start_date)::DATE AS term_month, count(*) AS versions,
  count(*) FILTER (WHERE lateness > 1) AS late_over_1d, count(*) FILTER (WHERE lateness > 60) AS late_over_60d,
  CAST(max(lateness) AS INTEGER) AS max_lateness_days, count(*) FILTER (WHERE lateness < 0) AS written_before_start
FROM (SELECT current_term_start_date, date_diff('day', current_term_start_date, updated_date) AS lateness
      FROM stg_subscriptions WHERE current_term_start_date IS NOT NULL)
GROUP BY 1""",
)

STATUS_TRANSITION_MATRIX_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    final="""
SELECT from_status, to_status, transitions,
  transitions::DOUBLE / sum(transitions) OVER (PARTITION BY from_status) AS share
FROM (SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions
      FROM subscription_lifecycle WHERE prev_status IS NOT NULL GROUP BY 1, 2)""",
)

PLAN_CHANGE_MATRIX_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT from_plan_id, plan_id AS to_plan_id, count(*) AS changes, count(DISTINCT customer_id) AS customers,
  CAST(sum(mrr - prev_mrr) AS DECIMAL(38, 9)) AS mrr_delta
FROM (SELECT customer_id, plan_id, mrr, lag(plan_id) OVER w AS from_plan_id, lag(mrr) OVER w AS prev_mrr
      FROM customer_day_state WINDOW w AS (PARTITION BY customer_id ORDER BY date))
WHERE from_plan_id IS NOT NULL AND plan_id IS NOT NULL AND plan_id <> from_plan_id
GROUP BY 1, 2""",
)

TRIAL_COHORT_CONVERSION_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    final="""
SELECT trial_month, count(*) AS trial_starts, count(*) FILTER (WHERE converted) AS converted,
  (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_rate
FROM (
  SELECT date_trunc('month', s.date)::DATE AS trial_month,
    EXISTS (SELECT 1 FROM subscription_lifecycle c
            WHERE c.customer_id = s.customer_id AND c.prev_status = 'trialing' AND c.status = 'active'
              AND c.date > s.date AND date_diff('day', s.date, c.date) <= 30) AS converted
  FROM subscription_lifecycle s
  WHERE s.customer_id IS NOT NULL AND s.status = 'trialing'
    AND (s.prev_status IS NULL OR s.prev_status <> 'trialing'))
GROUP BY 1""",
)

COMPETING_TERMS_REPORT_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT e.customer_id, e.date, e.covering_versions, e.covering_subscriptions,
  s.subscription_id AS winning_subscription_id, s.status AS winning_status
FROM (SELECT customer_id, date, count(*) AS covering_versions, count(DISTINCT subscription_id) AS covering_subscriptions
      FROM customer_day_state_claims GROUP BY customer_id, date HAVING count(*) >= 2) e
JOIN customer_day_state s ON s.customer_id IS NOT DISTINCT FROM e.customer_id AND s.date = e.date""",
)

TRANSACTION_MRR_RECONCILIATION_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    f"""
pay AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS purchase_count, sum(amount) AS amount
  FROM stg_transactions GROUP BY 1
),
mrr AS (
  SELECT date_trunc('month', date)::DATE AS month, sum(mrr) AS active_mrr
  FROM customer_day_state WHERE is_active AND (date = last_day(date) OR date = {AS_OF}) GROUP BY 1
),
months AS (
  SELECT CAST(first_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month FROM (
    SELECT first_month,
      unnest(generate_series(0, date_diff('month', first_month, date_trunc('month', {AS_OF})::DATE))) AS k
    FROM (SELECT least((SELECT min(month) FROM pay),
                       (SELECT date_trunc('month', min(date))::DATE FROM customer_day_state)) AS first_month))
)""",
    final="""
SELECT m.month, coalesce(p.purchase_count, 0) AS purchase_count,
  CAST(coalesce(p.amount, 0) AS DECIMAL(38, 9)) AS purchase_amount,
  CAST(coalesce(r.active_mrr, 0) AS DECIMAL(38, 9)) AS active_mrr_month_end,
  CAST(coalesce(p.amount, 0) - coalesce(r.active_mrr, 0) AS DECIMAL(38, 9)) AS difference
FROM months m LEFT JOIN pay p ON p.month = m.month LEFT JOIN mrr r ON r.month = m.month""",
)


def plan_mix_daily(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Each plan's share of active customers and MRR per day."""
    return reports.plan_mix(Build(spark, feeds_dir, settings).customer_days)


PLAN_MIX_DAILY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT date, plan_id, active_customers, mrr,
  active_customers::DOUBLE / nullif(sum(active_customers) OVER (PARTITION BY date), 0) AS customer_share,
  CAST(mrr AS DOUBLE) / nullif(CAST(sum(mrr) OVER (PARTITION BY date) AS DOUBLE), 0) AS mrr_share
FROM (SELECT date, plan_id, count(*) AS active_customers, CAST(sum(mrr) AS DECIMAL(38, 9)) AS mrr
      FROM customer_day_state WHERE is_active GROUP BY date, plan_id)""",
)


def mrr_bridge_monthly(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Monthly MRR bridge from opening to closing MRR, with the MRR lost to coverage lapses."""
    build = Build(spark, feeds_dir, settings)
    return reports.mrr_bridge_monthly(build.lifecycle, build.customer_days, build.as_of)


MRR_BRIDGE_MONTHLY_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    f"""
moves AS (
  SELECT date_trunc('month', date)::DATE AS month,
    sum(CASE WHEN cls = 'new' THEN delta ELSE 0 END) AS new_mrr,
    sum(CASE WHEN cls = 'reactivation' THEN delta ELSE 0 END) AS reactivation_mrr,
    sum(CASE WHEN cls = 'churn' THEN delta ELSE 0 END) AS churned_mrr,
    sum(CASE WHEN cls = 'expansion' THEN delta ELSE 0 END) AS expansion_mrr,
    sum(CASE WHEN cls = 'contraction' THEN delta ELSE 0 END) AS contraction_mrr,
    sum(CASE WHEN cls = 'other' THEN delta ELSE 0 END) AS other_mrr,
    sum(delta) AS net_mrr_change
  FROM (
    SELECT date, coalesce(mrr, 0) - coalesce(prev_mrr, 0) AS delta,
      CASE WHEN new_vs_returning_customer_flag = 'new_customer' THEN 'new'
           WHEN reactivation_flag = 1 THEN 'reactivation'
           WHEN churn_flag = 1 THEN 'churn'
           WHEN upgrade_flag = 1 THEN 'expansion'
           WHEN downgrade_flag = 1 THEN 'contraction'
           ELSE 'other' END AS cls
    FROM subscription_lifecycle)
  GROUP BY 1
),
closing AS (
  SELECT date_trunc('month', date)::DATE AS month, sum(coalesce(mrr, 0)) AS closing_mrr
  FROM customer_day_state WHERE date = last_day(date) OR date = {AS_OF} GROUP BY 1
),
bridge AS (
  SELECT m.*, CAST(coalesce(c.closing_mrr, 0) AS DECIMAL(38, 9)) AS closing_mrr
  FROM moves m LEFT JOIN closing c ON c.month = m.month
)""",
    final="""
SELECT month,
  CAST(coalesce(lag(closing_mrr) OVER (ORDER BY month), 0) AS DECIMAL(38, 9)) AS opening_mrr,
  CAST(new_mrr AS DECIMAL(38, 9)) AS new_mrr, CAST(reactivation_mrr AS DECIMAL(38, 9)) AS reactivation_mrr,
  CAST(churned_mrr AS DECIMAL(38, 9)) AS churned_mrr, CAST(expansion_mrr AS DECIMAL(38, 9)) AS expansion_mrr,
  CAST(contraction_mrr AS DECIMAL(38, 9)) AS contraction_mrr, CAST(other_mrr AS DECIMAL(38, 9)) AS other_mrr,
  CAST(net_mrr_change AS DECIMAL(38, 9)) AS net_mrr_change, closing_mrr,
  CAST(closing_mrr - coalesce(lag(closing_mrr) OVER (ORDER BY month), 0) - net_mrr_change AS DECIMAL(38, 9))
    AS lapsed_mrr
FROM bridge""",
)


def customer_survival_by_plan(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """How long paying customers stay, by the plan they began with."""
    return reports.survival_by_plan(Build(spark, feeds_dir, settings).lifecycle)


CUSTOMER_SURVIVAL_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    LIFECYCLE_CTES,
    """
entries AS (
  SELECT customer_id, min(date) AS entry, arg_min(struct_pack(plan := plan_id), date).plan AS plan_id
  FROM subscription_lifecycle WHERE is_active AND customer_id IS NOT NULL GROUP BY customer_id
),
stays AS (
  SELECT e.plan_id, e.customer_id, min(date) FILTER (churn_flag = 1 AND date > entry) IS NOT NULL AS has_churned,
    coalesce(min(date) FILTER (churn_flag = 1 AND date > entry), max(date)) - any_value(entry) AS days
  FROM entries e JOIN subscription_lifecycle l USING (customer_id) GROUP BY e.plan_id, e.customer_id
),
ends AS (SELECT plan_id, days, count(*) AS churned FROM stays WHERE has_churned GROUP BY plan_id, days),
risks AS (
  SELECT *, (SELECT count(*) FROM stays s WHERE s.plan_id IS NOT DISTINCT FROM e.plan_id AND s.days >= e.days) AS at_risk FROM ends e
)""",
    final="""
SELECT plan_id, CAST(days AS INTEGER) AS days, at_risk, churned,
  product(1 - churned / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival
FROM risks""",
)
