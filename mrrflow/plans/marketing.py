"""Marketing jobs: staged payments, hits and spend, attribution and campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrflow.operators import attribution as attr
from mrrflow.operators import marketing, paths, staging
from mrrflow.plans.build import Build
from mrrflow.plans.reference_sql import ATTRIBUTION_CTES, STAGING_CTES, STATE_CTES, with_ctes
from mrrflow.session import new_workspace
from mrrflow.settings import NEW_YORK_CLOSE, REPORTING_CLOSE, Settings
from mrrflow.sources.tables import publish_table


def stage_transactions(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Purchase payments, one row per transaction id."""
    return Build(spark, feeds_dir, settings).stg_transactions


STAGED_TRANSACTIONS_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM stg_transactions")


def stage_web_events(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Normalized, de-duplicated web hits."""
    return Build(spark, feeds_dir, settings).stg_web_events


STAGED_WEB_EVENTS_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM stg_web_events")


def stage_marketing_spend(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """One spend row per day and campaign."""
    return Build(spark, feeds_dir, settings).stg_marketing_spend


STAGED_MARKETING_SPEND_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM stg_marketing_spend")


def event_paid_traffic_flags(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Staged hits marked paid or unpaid by their tags."""
    return Build(spark, feeds_dir, settings).hits


PAID_TRAFFIC_FLAGS_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM hits")


def campaign_paid_flags(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Each spend campaign name classified as paid or unpaid spend."""
    return staging.campaign_paid_flags(Build(spark, feeds_dir, settings).feeds.spend())


CAMPAIGN_PAID_FLAGS_SQL = with_ctes(STAGING_CTES, final="SELECT * FROM campaign_flags")


def first_purchase_per_customer(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Earliest staged purchase of each customer."""
    return Build(spark, feeds_dir, settings).first_purchases


FIRST_PURCHASE_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT customer_id, purchase_ts, CAST(purchase_ts AT TIME ZONE 'UTC' AS DATE) AS first_purchase_date, purchases
FROM first_purchase""",
)


def purchase_touch_candidates(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Every hit of a buyer within the lookback before their first purchase."""
    build = Build(spark, feeds_dir, settings)
    return attr.purchase_touch_candidates(build.first_purchases, build.hits, settings.attribution_lookback_days)


PURCHASE_TOUCH_CANDIDATES_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT customer_id, purchase_ts, event_timestamp, event_date, event_name, utm_source, utm_medium, utm_campaign,
       is_paid, is_same_day
FROM purchase_candidates WHERE customer_id IS NOT NULL""",
)


def user_attribution(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, target: str | None = None
) -> DataFrame:
    """First-, trial- and purchase-touch attribution per user, replaced in full at ``target``."""
    build = Build(spark, feeds_dir, settings)
    target = target or new_workspace(spark, "user_attribution") + "/user_attribution"
    return publish_table(build.attribution, target)


USER_ATTRIBUTION_SQL = with_ctes(STAGING_CTES, ATTRIBUTION_CTES, final="SELECT * FROM user_attribution")


def reporting_zone_attribution(spark: SparkSession, feeds_dir: str, settings: Settings = NEW_YORK_CLOSE) -> DataFrame:
    """Attribution by calendar days of the company's reporting zone instead of UTC."""
    return attr.with_purchase_day(Build(spark, feeds_dir, settings).attribution, settings.reporting_timezone)


REPORTING_ZONE_ATTRIBUTION_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    """
dated AS (
  SELECT *, CAST(purchase_ts AT TIME ZONE 'UTC' AS DATE) AS bought_on FROM user_attribution
)""",
    final="""
SELECT * EXCLUDE (purchase_ts, bought_on, purchase_touch_ts, purchase_touch_date, purchase_source, purchase_medium, purchase_campaign,
    purchase_is_paid, first_touch_channel_group, trial_channel_group, purchase_channel_group),
  purchase_ts, bought_on AS purchase_date, purchase_touch_ts, purchase_touch_date,
  bought_on = purchase_touch_date AS purchase_is_same_day, purchase_source, purchase_medium, purchase_campaign,
  purchase_is_paid, first_touch_channel_group, trial_channel_group, purchase_channel_group
FROM dated""",
).replace("'UTC'", "'America/New_York'")


def multi_purchase_attribution(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Every staged purchase attributed to its best touch in the lookback."""
    build = Build(spark, feeds_dir, settings)
    return marketing.multi_purchase_attribution(build.stg_transactions, build.web_hits, settings.attribution_lookback_days)


MULTI_PURCHASE_ATTRIBUTION_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id)
    AS purchase_number
  FROM stg_transactions
),
cands AS (
  SELECT n.transaction_id, h.*,
    CASE WHEN h.event_date = CAST(n.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) THEN 1 ELSE 0 END
      AS is_same_day
  FROM numbered n JOIN hits h ON h.user_id = n.customer_id
   AND h.event_timestamp >= n.transaction_timestamp - INTERVAL 720 HOUR
   AND h.event_timestamp <= n.transaction_timestamp
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY is_same_day DESC, is_paid DESC,
      event_timestamp DESC, coalesce(utm_campaign, '') DESC, utm_source DESC NULLS LAST,
      utm_medium DESC NULLS LAST) AS rn
    FROM cands) WHERE rn = 1
)""",
    final="""
SELECT n.transaction_id, n.customer_id, n.transaction_timestamp, n.purchase_number, n.amount,
  b.event_timestamp AS touch_ts, b.utm_source AS touch_source, b.utm_medium AS touch_medium,
  b.utm_campaign AS touch_campaign, b.is_paid AS touch_is_paid,
  CASE WHEN b.is_paid THEN 'paid' ELSE 'organic' END AS channel_group
FROM numbered n LEFT JOIN best b ON b.transaction_id = n.transaction_id""",
)


def channel_removal_attribution(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Buyers shared out among traffic sources by how much conversion would fall without each."""
    build = Build(spark, feeds_dir, settings)
    hits = paths.path_hits(build.stg_web_events, build.first_purchases)
    return paths.source_removal(publish_table(hits, new_workspace(spark, "source_removal") + "/hits"))


def attribution_lookback_sensitivity(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE
) -> DataFrame:
    """Attributed, paid-attributed and same-day first purchases under 7, 14, 30 and 60 days."""
    build = Build(spark, feeds_dir, settings)
    return marketing.lookback_sensitivity(build.first_purchases, build.hits, (7, 14, 30, 60))


def campaign_spend_monthly(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Monthly spend, delivery, CPC and CTR per campaign."""
    return marketing.campaign_spend_monthly(Build(spark, feeds_dir, settings).stg_marketing_spend)


CAMPAIGN_SPEND_MONTHLY_SQL = with_ctes(
    STAGING_CTES,
    final="""
SELECT date_trunc('month', spend_date)::DATE AS month, campaign, CAST(sum(cost) AS DECIMAL(38, 9)) AS cost,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions, count(*) AS spend_days,
  CAST(sum(cost) AS DOUBLE) / nullif(sum(clicks), 0) AS cpc,
  CAST(sum(clicks) AS DOUBLE) / nullif(sum(impressions), 0) AS ctr,
  regexp_matches(lower(campaign), 'paid|brand|retarget|acq|prospecting') AS is_paid
FROM stg_marketing_spend GROUP BY 1, 2""",
)


def channel_funnel(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Users, trials and buyers per first-touch campaign."""
    return marketing.channel_funnel(Build(spark, feeds_dir, settings).attribution)


CHANNEL_FUNNEL_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT first_touch_campaign, first_touch_channel_group, count(*) AS users, count(trial_start_ts) AS trials,
  count(purchase_ts) AS buyers, count(trial_start_ts)::DOUBLE / count(*) AS trial_rate,
  count(purchase_ts)::DOUBLE / count(*) AS purchase_rate
FROM user_attribution WHERE customer_id IS NOT NULL GROUP BY 1, 2""",
)


def campaign_purchase_attribution(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE
) -> DataFrame:
    """Buyers per purchase-touch campaign against that campaign's spend."""
    build = Build(spark, feeds_dir, settings)
    return marketing.campaign_purchase_attribution(build.attribution, build.stg_marketing_spend)


CAMPAIGN_PURCHASE_ATTRIBUTION_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT b.purchase_campaign, b.buyers, b.paid_buyers, CAST(s.spend AS DECIMAL(38, 9)) AS spend,
  CAST(s.spend AS DOUBLE) / b.buyers AS cost_per_buyer
FROM (SELECT purchase_campaign, count(*) AS buyers, count(*) FILTER (WHERE purchase_is_paid) AS paid_buyers
      FROM user_attribution WHERE customer_id IS NOT NULL AND purchase_campaign IS NOT NULL GROUP BY 1) b
LEFT JOIN (SELECT campaign, sum(cost) AS spend FROM stg_marketing_spend GROUP BY 1) s
  ON s.campaign = b.purchase_campaign""",
)


def cac_by_month(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Monthly acquisition cost over all spend and first touches."""
    build = Build(spark, feeds_dir, settings)
    return marketing.cac_by_month(build.stg_marketing_spend, build.attribution)


CAC_BY_MONTH_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    """
sp AS (
  SELECT date_trunc('month', s.spend_date)::DATE AS month, sum(s.cost) AS total_spend,
         coalesce(sum(s.cost) FILTER (WHERE c.is_paid), 0) AS paid_spend
  FROM stg_marketing_spend s JOIN campaign_flags c ON c.campaign = s.campaign GROUP BY 1
),
ac AS (
  SELECT date_trunc('month', first_touch_date)::DATE AS month, count(DISTINCT customer_id) AS new_customers,
         count(DISTINCT CASE WHEN first_touch_is_paid THEN customer_id END) AS paid_new_customers
  FROM user_attribution WHERE customer_id IS NOT NULL GROUP BY 1
)""",
    final="""
SELECT coalesce(sp.month, ac.month) AS month, CAST(sp.total_spend AS DECIMAL(38, 9)) AS total_spend,
  CAST(sp.paid_spend AS DECIMAL(38, 9)) AS paid_spend, coalesce(ac.new_customers, 0) AS new_customers,
  coalesce(ac.paid_new_customers, 0) AS paid_new_customers,
  CAST(sp.total_spend AS DOUBLE) / nullif(coalesce(ac.new_customers, 0), 0) AS cac_blended,
  CAST(sp.paid_spend AS DOUBLE) / nullif(coalesce(ac.paid_new_customers, 0), 0) AS cac_paid_only
FROM sp FULL OUTER JOIN ac ON sp.month = ac.month""",
)


def spend_gap_days(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Pauses in each campaign's daily spend."""
    return marketing.spend_gaps(Build(spark, feeds_dir, settings).stg_marketing_spend)


SPEND_GAP_DAYS_SQL = with_ctes(
    STAGING_CTES,
    final="""
SELECT campaign, last_spend_date, next_spend_date,
  CAST(date_diff('day', last_spend_date, next_spend_date) - 1 AS INTEGER) AS missing_days
FROM (SELECT campaign, spend_date AS next_spend_date,
        lag(spend_date) OVER (PARTITION BY campaign ORDER BY spend_date) AS last_spend_date
      FROM stg_marketing_spend)
WHERE date_diff('day', last_spend_date, next_spend_date) > 1""",
)


def event_volume_daily(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Daily hits, signed-in users and anonymous hits per event name."""
    return marketing.event_volume_daily(Build(spark, feeds_dir, settings).stg_web_events)


EVENT_VOLUME_DAILY_SQL = with_ctes(
    STAGING_CTES,
    final="""
SELECT event_date, event_name, count(*) AS hits, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE user_id IS NULL) AS anonymous_hits
FROM stg_web_events GROUP BY 1, 2""",
)


def refund_summary_monthly(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Monthly payment volume by type, refunds and chargebacks included."""
    build = Build(spark, feeds_dir, settings)
    return marketing.refund_summary_monthly(build.feeds.transactions(), build.tz)


REFUND_SUMMARY_MONTHLY_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT transaction_id, lower(type) AS type, transaction_date, amount,
      row_number() OVER (PARTITION BY transaction_id, lower(type)
        ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM raw_transactions WHERE type IS NOT NULL) WHERE rn = 1
),
monthly AS (
  SELECT date_trunc('month', CAST(transaction_date AT TIME ZONE 'UTC' AS DATE))::DATE AS month, type,
    count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38, 9)) AS amount
  FROM kept GROUP BY 1, 2
)
SELECT *, transactions::DOUBLE / nullif(sum(CASE WHEN type = 'purchase' THEN transactions END)
  OVER (PARTITION BY month), 0) AS share_of_purchases
FROM monthly
"""


def unmatched_spend_days(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Spend on days the daily KPI table never shows."""
    build = Build(spark, feeds_dir, settings)
    return marketing.unmatched_spend_days(build.stg_marketing_spend, build.customer_days.select("date"))


def revenue_by_first_touch_cohort(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE
) -> DataFrame:
    """Cumulative purchase revenue of each first-touch month cohort."""
    build = Build(spark, feeds_dir, settings)
    return marketing.revenue_by_first_touch_cohort(build.attribution, build.stg_transactions, build.as_of)


def mrr_by_acquisition_channel(spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE) -> DataFrame:
    """Month-end active customers and MRR by first-touch channel group and source."""
    build = Build(spark, feeds_dir, settings)
    return marketing.mrr_by_acquisition_channel(build.customer_days, build.attribution, build.as_of)


FIRST_TOUCH_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT user_id AS customer_id, event_timestamp AS first_touch_ts, event_date AS first_touch_date,
  utm_source AS first_touch_source, utm_medium AS first_touch_medium, utm_campaign AS first_touch_campaign,
  is_paid AS first_touch_is_paid, CASE WHEN is_paid THEN 'paid' ELSE 'organic' END AS first_touch_channel_group
FROM first_touch""",
)

DAILY_SPEND_SQL = with_ctes(
    STAGING_CTES,
    final="""
SELECT s.spend_date, CAST(sum(s.cost) AS DECIMAL(38, 9)) AS total_spend,
  CAST(sum(CASE WHEN c.is_paid THEN s.cost ELSE 0 END) AS DECIMAL(38, 9)) AS paid_spend
FROM stg_marketing_spend s JOIN campaign_flags c ON c.campaign = s.campaign
GROUP BY s.spend_date""",
)


UNMATCHED_SPEND_DAYS_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    final="""
SELECT spend_date, CAST(sum(cost) AS DECIMAL(38, 9)) AS total_spend, count(DISTINCT campaign) AS campaigns
FROM stg_marketing_spend
WHERE spend_date NOT IN (SELECT DISTINCT date FROM customer_day_state)
GROUP BY spend_date""",
)

REVENUE_BY_FIRST_TOUCH_COHORT_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    """
users AS (
  SELECT customer_id, date_trunc('month', first_touch_date)::DATE AS cohort_month
  FROM user_attribution WHERE customer_id IS NOT NULL
),
grid AS (
  SELECT cohort_month, cohort_users, CAST(k AS INTEGER) AS months_since FROM (
    SELECT cohort_month, cohort_users,
      unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-06-01'))) AS k
    FROM (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY 1))
),
rev AS (
  SELECT u.cohort_month,
    greatest(0, date_diff('month', u.cohort_month, date_trunc('month', t.transaction_date)::DATE)) AS months_since,
    sum(t.amount) AS revenue
  FROM stg_transactions t JOIN users u ON u.customer_id = t.customer_id
  GROUP BY 1, 2
),
filled AS (
  SELECT g.cohort_month, g.months_since, g.cohort_users, CAST(coalesce(r.revenue, 0) AS DECIMAL(38, 9)) AS revenue
  FROM grid g LEFT JOIN rev r ON r.cohort_month = g.cohort_month AND r.months_since = g.months_since
)""",
    final="""
SELECT cohort_month, months_since, cohort_users, revenue,
  CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 9)) AS cumulative_revenue
FROM filled""",
)

MRR_BY_ACQUISITION_CHANNEL_SQL = with_ctes(
    STAGING_CTES,
    STATE_CTES,
    ATTRIBUTION_CTES,
    final="""
SELECT s.date AS month_end, coalesce(a.first_touch_channel_group, 'unknown') AS first_touch_channel_group,
  a.first_touch_source, count(*) AS active_customers, CAST(sum(s.mrr) AS DECIMAL(38, 9)) AS mrr,
  CAST(sum(s.mrr) AS DOUBLE) / count(*) AS arpa
FROM customer_day_state s
LEFT JOIN user_attribution a ON a.customer_id = s.customer_id
WHERE s.customer_id IS NOT NULL AND s.is_active AND (s.date = last_day(s.date) OR s.date = DATE '2026-06-30')
GROUP BY 1, 2, 3""",
)


def _lookback_sql(days: int) -> str:
    return f"""
SELECT {days} AS lookback_days,
  (SELECT count(*) FROM first_purchase WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL) AS buyers,
  count(*) AS attributed, count(*) FILTER (WHERE is_paid) AS paid_attributed,
  count(*) FILTER (WHERE is_same_day = 1) AS same_day
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY is_same_day DESC, is_paid DESC,
    event_timestamp DESC, coalesce(utm_campaign, '') DESC, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST) AS rn
  FROM (
    SELECT fp.customer_id, h.*,
      CASE WHEN h.event_date = CAST(fp.purchase_ts AT TIME ZONE 'UTC' AS DATE) THEN 1 ELSE 0 END AS is_same_day
    FROM first_purchase fp JOIN hits h ON h.user_id = fp.customer_id
     AND h.event_timestamp >= fp.purchase_ts - INTERVAL {days * 24} HOUR AND h.event_timestamp <= fp.purchase_ts))
WHERE rn = 1"""


ATTRIBUTION_LOOKBACK_SENSITIVITY_SQL = with_ctes(
    STAGING_CTES,
    ATTRIBUTION_CTES,
    final="\nUNION ALL\n".join(
        f"SELECT CAST(lookback_days AS INTEGER) AS lookback_days, buyers, attributed, paid_attributed, same_day "
        f"FROM ({_lookback_sql(d)})"
        for d in (7, 14, 30, 60)
    ),
)
