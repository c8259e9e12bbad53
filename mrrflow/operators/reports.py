"""Reports over the state and lifecycle tables.

Per-customer sequences use windows partitioned by ``customer_id`` (a customer
has at most one row per day, so partitions stay small whatever the volume);
calendar grids (cohort x month) are built from per-cohort aggregates and a
month sequence, never from pairs of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import month_start, months_between_starts, ratio
from mrrflow.operators.kpis import mrr_delta
from mrrflow.operators.state import cut_by_month, winning_spans


def _status_change():
    return F.when(F.col("status") != F.coalesce(F.col("prev_status"), F.col("status")), 1).otherwise(0)


def mrr_movements(life: DataFrame) -> DataFrame:
    """Each day's net MRR change split into new, reactivation, churn, expansion, contraction and other."""
    cls = (
        F.when(F.col("new_vs_returning_customer_flag") == "new_customer", "new")
        .when(F.col("reactivation_flag") == 1, "reactivation")
        .when(F.col("churn_flag") == 1, "churn")
        .when(F.col("upgrade_flag") == 1, "expansion")
        .when(F.col("downgrade_flag") == 1, "contraction")
        .otherwise("other")
    )
    rows = life.select("date", cls.alias("cls"), mrr_delta().alias("delta"))

    def part(name):
        return F.sum(F.when(F.col("cls") == name, F.col("delta")).otherwise(F.lit(0))).cast("decimal(38,9)")

    return rows.groupBy("date").agg(
        part("new").alias("new_mrr"),
        part("reactivation").alias("reactivation_mrr"),
        part("churn").alias("churned_mrr"),
        part("expansion").alias("expansion_mrr"),
        part("contraction").alias("contraction_mrr"),
        part("other").alias("other_mrr"),
        F.sum("delta").cast("decimal(38,9)").alias("net_mrr_change"),
    )


def mrr_by_plan(days: DataFrame) -> DataFrame:
    """Active customers and MRR per (date, plan)."""
    return (
        days.filter(F.col("is_active"))
        .groupBy("date", "plan_id")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("mrr").cast("decimal(38,9)").alias("mrr"))
    )


def is_month_end(date_col, as_of: dt.date):
    """True on each month's last day, and on ``as_of`` for its own month."""
    return (date_col == F.last_day(date_col)) | (date_col == F.lit(as_of))


def active_by_country(days: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-end active customers and MRR per cleaned country of the customer list."""
    country = customers.select(
        "customer_id", F.upper(F.trim(F.col("country"))).alias("country")
    ).dropDuplicates(["customer_id"])
    active = days.filter(is_month_end(F.col("date"), as_of) & F.col("is_active") & (F.col("date") <= F.lit(as_of)))
    joined = active.join(country, "customer_id", "left")
    return joined.groupBy(F.col("date").alias("month_end"), "country").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("mrr").cast("decimal(38,9)").alias("mrr")
    )


def _cohorts(days: DataFrame) -> DataFrame:
    known = days.filter(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id").agg(month_start(F.min("date")).alias("cohort_month"))


def monthly_cohort_retention(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each monthly first-row cohort with an active day in each later month."""
    cohorts = _cohorts(days)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        days.filter(F.col("customer_id").isNotNull() & F.col("is_active"))
        .select("customer_id", month_start(F.col("date")).alias("month"))
        .distinct()
    )
    active = (
        active_months.join(cohorts, "customer_id")
        .withColumn("months_since", months_between_starts(F.col("month"), F.col("cohort_month")))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    grid = sizes.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), months_between_starts(F.lit(as_of), F.col("cohort_month"))))
    )
    out = grid.join(active, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        ratio(F.coalesce("active_customers", F.lit(0)), F.col("cohort_size")).alias("retention"),
    )


def monthly_mrr_retention(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-end active MRR of each cohort relative to its first month-end."""
    cohorts = _cohorts(days)
    active = days.filter(
        F.col("customer_id").isNotNull() & F.col("is_active") & is_month_end(F.col("date"), as_of)
    )
    mrr = (
        active.join(cohorts, "customer_id")
        .withColumn("months_since", months_between_starts(F.col("date"), F.col("cohort_month")))
        .groupBy("cohort_month", "months_since")
        .agg(F.sum("mrr").alias("mrr"))
    )
    grid = (
        cohorts.select("cohort_month")
        .distinct()
        .withColumn(
            "months_since",
            F.explode(F.sequence(F.lit(0), months_between_starts(F.lit(as_of), F.col("cohort_month")))),
        )
    )
    out = grid.join(mrr, ["cohort_month", "months_since"], "left").withColumn(
        "mrr", F.coalesce(F.col("mrr"), F.lit(0)).cast("decimal(38,9)")
    )
    base = Window.partitionBy("cohort_month").orderBy("months_since")
    first_mrr = F.first("mrr").over(base.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        "mrr",
        ratio(F.col("mrr"), first_mrr).alias("net_retention"),
    )


def customer_lifetime_summary(life: DataFrame, transactions: DataFrame) -> DataFrame:
    """One lifetime summary per customer of the lifecycle table, with purchase totals."""
    latest = F.max_by(F.struct("status", "mrr"), F.col("date"))
    per_customer = life.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("covered_days"),
        F.count_if(F.col("is_active")).alias("active_days"),
        F.sum("churn_flag").cast("long").alias("churns"),
        F.sum("reactivation_flag").cast("long").alias("reactivations"),
        latest.alias("latest"),
    )
    purchases = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("purchase_amount"))
    )
    joined = per_customer.join(purchases, per_customer["customer_id"] == purchases["customer_id"], "left")
    return joined.select(
        per_customer["customer_id"],
        "first_date",
        "last_date",
        "covered_days",
        "active_days",
        "churns",
        "reactivations",
        F.col("latest.status").alias("current_status"),
        F.col("latest.mrr").alias("current_mrr"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("purchase_amount", F.lit(0)).cast("decimal(38,9)").alias("purchase_amount"),
    )


def status_spells(spans: DataFrame) -> DataFrame:
    """Gaps-and-islands: runs of equal status per customer (date gaps do not split a run).

    ``spans`` are those of ``state.customer_spans``; their days need not be made.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("from")
    seq = spans.select("customer_id", "from", "to", "version.status", "version.mrr")
    seq = seq.withColumn("prev_status", F.lag("status").over(by_customer)).withColumn(
        "spell_number",
        F.sum(_status_change()).over(by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return seq.groupBy("customer_id", "spell_number").agg(
        F.min_by("status", "from").alias("status"),
        F.min("from").alias("start_date"),
        F.max("to").alias("end_date"),
        F.sum(F.datediff("to", "from") + 1).alias("rows"),
        F.min("mrr").alias("mrr_min"),
        F.max("mrr").alias("mrr_max"),
    ).select(
        "customer_id",
        F.col("spell_number").cast("long"),
        "status",
        "start_date",
        "end_date",
        "rows",
        "mrr_min",
        "mrr_max",
    )


def coverage_gaps(days: DataFrame, reactivation_window_days: int = 60) -> DataFrame:
    """Breaks of more than one day between consecutive covered days of each customer."""
    by_customer = Window.partitionBy("customer_id").orderBy("date")
    seq = days.select(
        "customer_id",
        F.col("date").alias("next_covered_date"),
        F.col("status").alias("next_status"),
        F.lag("date").over(by_customer).alias("last_covered_date"),
        F.lag("status").over(by_customer).alias("last_status"),
    )
    gaps = seq.filter(F.datediff("next_covered_date", "last_covered_date") > 1)
    return gaps.select(
        "customer_id",
        "last_covered_date",
        "next_covered_date",
        (F.datediff("next_covered_date", "last_covered_date") - 1).cast("int").alias("gap_days"),
        "last_status",
        "next_status",
        (F.datediff("next_covered_date", "last_covered_date") > reactivation_window_days).alias(
            "beyond_reactivation_window"
        ),
    )


def late_update_profile(staged: DataFrame) -> DataFrame:
    """How late versions are written after their term starts, per term-start month."""
    rows = staged.filter(F.col("current_term_start_date").isNotNull()).select(
        month_start(F.col("current_term_start_date")).alias("term_month"),
        F.datediff("updated_date", "current_term_start_date").alias("lateness_days"),
    )
    return rows.groupBy("term_month").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("lateness_days") > 1).alias("late_over_1d"),
        F.count_if(F.col("lateness_days") > 60).alias("late_over_60d"),
        F.max("lateness_days").cast("int").alias("max_lateness_days"),
        F.count_if(F.col("lateness_days") < 0).alias("written_before_start"),
    )


def status_transitions(life: DataFrame) -> DataFrame:
    """Counts of (previous status -> status) between consecutive rows, with row shares."""
    pairs = (
        life.filter(F.col("prev_status").isNotNull())
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    per_from = Window.partitionBy("from_status")
    return pairs.withColumn("share", ratio(F.col("transitions"), F.sum("transitions").over(per_from)))


def plan_changes(days: DataFrame) -> DataFrame:
    """Plan migrations between consecutive rows of each customer, with the MRR moved."""
    by_customer = Window.partitionBy("customer_id").orderBy("date")
    seq = days.select(
        "customer_id",
        "plan_id",
        "mrr",
        F.lag("plan_id").over(by_customer).alias("from_plan_id"),
        F.lag("mrr").over(by_customer).alias("prev_mrr"),
    )
    changes = seq.filter(
        F.col("from_plan_id").isNotNull() & F.col("plan_id").isNotNull() & (F.col("plan_id") != F.col("from_plan_id"))
    )
    return changes.groupBy("from_plan_id", F.col("plan_id").alias("to_plan_id")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("mrr") - F.col("prev_mrr")).cast("decimal(38,9)").alias("mrr_delta"),
    )


def trial_cohort_conversion(life: DataFrame, window_days: int = 30) -> DataFrame:
    """Of the trials started each month, how many convert to active within ``window_days``.

    A trial start converts when the customer's next conversion row (trialing to
    active) after it falls within the window; the next conversion is found with
    a reverse running minimum, so no trial is paired with every later row.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("date")
    after = by_customer.rowsBetween(1, Window.unboundedFollowing)
    conversion_date = F.when(
        (F.col("prev_status") == "trialing") & (F.col("status") == "active"), F.col("date")
    )
    seq = life.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "date",
        "status",
        "prev_status",
        F.min(conversion_date).over(after).alias("next_conversion"),
    )
    starts = seq.filter(
        (F.col("status") == "trialing") & (F.col("prev_status").isNull() | (F.col("prev_status") != "trialing"))
    )
    converted = F.col("next_conversion").isNotNull() & (F.datediff("next_conversion", "date") <= window_days)
    return (
        starts.groupBy(month_start(F.col("date")).alias("trial_month"))
        .agg(F.count(F.lit(1)).alias("trial_starts"), F.count_if(converted).alias("converted"))
        .withColumn("conversion_rate", ratio(F.col("converted"), F.col("trial_starts")))
    )


def covering_changes(clipped: DataFrame) -> DataFrame:
    """By how much the numbers of versions and subscriptions that cover a customer change on a ``day`` of a month.

    Day 32 stands for the end of a month of 31 days.  A subscription's days of a month are bits of one number, so
    versions of the same subscription count once.
    """
    keys = ["customer_id", "month"]
    terms = cut_by_month(clipped).select(
        *keys, "subscription_id", F.dayofmonth("from").alias("first"), (F.dayofmonth("to") + 1).alias("after")
    )
    ends = [F.struct(F.col(day).alias("day"), F.lit(change).alias("versions")) for day, change in (("first", 1), ("after", -1))]
    versions = terms.select(*keys, F.explode(F.array(*ends)).alias("c"))

    def bits_below(day: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(day))

    covered = terms.groupBy(*keys, "subscription_id").agg(F.bit_or(bits_below("after") - bits_below("first")).alias("days"))
    turns = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda day: F.struct(day.alias("day"), (F.getbit("days", day) - F.getbit("days", day - 1)).cast("int").alias("subscriptions")),
    )
    subscriptions = covered.select(*keys, F.explode(F.filter(turns, lambda turn: turn["subscriptions"] != 0)).alias("c"))
    changes = versions.select(*keys, "c.*").unionByName(subscriptions.select(*keys, "c.*"), allowMissingColumns=True)
    return changes.groupBy(*keys, "day").agg(F.sum("versions").alias("versions"), F.sum("subscriptions").alias("subscriptions"))


def competing_terms(clipped: DataFrame) -> DataFrame:
    """Customer-days covered by two or more of the ``clipped`` versions, with the one that wins the day.

    Versions are counted where terms begin and end; only spans in which several compete become days.
    """
    won = winning_spans(clipped).select(
        "customer_id", "month", F.dayofmonth("from").alias("day"), F.struct("from", "to", "version.subscription_id", "version.status").alias("span")
    )
    so_far = Window.partitionBy("customer_id", "month").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spans = won.unionByName(covering_changes(clipped), allowMissingColumns=True).select(
        "customer_id",
        "span",
        F.sum("versions").over(so_far).alias("covering_versions"),
        F.sum("subscriptions").over(so_far).alias("covering_subscriptions"),
    )
    return spans.where("span is not null and covering_versions >= 2").select(
        "customer_id",
        F.explode(F.sequence("span.from", "span.to")).alias("date"),
        "covering_versions",
        "covering_subscriptions",
        F.col("span.subscription_id").alias("winning_subscription_id"),
        F.col("span.status").alias("winning_status"),
    )


def month_end_mrr_reconciliation(transactions: DataFrame, days: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly purchase payments against active MRR on the month's last day."""
    pay = transactions.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("amount").alias("purchase_amount")
    )
    mrr = (
        days.filter(F.col("is_active") & is_month_end(F.col("date"), as_of) & (F.col("date") <= F.lit(as_of)))
        .groupBy(month_start(F.col("date")).alias("month"))
        .agg(F.sum("mrr").alias("active_mrr_month_end"))
    )
    first = (
        pay.select("month")
        .unionByName(days.select(month_start(F.col("date")).alias("month")))
        .agg(F.min("month").alias("first"))
    )
    months = first.select(
        F.explode(F.sequence(F.col("first"), F.lit(month_start(F.lit(as_of))), F.expr("interval 1 month"))).alias(
            "month"
        )
    ).filter(F.col("month").isNotNull())
    out = F.broadcast(months).join(pay, "month", "left").join(mrr, "month", "left")
    purchase_amount = F.coalesce(F.col("purchase_amount"), F.lit(0)).cast("decimal(38,9)")
    active_mrr = F.coalesce(F.col("active_mrr_month_end"), F.lit(0)).cast("decimal(38,9)")
    return out.select(
        "month",
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"),
        purchase_amount.alias("purchase_amount"),
        active_mrr.alias("active_mrr_month_end"),
        (purchase_amount - active_mrr).cast("decimal(38,9)").alias("difference"),
    )


def plan_mix(days: DataFrame) -> DataFrame:
    """Each plan's share of the day's active customers and active MRR."""
    per_plan = mrr_by_plan(days)
    per_day = Window.partitionBy("date")
    return per_plan.select(
        "date",
        "plan_id",
        "active_customers",
        "mrr",
        ratio(F.col("active_customers"), F.sum("active_customers").over(per_day)).alias("customer_share"),
        ratio(F.col("mrr"), F.sum("mrr").over(per_day)).alias("mrr_share"),
    )


def mrr_bridge_monthly(life: DataFrame, days: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly MRR bridge: opening, the six movement classes, closing, and MRR lost to lapses.

    Closing MRR sums the mrr of every state row on the month's last day
    (``as_of`` for its own month); opening is the previous month's closing.
    Movements sum the lifecycle deltas of the month.  Deltas only exist on
    covered days, so a lapse between terms takes a customer's MRR out of the
    closing figure without any movement, and a return after a lapse brings it
    back as a delta against the pre-lapse row: ``lapsed_mrr`` is the net effect
    of such coverage gaps, closing - opening - net movements.
    """
    moves = mrr_movements(life).groupBy(month_start(F.col("date")).alias("month")).agg(
        *[
            F.sum(c).cast("decimal(38,9)").alias(c)
            for c in (
                "new_mrr",
                "reactivation_mrr",
                "churned_mrr",
                "expansion_mrr",
                "contraction_mrr",
                "other_mrr",
                "net_mrr_change",
            )
        ]
    )
    closing = (
        days.filter(is_month_end(F.col("date"), as_of) & (F.col("date") <= F.lit(as_of)))
        .groupBy(month_start(F.col("date")).alias("month"))
        .agg(F.sum(F.coalesce(F.col("mrr"), F.lit(0))).alias("closing_mrr"))
    )
    joined = moves.join(closing, "month", "left").withColumn(
        "closing_mrr", F.coalesce(F.col("closing_mrr"), F.lit(0)).cast("decimal(38,9)")
    )
    # One row per month: the ordering window holds as many rows as the history has months.
    by_month = Window.orderBy("month")
    opening = F.coalesce(F.lag("closing_mrr").over(by_month), F.lit(0)).cast("decimal(38,9)")
    out = joined.withColumn("opening_mrr", opening)
    return out.select(
        "month",
        "opening_mrr",
        "new_mrr",
        "reactivation_mrr",
        "churned_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "other_mrr",
        "net_mrr_change",
        "closing_mrr",
        (F.col("closing_mrr") - F.col("opening_mrr") - F.col("net_mrr_change")).cast("decimal(38,9)").alias("lapsed_mrr"),
    )


def survival_by_plan(life: DataFrame) -> DataFrame:
    """How many customers are still there after so many days, by the plan of their first active day.

    The Kaplan-Meier estimate: customers who haven't churned count for as long as they were seen.  There is a
    row for every length at which somebody of the plan churned.
    """
    by_customer = Window.partitionBy("customer_id")
    entered = life.where(F.col("customer_id").isNotNull()).withColumn("entry", F.min(F.when(F.col("is_active"), F.col("date"))).over(by_customer))
    stays = (
        entered.where(F.col("date") >= F.col("entry"))
        .groupBy("customer_id", "entry")
        .agg(
            F.min(F.struct("date", "plan_id"))["plan_id"].alias("plan_id"),
            F.min(F.when((F.col("churn_flag") == 1) & (F.col("date") > F.col("entry")), F.col("date"))).alias("churned_on"),
            F.max("date").alias("last_seen"),
        )
    )
    length = F.datediff(F.coalesce("churned_on", "last_seen"), "entry").alias("days")
    lengths = stays.groupBy("plan_id", length).agg(F.count(F.lit(1)).alias("customers"), F.count("churned_on").alias("churned"))
    # A row per plan and day of stay from here on.
    at_least = Window.partitionBy("plan_id").orderBy(F.desc("days"))
    staying = 1 - F.col("churned") / F.col("at_risk")
    so_far = Window.partitionBy("plan_id").orderBy("days")
    return (
        lengths.withColumn("at_risk", F.sum("customers").over(at_least))
        .where("churned > 0")
        .select("plan_id", "days", "at_risk", "churned", F.product(staying).over(so_far).alias("survival"))
    )
