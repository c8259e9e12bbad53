"""Campaign attribution: first touch, trial touch and purchase touch per user.

The purchase lookback is a range join.  Instead of an equi-join on the customer
alone (which sends every hit of a very active user to one task), each buyer's
lookback is cut into the UTC days it spans and the join key is (customer, day):
a hot user's hits spread over as many tasks as they have active days, and the
buyer side grows only by the lookback length in days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import DAY_MICROS, add_days_micros, channel_group, keep_best, local_date, utc_day_number

ATTRIBUTION_COLUMNS = (
    "customer_id",
    "first_touch_ts",
    "first_touch_date",
    "first_touch_source",
    "first_touch_medium",
    "first_touch_campaign",
    "first_touch_is_paid",
    "trial_start_ts",
    "trial_start_date",
    "trial_source",
    "trial_medium",
    "trial_campaign",
    "trial_is_paid",
    "purchase_ts",
    "purchase_touch_ts",
    "purchase_touch_date",
    "purchase_source",
    "purchase_medium",
    "purchase_campaign",
    "purchase_is_paid",
    "first_touch_channel_group",
    "trial_channel_group",
    "purchase_channel_group",
)
_KINDS = ("paid", "unpaid")
_HIT_PAYLOAD = ["event_timestamp", "event_date", "utm_source", "utm_medium", "utm_campaign", "is_paid"]


def earliest_hit_order() -> list[Column]:
    """Earliest hit first; ties prefer paid, then the greatest campaign (NULL as ''), source, medium."""
    return [
        -F.unix_micros("event_timestamp"),
        F.col("is_paid"),
        F.coalesce(F.col("utm_campaign"), F.lit("")),
        F.col("utm_source"),
        F.col("utm_medium"),
    ]


def purchase_touch_order() -> list[Column]:
    """Same-day hits first, then paid, then the latest, then the greatest campaign, source, medium."""
    return [
        F.col("is_same_day"),
        F.col("is_paid"),
        F.unix_micros("event_timestamp"),
        F.coalesce(F.col("utm_campaign"), F.lit("")),
        F.col("utm_source"),
        F.col("utm_medium"),
    ]


def first_touch(hits: DataFrame) -> DataFrame:
    """Earliest hit of every user (the NULL user included)."""
    return keep_best(hits, ["user_id"], earliest_hit_order(), _HIT_PAYLOAD).withColumnRenamed(
        "user_id", "customer_id"
    )


def first_and_trial_touch(hits: DataFrame) -> DataFrame:
    """Per user, the earliest hit (``f``) and the earliest ``start_trial`` hit (``t``), in one pass.

    Hits without a user share one row, which has no trial.
    """
    order = [c.alias(f"_{i}") for i, c in enumerate(earliest_hit_order())]
    hit = F.struct(*order, *_HIT_PAYLOAD)
    is_trial = (F.col("event_name") == F.lit("start_trial")) & F.col("user_id").isNotNull()
    return hits.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.max(hit).alias("f"), F.max(F.when(is_trial, hit)).alias("t")
    )


def first_purchase(transactions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Earliest staged purchase per customer (NULL customers form one group), with the count."""
    return transactions.groupBy("customer_id").agg(
        F.min("transaction_timestamp").alias("purchase_ts"),
        F.count(F.lit(1)).alias("purchases"),
    ).select(
        "customer_id",
        "purchase_ts",
        local_date(F.col("purchase_ts"), tz).alias("first_purchase_date"),
        "purchases",
    )


def touches_before(
    anchors: DataFrame, hits: DataFrame, anchor_ts: str, lookback_days: int, keys: list[str], tz: str = "UTC"
) -> DataFrame:
    """Pair each anchor row (one per ``keys``) with its customer's hits in the lookback.

    A hit matches when ``anchor_ts - lookback_days * 24h <= event_timestamp <=
    anchor_ts``, both ends inclusive; ``is_same_day`` marks hits on the
    anchor's day in ``tz``.  Anchors without ``customer_id`` or time never match.
    """
    window_micros = lookback_days * DAY_MICROS
    buckets = anchors.filter(F.col("customer_id").isNotNull() & F.col(anchor_ts).isNotNull()).select(
        *keys,
        *[c for c in [anchor_ts] if c not in keys],
        F.explode(
            F.sequence(
                F.floor((F.unix_micros(anchor_ts) - F.lit(window_micros)) / F.lit(DAY_MICROS)),
                utc_day_number(F.col(anchor_ts)),
            )
        ).alias("_day"),
    )
    hit_side = hits.filter(F.col("user_id").isNotNull()).withColumn(
        "_day", utc_day_number(F.col("event_timestamp"))
    )
    # Anchors look small enough to be sent to every task, but each has a row per day of its lookback.
    joined = buckets.hint("merge").join(
        hit_side,
        (buckets["customer_id"] == hit_side["user_id"])
        & (buckets["_day"] == hit_side["_day"])
        & (F.unix_micros(hit_side["event_timestamp"]) >= F.unix_micros(buckets[anchor_ts]) - F.lit(window_micros))
        & (hit_side["event_timestamp"] <= buckets[anchor_ts]),
        "inner",
    )
    return joined.select(
        *[buckets[k] for k in keys],
        *[buckets[c] for c in [anchor_ts] if c not in keys],
        hit_side["event_timestamp"],
        hit_side["event_date"],
        hit_side["event_name"],
        hit_side["utm_source"],
        hit_side["utm_medium"],
        hit_side["utm_campaign"],
        hit_side["is_paid"],
        (local_date(hit_side["event_timestamp"], tz) == local_date(buckets[anchor_ts], tz)).cast("int").alias("is_same_day"),
    )


def latest_touches(purchases: DataFrame, hits: DataFrame, key: str = "transaction_id", at: str = "transaction_timestamp") -> DataFrame:
    """``key`` and time (``at``) of every purchase with its customer's latest ``paid`` and latest ``unpaid`` hit up to then.

    An as-of merge: purchases and hits form one stream in time order, in which the latest paid and the latest
    unpaid hit so far are carried along, so no purchase is paired with its hits.

    The stream runs a customer's day at a time, and only on days with a purchase; what earlier days contribute is
    one row per customer and day.
    """
    touch = F.struct(
        "event_timestamp", F.coalesce("utm_campaign", F.lit("")).alias("_campaign"), "utm_source", "utm_medium", "utm_campaign", "event_date"
    )
    is_paid = F.coalesce("is_paid", F.lit(False))
    kinds = list(_KINDS)
    seen = hits.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("customer_id"),
        utc_day_number(F.col("event_timestamp")).alias("day"),
        F.col("event_timestamp").alias("at"),
        F.when(is_paid, touch).alias("paid"),
        F.when(~is_paid, touch).alias("unpaid"),
    )
    bought = purchases.where(F.col("customer_id").isNotNull() & F.col(at).isNotNull()).select(
        key, "customer_id", utc_day_number(F.col(at)).alias("day"), F.col(at).alias("at"), F.lit(True).alias("buys")
    )
    purchase_days = bought.select("customer_id", "day", "buys").distinct()

    stream = bought.unionByName(seen.join(purchase_days, ["customer_id", "day"], "left_semi"), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id", "day").orderBy("at")  # hits at the purchase's very instant count
    within = stream.select(key, "customer_id", "day", "at", "buys", *[F.max(k).over(so_far).alias(k) for k in kinds]).where("buys")

    daily = seen.groupBy("customer_id", "day").agg(*[F.max(k).alias(k) for k in kinds])
    daily = daily.join(purchase_days.select("customer_id").distinct(), "customer_id", "left_semi")
    earlier = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    before = (
        daily.unionByName(purchase_days, allowMissingColumns=True)
        .select("customer_id", "day", "buys", *[F.max(k).over(earlier).alias(f"{k}_before") for k in kinds])
        .where("buys")
        .drop("buys")
    )

    latest = within.join(before, ["customer_id", "day"])
    return latest.select(key, "at", *[F.greatest(k, f"{k}_before").alias(k) for k in kinds])


def best_touch(lookback_days: int, tz: str = "UTC") -> tuple[Column, Column, Column]:
    """Of ``latest_touches``, the best touch in the lookback by ``purchase_touch_order``, if it is paid, and if it is of the purchase's day.

    The best one is always among these two, whatever else the lookback holds.
    """
    oldest = add_days_micros(F.col("at"), -lookback_days)
    found = {k: F.when(F.col(k)["event_timestamp"] >= oldest, F.col(k)) for k in _KINDS}

    def is_same_day(touch: Column) -> Column:
        return local_date(touch["event_timestamp"], tz) == local_date(F.col("at"), tz)

    best = F.coalesce(*[F.when(is_same_day(touch), touch) for touch in found.values()], *found.values())
    return best, best.eqNullSafe(found["paid"]), is_same_day(best)


def touches_as_of(
    purchases: DataFrame, hits: DataFrame, lookback_days: int, key: str = "transaction_id", at: str = "transaction_timestamp", tz: str = "UTC"
) -> DataFrame:
    """``key`` of every purchase that has a touch in its lookback, with the best one's hit columns."""
    best, is_paid, _ = best_touch(lookback_days, tz)
    chosen = latest_touches(purchases, hits, key, at).select(key, best.alias("touch"), is_paid.alias("is_paid")).where("touch is not null")
    return chosen.select(key, *[f"touch.{c}" for c in _HIT_PAYLOAD if c != "is_paid"], "is_paid")


def purchase_touch_candidates(
    first_purchases: DataFrame, hits: DataFrame, lookback_days: int = 30, tz: str = "UTC"
) -> DataFrame:
    """Every hit of a buyer within the lookback before their first purchase."""
    return touches_before(
        first_purchases.select("customer_id", "purchase_ts"), hits, "purchase_ts", lookback_days, ["customer_id"], tz
    )


def purchase_touch(candidates: DataFrame) -> DataFrame:
    """The winning candidate of each buyer."""
    return keep_best(candidates, ["customer_id"], purchase_touch_order(), ["purchase_ts", *_HIT_PAYLOAD])


def attribution(hits: DataFrame, transactions: DataFrame, lookback_days: int = 30, tz: str = "UTC") -> DataFrame:
    """First-, trial- and purchase-touch attribution per user with channel groups.

    ``hits`` are web hits with ``is_paid``, named and tagged as staging does; a
    repeated hit changes no best touch, so they may hold repeats.
    ``transactions`` are staged purchases.  Users are the distinct ``user_id`` of the hits; buyers without
    hits have no row.
    """
    touches = first_and_trial_touch(hits)
    candidates = purchase_touch_candidates(first_purchase(transactions, tz), hits, lookback_days, tz)
    out = touches.join(purchase_touch(candidates).alias("p"), "customer_id", "left")
    return out.select(
        "customer_id",
        F.col("f.event_timestamp").alias("first_touch_ts"),
        F.col("f.event_date").alias("first_touch_date"),
        F.col("f.utm_source").alias("first_touch_source"),
        F.col("f.utm_medium").alias("first_touch_medium"),
        F.col("f.utm_campaign").alias("first_touch_campaign"),
        F.col("f.is_paid").alias("first_touch_is_paid"),
        F.col("t.event_timestamp").alias("trial_start_ts"),
        F.col("t.event_date").alias("trial_start_date"),
        F.col("t.utm_source").alias("trial_source"),
        F.col("t.utm_medium").alias("trial_medium"),
        F.col("t.utm_campaign").alias("trial_campaign"),
        F.col("t.is_paid").alias("trial_is_paid"),
        F.col("p.purchase_ts").alias("purchase_ts"),
        F.col("p.event_timestamp").alias("purchase_touch_ts"),
        F.col("p.event_date").alias("purchase_touch_date"),
        F.col("p.utm_source").alias("purchase_source"),
        F.col("p.utm_medium").alias("purchase_medium"),
        F.col("p.utm_campaign").alias("purchase_campaign"),
        F.col("p.is_paid").alias("purchase_is_paid"),
        channel_group(F.col("f.is_paid")).alias("first_touch_channel_group"),
        channel_group(F.col("t.is_paid")).alias("trial_channel_group"),
        channel_group(F.col("p.is_paid")).alias("purchase_channel_group"),
    )


def with_purchase_day(attributed: DataFrame, tz: str) -> DataFrame:
    """Attribution with the purchase's day in ``tz`` and whether its touch fell on that day."""
    purchase_date = local_date(F.col("purchase_ts"), tz)
    added = attributed.withColumns(
        {"purchase_date": purchase_date, "purchase_is_same_day": purchase_date == F.col("purchase_touch_date")}
    )
    before = ATTRIBUTION_COLUMNS.index("purchase_touch_ts")
    return added.select(
        *ATTRIBUTION_COLUMNS[:before], "purchase_date", "purchase_touch_ts", "purchase_touch_date", "purchase_is_same_day",
        *ATTRIBUTION_COLUMNS[before + 2 :],
    )
