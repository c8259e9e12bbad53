"""Version history (type-2 slowly changing dimension) of the billing system's subscriptions.

Extracts are applied with one full outer join of every subscription's latest version
and its rows of all the extracts on ``subscription_id``.  Superseded versions never
change and are not read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import keep_best

SOURCE_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_id",
    "status",
    "current_term_start",
    "current_term_end",
    "mrr",
    "updated_at",
)
HISTORY_COLUMNS = SOURCE_COLUMNS + ("valid_from", "valid_to")


RECORD = (
    "struct<subscription_id: string, customer_id: string, plan_id: string, status: string, current_term_start: timestamp,"
    " current_term_end: timestamp, mrr: decimal(28,9), updated_at: timestamp, valid_from: timestamp, valid_to: timestamp,"
    " is_latest: boolean, step: int>"
)


def delivered_rows(extracts: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """``rows`` of each subscription: the latest ``updated_at`` row of every extract that has it, with the extract's ``step`` in ``times``."""
    others = [c for c in SOURCE_COLUMNS if c not in ("subscription_id", "updated_at")]
    # Dealt by subscription once, for both the choice of a row per extract and the collection of a subscription's rows.
    dealt = extracts.where(F.col("subscription_id").isNotNull()).repartition("subscription_id")
    order = [F.col("updated_at"), *[F.col(c) for c in others]]
    rows = keep_best(dealt, ["subscription_id", "extracted_at"], order, ["updated_at", *others])
    step = F.array_position(F.array(*[F.lit(t) for t in times]), F.col("extracted_at")).cast("int") - 1
    row = F.struct(step.alias("step"), "extracted_at", *SOURCE_COLUMNS)
    return rows.groupBy("subscription_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))


def _with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def apply_extracts(latest: DataFrame, extracts: DataFrame, times: Sequence[dt.datetime], all_at_first: bool = False) -> DataFrame:
    """What the extracts taken at ``times``, oldest first, change in the history, with the ``step`` (from 0) of the extract that did.

    ``latest`` holds the latest version of every subscription, open or closed.  A
    subscription without an open version, or with a strictly newer ``updated_at``,
    opens a version.  It starts at its ``updated_at``, or at the extract time where the
    last version started or ended no earlier; an open version before it ends there.  An
    open version whose subscription left the extract ends at the extract time.

    A version has a row for each extract that opened, ended or superseded it; after an extract it is as its last row
    up to there says, and superseded unless ``is_latest``.  With ``all_at_first``, versions that the first extract left
    unchanged have a row for it too.  All extracts are applied in one pass, so that a subscription is moved once,
    however many extracts there are.
    """
    at = F.array(*[F.lit(t) for t in times])

    def record(version: Column, valid_from: Column, valid_to: Column, is_latest: bool, step: Column) -> Column:
        return F.struct(
            *[version[c].alias(c) for c in SOURCE_COLUMNS],
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            F.lit(is_latest).alias("is_latest"),
            step.alias("step"),
        ).cast(RECORD)

    def is_open(version: Column) -> Column:
        return version.isNotNull() & version["valid_to"].isNull()

    def left_out(done: Column, step: Column) -> Column:
        """The end of the open version if an extract before ``step`` was without its subscription, else NULL."""
        missed = done["seen"] + 1
        version = done["last"]
        ended = record(version, version["valid_from"], F.get(at, missed), True, missed)
        return F.when(is_open(version) & (missed < step), ended)

    def deliver(done: Column, row: Column) -> Column:
        ended = left_out(done, row["step"])
        return _with_value(F.struct(ended.alias("ended"), F.coalesce(ended, done["last"]).alias("last")), lambda v: open_next(done, row, v))

    def open_next(done: Column, row: Column, version: Column) -> Column:
        last = version["last"]
        opens = ~is_open(last) | (row["updated_at"] > last["updated_at"])
        reached = F.greatest(last["valid_from"], last["valid_to"])
        start = F.when(reached >= row["updated_at"], row["extracted_at"]).otherwise(row["updated_at"])
        opened = F.when(opens, record(row, start, F.lit(None), True, row["step"]))
        return _with_value(opened, lambda opened: add(done, row, version, opened))

    def add(done: Column, row: Column, version: Column, opened: Column) -> Column:
        last = version["last"]
        before = record(last, last["valid_from"], F.coalesce(last["valid_to"], opened["valid_from"]), False, row["step"])
        changes = F.array(version["ended"], F.when(opened.isNotNull() & last.isNotNull(), before), opened)
        return F.struct(
            F.coalesce(opened, last).alias("last"),
            row["step"].alias("seen"),
            F.concat(done["changes"], F.array_compact(changes)).alias("changes"),
        )

    def finish(done: Column) -> Column:
        return F.concat(done["changes"], F.array_compact(F.array(left_out(done, F.lit(len(times))))))

    known = F.struct(*HISTORY_COLUMNS, F.lit(True).alias("is_latest"), F.lit(0).alias("step")).cast(RECORD)
    known = latest.select(F.col("subscription_id").alias("_id"), known.alias("known"))
    both = known.join(delivered_rows(extracts, times), F.col("_id") == F.col("subscription_id"), "full")
    nothing = F.array().cast(f"array<{RECORD}>")
    begin = F.struct(F.col("known").alias("last"), F.lit(-1).alias("seen"), nothing.alias("changes"))
    changes = F.aggregate(F.coalesce("rows", F.array()), begin, deliver, finish)
    if all_at_first:
        is_changed = F.exists("changes", lambda change: change["step"] == 0)
        unchanged = F.when(F.col("known").isNotNull() & ~is_changed, F.col("known"))
        return both.select("known", changes.alias("changes")).select(
            F.inline(F.concat("changes", F.array_compact(F.array(unchanged))))
        )
    return both.select(F.inline(changes))


def apply_extract(latest: DataFrame, extract: DataFrame, extracted_at: dt.datetime) -> DataFrame:
    """The versions after one extract that were not superseded before it: ``apply_extracts`` of this one, changed or not."""
    return apply_extracts(latest, extract.withColumn("extracted_at", F.lit(extracted_at)), [extracted_at], all_at_first=True)


def as_of(history: DataFrame, instant: dt.datetime | F.Column) -> DataFrame:
    """Every subscription's version valid at ``instant``."""
    t = instant if isinstance(instant, F.Column) else F.lit(instant)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.filter(valid).select(*SOURCE_COLUMNS)


def change_log(history: DataFrame) -> DataFrame:
    """One row per version that has a previous version, with the values before and after."""
    by_sub = Window.partitionBy("subscription_id").orderBy("valid_from")
    seq = history.select(
        "subscription_id",
        F.col("valid_from").alias("changed_at"),
        F.lag("status").over(by_sub).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("plan_id").over(by_sub).alias("from_plan_id"),
        F.col("plan_id").alias("to_plan_id"),
        F.lag("mrr").over(by_sub).alias("from_mrr"),
        F.col("mrr").alias("to_mrr"),
        F.row_number().over(by_sub).alias("_n"),
    )
    return seq.filter(F.col("_n") > 1).select(
        "subscription_id",
        "changed_at",
        "from_status",
        "to_status",
        "from_plan_id",
        "to_plan_id",
        "from_mrr",
        "to_mrr",
        (~F.col("from_status").eqNullSafe(F.col("to_status"))).alias("status_changed"),
        (~F.col("from_plan_id").eqNullSafe(F.col("to_plan_id"))).alias("plan_changed"),
        (~F.col("from_mrr").eqNullSafe(F.col("to_mrr"))).alias("mrr_changed"),
    )
