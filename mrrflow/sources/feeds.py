"""Raw feeds with explicit schemas and a required-column check."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 9)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "raw_subscriptions": T.StructType(
        [
            T.StructField("subscription_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("plan_id", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("current_term_start", T.TimestampType()),
            T.StructField("current_term_end", T.TimestampType()),
            T.StructField("mrr", MONEY),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "raw_transactions": T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("transaction_date", T.TimestampType()),
            T.StructField("amount", MONEY),
            T.StructField("type", T.StringType()),
        ]
    ),
    "raw_web_events": T.StructType(
        [
            T.StructField("event_timestamp", T.TimestampType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("utm_source", T.StringType()),
            T.StructField("utm_medium", T.StringType()),
            T.StructField("utm_campaign", T.StringType()),
        ]
    ),
    "raw_marketing_spend": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("campaign", T.StringType()),
            T.StructField("cost", MONEY),
            T.StructField("clicks", T.LongType()),
            T.StructField("impressions", T.LongType()),
        ]
    ),
    "raw_customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("signup_date", T.DateType()),
            T.StructField("acquisition_channel", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
    "raw_devices": T.StructType(
        [
            T.StructField("device_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("first_seen_at", T.TimestampType()),
            T.StructField("platform", T.StringType()),
        ]
    ),
    "raw_payment_instruments": T.StructType(
        [
            T.StructField("instrument_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("added_at", T.TimestampType()),
            T.StructField("kind", T.StringType()),
        ]
    ),
    "raw_sessions": T.StructType(
        [
            T.StructField("session_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("device_id", T.LongType()),
            T.StructField("ip_address", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
        ]
    ),
    "raw_subscription_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("event_timestamp", T.TimestampType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("plan_id", T.StringType()),
            T.StructField("mrr_delta_usd", MONEY),
            T.StructField("mrr_after_event_usd", MONEY),
        ]
    ),
}
FEED_SCHEMAS["subscription_extracts"] = T.StructType(
    [T.StructField("extracted_at", T.TimestampType())] + list(FEED_SCHEMAS["raw_subscriptions"].fields)
)

# The column each feed's freshness is judged by.
RECENCY_COLUMNS = {
    "raw_web_events": "event_timestamp",
    "raw_subscriptions": "updated_at",
    "raw_transactions": "transaction_date",
    "raw_marketing_spend": "date",
}


class MissingColumnsError(ValueError):
    pass


def _check_columns(name: str, found: T.StructType, schema: T.StructType) -> None:
    present = {f.name.lower() for f in found.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns {missing}")


def read_feed(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Scan one raw feed: ``{location}/{name}.parquet``, or the catalog table ``name``.

    The declared schema is enforced, so a feed missing a column fails here
    instead of yielding NULLs downstream; extra columns are ignored.
    """
    schema = FEED_SCHEMAS[name]
    if location is None:
        df = spark.table(name)
        _check_columns(name, df.schema, schema)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = f"{location.rstrip('/')}/{name}.parquet"
    _check_columns(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small headed CSV as a typed table.

    The header line is skipped and columns are typed by position from
    ``schema``, so a UTF-8 byte-order mark before the header does no harm.
    """
    return spark.read.csv(path, header=True, schema=schema, encoding="UTF-8", enforceSchema=True)


@dataclass(frozen=True)
class Feeds:
    """The raw feeds of one location, read lazily."""

    spark: SparkSession
    location: str | None

    def subscriptions(self) -> DataFrame:
        return read_feed(self.spark, "raw_subscriptions", self.location)

    def extracts(self) -> DataFrame:
        return read_feed(self.spark, "subscription_extracts", self.location)

    def transactions(self) -> DataFrame:
        return read_feed(self.spark, "raw_transactions", self.location)

    def web_events(self) -> DataFrame:
        return read_feed(self.spark, "raw_web_events", self.location)

    def spend(self) -> DataFrame:
        return read_feed(self.spark, "raw_marketing_spend", self.location)

    def customers(self) -> DataFrame:
        return read_feed(self.spark, "raw_customers", self.location)

    def devices(self) -> DataFrame:
        return read_feed(self.spark, "raw_devices", self.location)

    def payment_instruments(self) -> DataFrame:
        return read_feed(self.spark, "raw_payment_instruments", self.location)

    def sessions(self) -> DataFrame:
        return read_feed(self.spark, "raw_sessions", self.location)

    def subscription_events(self) -> DataFrame:
        return read_feed(self.spark, "raw_subscription_events", self.location)

    def path(self, name: str) -> str:
        if self.location is None:
            raise ValueError("catalog feeds have no path")
        return f"{self.location.rstrip('/')}/{name}.parquet"
