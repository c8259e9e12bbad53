"""Reading the raw feeds and storing tables."""

from mrrflow.sources.feeds import FEED_SCHEMAS, Feeds, read_feed, read_seed
from mrrflow.sources.tables import (
    publish_table,
    publish_view,
    read_table,
    replace_partitions,
    sync_columns,
    write_partitioned,
)

__all__ = [
    "FEED_SCHEMAS",
    "Feeds",
    "publish_table",
    "publish_view",
    "read_feed",
    "read_seed",
    "read_table",
    "replace_partitions",
    "sync_columns",
    "write_partitioned",
]
