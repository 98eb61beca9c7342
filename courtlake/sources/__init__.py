"""Feed readers, declared schemas and table sinks."""

from courtlake.sources.feeds import FEEDS, Feeds, read_feed
from courtlake.sources.tables import (
    append_new_games,
    read_table,
    replace_table,
    table_exists,
)

__all__ = [
    "FEEDS",
    "Feeds",
    "append_new_games",
    "read_feed",
    "read_table",
    "replace_table",
    "table_exists",
]
