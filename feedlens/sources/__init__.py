"""Readers for the event logs and the slice table, with schema checks."""

from feedlens.sources.tables import (
    SchemaMismatchError,
    activity_slices,
    check_schema,
    feed_actions,
    message_actions,
    read_checked,
    table_path,
)

__all__ = [
    "SchemaMismatchError",
    "activity_slices",
    "check_schema",
    "feed_actions",
    "message_actions",
    "read_checked",
    "table_path",
]
