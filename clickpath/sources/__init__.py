"""Table schemas, readers and loaders for the shop's three raw tables."""

from clickpath.sources.tables import (
    ORDERS_SCHEMA,
    PAGEVIEWS_SCHEMA,
    SESSIONS_SCHEMA,
    SchemaMismatch,
    WebTables,
    check_schema,
    read_table,
    read_web_tables,
)

__all__ = [
    "ORDERS_SCHEMA",
    "PAGEVIEWS_SCHEMA",
    "SESSIONS_SCHEMA",
    "SchemaMismatch",
    "WebTables",
    "check_schema",
    "read_table",
    "read_web_tables",
]
