"""Declared schemas, table readers and writers."""

from encore.sources.tables import (
    MEMBERS_SCHEMA,
    PLAYS_SCHEMA,
    SCHEMAS,
    SONG_EXTRA_SCHEMA,
    SONGS_SCHEMA,
    csv_scan,
    csv_sink,
    read_table,
    write_table,
)

__all__ = [
    "MEMBERS_SCHEMA", "PLAYS_SCHEMA", "SCHEMAS", "SONG_EXTRA_SCHEMA", "SONGS_SCHEMA",
    "csv_scan", "csv_sink", "read_table", "write_table",
]
