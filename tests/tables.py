"""Helpers that write small input tables for tests."""

from __future__ import annotations

import datetime as dt

from modulake.sources.staged import STAGED_SCHEMAS

# Tables every job may read; a test writes the ones it cares about and these stay empty.
ALL_TABLES = tuple(STAGED_SCHEMAS)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (list of tuples in schema order) as ``<folder>/<name>.parquet``;
    every other input table is written empty."""
    for name in ALL_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, STAGED_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def schema(module: str, table: str, *columns: str) -> list[tuple]:
    """schema_columns rows declaring ``columns`` of one module table."""
    return [(module, table, i, c, "TEXT", False, 0) for i, c in enumerate(columns)]


BIBLE_TABLES = {
    "info": ("name", "value"),
    "books": ("book_number", "book_color", "short_name", "long_name"),
    "verses": ("book_number", "chapter", "verse", "text"),
}


def bible_schema(module: str, skip: tuple[tuple[str, str], ...] = (), extra: dict | None = None) -> list[tuple]:
    """A bible module declaring the required tables (minus ``skip`` (table, column) pairs)."""
    rows = []
    tables = dict(BIBLE_TABLES)
    tables.update(extra or {})
    for t, cols in tables.items():
        kept = [c for c in cols if (t, c) not in skip and (t, None) not in skip]
        if (t, None) in skip:
            continue
        rows += schema(module, t, *kept)
    return rows


def ts(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, 0, 0, second)
