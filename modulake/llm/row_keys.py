"""Keys that tell the rows of a table apart even if their ids don't."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import unused
from modulake.sources.store import cut_lineage

#: Keys made from a row's content start here, above all ids that are used as they are.
MADE_KEYS = 1 << 62
BROADCAST_IDS = 1_000_000


class KeyedRows(NamedTuple):
    """A table with a key column, that column's name, and whether any key had to be made from a row's content."""

    rows: DataFrame
    key: str
    made: bool


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> KeyedRows:
    """Give each row a whole number as its key: its id, if no other row has it.

    Rows that share an id, or have none, get a key made from id and text instead. So only rows equal
    in both share a key; these are copies of each other.
    """
    own = F.col(id_col).cast("long")
    ids = docs.groupBy(own.alias("id")).count()
    shared = cut_lineage(ids.where(f"count > 1 OR id IS NULL OR id >= {MADE_KEYS}").select("id"))
    key, n = unused(docs, "row_key"), shared.count()
    if not n:
        return KeyedRows(docs.withColumn(key, own), key, False)
    mark = unused(docs, "shared_id")
    shared = shared.select(F.col("id").alias(mark), F.lit(True).alias(f"{mark}_found"))
    rows = docs.join(F.broadcast(shared) if n <= BROADCAST_IDS else shared, own.eqNullSafe(F.col(mark)), "left")
    made = F.lit(MADE_KEYS) + F.pmod(F.xxhash64(own, text_col), F.lit(MADE_KEYS - 1))
    return KeyedRows(rows.withColumn(key, F.when(F.col(f"{mark}_found"), made).otherwise(own)).select(*docs.columns, key), key, True)
