"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def table_glob(root: str, name: str) -> str:
    """Stream source path of a table stored as ``<root>/<name>.parquet``.

    The file source watches a folder or a glob; a table kept as one file is addressed as a
    glob matching exactly that file, while a folder of arriving files is passed as is.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as partition ``epoch=<id>``, replacing that partition only.

    A replayed epoch overwrites its own rows, so a restart never stores them twice.
    """
    from pyspark.sql import functions as F

    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )
