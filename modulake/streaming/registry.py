"""Manifest fetches ingested as they arrive.

Each micro-batch's fetches are parsed; the acceptable ones (valid JSON after removing one
byte-order mark, version equal to the expected one) are merged into the registry store, which
keeps per version the earliest acceptable fetch by (fetched_at, fetch_id) - so the result does
not depend on arrival order - and the rejected ones are quarantined with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modulake.operators.manifest import accepted_fetches, fetch_outcomes, read_fetches
from modulake.sources.store import TableStore
from modulake.streaming.common import table_glob, write_epoch

REGISTRY = "registry"


class RegistryFetchStream:
    """Stream fetches at ``source`` (folder or glob) into a registry store under ``work``."""

    def __init__(self, spark: SparkSession, source: str, work: str, schema=None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.work = work.rstrip("/")
        self.store = TableStore(spark, self.work)
        self.quarantine_path = f"{self.work}/rejected_fetches"
        self.schema = schema
        self.max_files = max_files_per_trigger

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        read = read_fetches(batch).persist()
        held = self.store.read(REGISTRY) if self.store.exists(REGISTRY) else None
        outcomes = fetch_outcomes(batch, held).where(F.col("outcome").isin("unparsed", "wrong_version"))
        rejected = read.join(outcomes.select("fetch_id", F.col("outcome").alias("reason")), "fetch_id")
        write_epoch(
            rejected.select(
                "fetch_id", "expected_version", "fetched_at", "version",
                "reason",
            ),
            self.quarantine_path, epoch_id,
        )
        candidates = accepted_fetches(read)
        if self.store.exists(REGISTRY):
            candidates = self.store.read(REGISTRY).unionByName(candidates)
        merged = candidates.groupBy("version").agg(
            F.min_by(F.struct("fetch_id", "fetched_at", "document"), F.struct("fetched_at", "fetch_id")).alias("f")
        ).select("version", "f.fetch_id", "f.fetched_at", "f.document")
        self.store.publish(REGISTRY, merged, key=["version"], sort_by=["version"])
        read.unpersist()

    def start(self, available_now: bool = True) -> StreamingQuery:
        schema = self.schema or self.spark.read.parquet(self.source).schema
        reader = self.spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        writer = (
            reader.parquet(self.source).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_available(self) -> DataFrame:
        self.start(available_now=True).awaitTermination()
        return self.registry()

    def registry(self) -> DataFrame:
        if not self.store.exists(REGISTRY):
            return self.spark.createDataFrame([], "version int, fetch_id bigint, fetched_at timestamp, document string")
        return self.store.read(REGISTRY)

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


def registry_fetch_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the fetch stream over the ``registry_fetches`` table and return the registry."""
    from modulake.sources.store import new_work_dir

    return RegistryFetchStream(spark, table_glob(root, "registry_fetches"), work or new_work_dir(spark, "fetches")).run_available()
