"""The download ledger maintained continuously from the attempt log read as a stream.

The state is one row per (version, abr) with all its attempts, cut into buckets by a hash of that
key. A micro-batch reads the buckets that it touches, adds the attempts they do not hold yet
(copies share their ``attempt_id``), and replaces these buckets only; the log of attempts gets the new ones as
an epoch of its own. The ledger is worked out from the state, so rows may arrive in any order and
any lateness, and the final ledger equals the batch fold of the whole table. A batch that is
repeated after a restart starts from the state before it and replaces its own writes, so
attempts are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modulake.operators.ledger import TRY, fold_tries
from modulake.sources.parts import TableParts
from modulake.streaming.common import table_glob, write_epoch

#: Buckets of the state; each holds an equal share of all archives.
BUCKETS = 32
KEY = ["version", "abr"]


class AttemptLogStream:
    """Stream the attempt log at ``source`` (folder or glob) into ledgers under ``work``."""

    def __init__(self, spark: SparkSession, source: str, work: str, schema=None,
                 max_files_per_trigger: int | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.source = source
        self.work = work.rstrip("/")
        self.log_path = f"{self.work}/attempt_log"
        self.bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("bucket")
        state = f"version int, abr string, tries array<{TRY}>, bucket int"
        self.state = TableParts(spark, f"{self.work}/attempts_by_archive", spark.createDataFrame([], state).schema, "bucket")
        self.schema = schema
        self.max_files = max_files_per_trigger

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.dropDuplicates(["attempt_id"]).persist()
        touched = [r.bucket for r in batch.select(self.bucket).distinct().collect()]
        old = self.state.read(touched, before=epoch_id)
        new = batch.join(old.select(F.explode("tries.attempt_id").alias("attempt_id")), "attempt_id", "left_anti")
        write_epoch(new, self.log_path, epoch_id)
        added = new.select(*KEY, F.array(F.struct("attempt_no", "attempt_id", "error", "started_at")).alias("tries"))
        merged = old.select(*KEY, "tries").unionByName(added).groupBy(*KEY).agg(F.flatten(F.collect_list("tries")).alias("tries"))
        self.state.replace(merged.select(*KEY, "tries", self.bucket), epoch_id)
        batch.unpersist()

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
        """Process everything available now, then return the ledger."""
        self.start(available_now=True).awaitTermination()
        return self.ledger()

    def ledger(self) -> DataFrame:
        """The download ledger as of the last finished batch."""
        return fold_tries(self.state.read())


def attempt_log_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the attempt-log stream over the ``download_attempts`` table and return the ledger."""
    from modulake.sources.store import new_work_dir

    return AttemptLogStream(spark, table_glob(root, "download_attempts"), work or new_work_dir(spark, "attempts")).run_available()
