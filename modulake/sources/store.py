"""Published tables, versioned snapshots and lineage cuts.

Without a transactional table format, a table is published by writing a complete new version
directory, checking it, and only then creating a small marker naming that version. Readers
resolve the newest marker, so they see either the previous table or the new one, never a mix.
All paths go through Hadoop's FileSystem API, so the same code runs on a local folder or on
the cluster's shared storage.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


#: Name of the file in a version's folder that holds its column widths; readers of the rows skip it for its '_'.
WIDTHS_FILE = "_widths.json"


class PublishError(RuntimeError):
    """A table failed its check and was not published; readers keep the previous one."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    In local mode, where every task runs on this machine, an unset folder is replaced by a
    fresh temporary one; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modulake-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/modulake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return a DataFrame reading it.

    Used by iterative jobs so each round's plan stays small and a lost executor does not
    recompute earlier rounds.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def _path(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = _path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with wildcards, listed in one call."""
    path, fs = _path(spark, pattern)
    return [str(f.getPath().toString()) for f in fs.globStatus(path) or ()]


def create_marker(spark: SparkSession, p: str) -> bool:
    """Create an empty file; False if it already exists (creation is atomic)."""
    path, fs = _path(spark, p)
    try:
        fs.create(path, False).close()
    except Exception as e:  # FileAlreadyExistsException from the JVM
        if "exist" in str(e).lower():
            return False
        raise
    return True


def path_exists(spark: SparkSession, p: str) -> bool:
    path, fs = _path(spark, p)
    return bool(fs.exists(path))


def delete_made(spark: SparkSession, p: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    path, fs = _path(spark, p)
    fs.delete(path, True)


def watch_key(ordered: DataFrame, key: list[str]) -> tuple[DataFrame, Observation]:
    """Look for repeated keys among rows on their way to be written.

    ``ordered`` is range-partitioned and sorted by the key, so equal keys lie side by side in one
    partition and counting them needs no shuffle. Once the returned rows are written, ``repeated``
    of the observation is the greatest key that two or more rows share, or None. Keys with a
    NULL part never collide.
    """
    watch, complete = Observation(), reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    copies = F.count(F.lit(1)).over(Window.partitionBy(*key))
    counted = ordered.withColumn("_copies", copies)
    return counted.observe(watch, F.max(F.when(complete & (F.col("_copies") > 1), F.struct(*key))).alias("repeated")).drop("_copies"), watch


def watch_widths(df: DataFrame) -> tuple[DataFrame, Observation | None]:
    """Measure text columns among rows on their way to be written.

    Once the returned rows are written, the observation holds the longest value of each text column in code
    points, or None where all are NULL. Without text columns there is none.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not texts:
        return df, None
    watch = Observation()
    return df.observe(watch, *[F.max(F.length(c)).alias(c) for c in texts]), watch


class TableStore:
    """A folder of published tables. Each publish writes ``<name>/v/<id>`` and then a marker
    ``<name>/_published/<seq>-<id>``; the highest marker is the current table. A publisher first
    claims its number in ``<name>/_claims``, so two never share one. Of the versions that one
    store object wrote, the current one and the one before it are kept."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def _markers(self, name: str) -> list[str]:
        return [m for m in list_names(self.spark, f"{self.root}/{name}/_published") if "-" in m]

    def current_location(self, name: str) -> str | None:
        markers = self._markers(name)
        if not markers:
            return None
        vid = max(markers).split("-", 1)[1]
        return f"{self.root}/{name}/v/{vid}"

    def exists(self, name: str) -> bool:
        return self.current_location(name) is not None

    def read(self, name: str) -> DataFrame:
        loc = self.current_location(name)
        if loc is None:
            raise FileNotFoundError(f"table {name} has not been published in {self.root}")
        return self.spark.read.parquet(loc)

    def _write_text(self, p: str, text: str) -> None:
        path, fs = _path(self.spark, p)
        out = fs.create(path, False)
        out.write(bytearray(text.encode()))
        out.close()

    def widths(self, *names: str) -> DataFrame:
        """(table_name, column_name, width): the longest value, from 1 up, of every text column of published tables.

        They were measured as the tables were written, so no table is read.
        """
        rows = []
        for name in names:
            path, fs = _path(self.spark, f"{self.current_location(name)}/{WIDTHS_FILE}")
            stream = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            rows += [(name, column, width) for column, width in json.loads(text).items()]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, width int")

    def publish(self, name: str, df: DataFrame, key: list[str] | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a new version, check its key on the rows as they are written, then publish.

        The rows are range-partitioned and sorted by ``sort_by`` (the key by default) so the
        files carry tight min/max statistics for that key. ``df`` is evaluated once: its rows are
        put aside first, and ranges are drawn from those. On a failed check the new version is
        left unpublished and :class:`PublishError` is raised.
        """
        vid = uuid.uuid4().hex
        loc, aside = f"{self.root}/{name}/v/{vid}", f"{self.root}/{name}/aside/{vid}"
        order = sort_by if sort_by is not None else key
        out, watch = df, None
        if order:
            df.write.mode("errorifexists").parquet(aside)
            out = self.spark.read.schema(df.schema).parquet(aside).repartitionByRange(*order).sortWithinPartitions(*order)
        if key:
            out, watch = watch_key(out, key)
        out, lengths = watch_widths(out)
        out.write.mode("errorifexists").parquet(loc)
        self._write_text(f"{loc}/{WIDTHS_FILE}", json.dumps({c: max(n or 1, 1) for c, n in (lengths.get if lengths else {}).items()}))
        if order:
            delete_made(self.spark, aside)
        if watch and watch.get["repeated"] is not None:
            raise PublishError(f"{name}: key {key} is not unique, e.g. {watch.get['repeated'].asDict()}")
        seq = len(self._markers(name))
        while not create_marker(self.spark, f"{self.root}/{name}/_claims/{seq:012d}"):
            seq += 1
        create_marker(self.spark, f"{self.root}/{name}/_published/{seq:012d}-{vid}")
        written = self._written.setdefault(name, [])
        written.append(loc)
        for old in written[:-2]:
            delete_made(self.spark, old)
            written.remove(old)
        return self.spark.read.parquet(loc)
