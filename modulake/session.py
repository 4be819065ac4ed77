"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs build plans from many column expressions; recording a Python call site for each
    # one costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "modulake", **conf: str) -> SparkSession:
    """Create (or get) a session with adaptive execution on and UTC timestamps.

    ``conf`` keys use underscores for dots, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    for k, v in conf.items():
        b = b.config(k.replace("_", "."), v)
    return b.getOrCreate()


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Make a package importable by the Python workers of every executor.

    Jobs that run Python inside tasks (SQLite reads, archive downloads) pickle functions of
    this package by reference, so the workers must import it. The package folder is zipped
    once per session into a temporary folder of the driver; ``addPyFile`` sends it on.
    """
    import hashlib
    import os
    import tempfile
    import zipfile

    import modulake
    pkg = package or modulake
    base = os.path.dirname(os.path.abspath(pkg.__file__))
    name = pkg.__name__
    sc = spark.sparkContext
    key = (id(sc), name)
    if key in _SHIPPED:
        return
    files = []
    for d, _, fs in os.walk(base):
        files += [os.path.join(d, f) for f in fs if f.endswith((".py", ".sql"))]
    digest = hashlib.sha1("".join(sorted(files)).encode() + b"".join(open(f, "rb").read() for f in sorted(files)))
    target = os.path.join(tempfile.mkdtemp(prefix="modulake-package-"), f"{name}-{digest.hexdigest()[:12]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for f in files:
            zf.write(f, os.path.join(name, os.path.relpath(f, base)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
