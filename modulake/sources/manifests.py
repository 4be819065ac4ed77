"""Manifest documents as mirrors serve them: gzip data or a ZIP archive with one member."""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from modulake.operators.manifest import read_fetches
from modulake.session import ship_package


def unpacked(content: bytes) -> str | None:
    """The document's text, or None if the file is damaged or of another format."""
    try:
        if content[:2] == b"\x1f\x8b":
            return gzip.decompress(content).decode()
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (member,) = archive.infolist()
            return archive.read(member).decode()
    except (OSError, EOFError, ValueError, RuntimeError, NotImplementedError, zlib.error, zipfile.BadZipFile):
        return None


def unpack_manifests(files: DataFrame) -> DataFrame:
    """Fetched manifest files (column ``content``) as fetches with a text ``payload``, null where unreadable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload = pa.array([unpacked(row.column("content")[0].as_py())], pa.string())
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("fetch_id", "expected_version", "fetched_at")), payload],
                                                 names=["fetch_id", "expected_version", "fetched_at", "payload"])

    ship_package(files.sparkSession)
    return files.select("fetch_id", "expected_version", "fetched_at", "content").mapInArrow(
        run, "fetch_id long, expected_version int, fetched_at timestamp, payload string")


def read_manifest_files(files: DataFrame) -> DataFrame:
    """Version, document and whether it parsed, of every manifest file."""
    return read_fetches(unpack_manifests(files))
