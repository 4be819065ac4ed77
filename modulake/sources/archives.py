"""Archive download and extraction, run as Spark tasks over the pending-download table.

Each task takes its share of pending archives and, per archive, tries the mirror URLs in
order: download to a temporary name, open as ZIP, extract every member into the archive's own
folder ``<dest>/version=<v>/<abr>/``, and stop at the first mirror that both downloads and
extracts. Members named with a leading '.' are named relative to the archive's ``fil``;
members whose name climbs out of the folder are not extracted. Files are written under a
temporary name and renamed, so a retried task leaves the same folder behind. The outcome of
every archive (attempts, errors, members) is returned as rows; callers store them once before
using them, so a re-evaluated plan never downloads twice. ``dest`` must be a folder mounted at
the same path on every executor.
"""

from __future__ import annotations

import os
import shutil
import urllib.request
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.session import ship_package
from modulake.sources.sqlite import local_path

FETCH_SCHEMA = (
    "version int, abr string, downloaded boolean, errors string, "
    "attempts array<struct<attempt_no:int,url:string,error:string,bytes_received:bigint>>, "
    "members array<struct<member:string,file_name:string,size_bytes:bigint,modified_at:timestamp,"
    "magic:binary,unsafe:boolean,path:string>>"
)
CHUNK = 1 << 20


def escape_url(url: str) -> str:
    """Percent-encode every character that a URL cannot hold; escapes already there stay."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=~")


def _download(url: str, target: str, timeout: float) -> int:
    tmp = f"{target}.{uuid.uuid4().hex}.part"
    n = 0
    with urllib.request.urlopen(escape_url(url), timeout=timeout) as r, open(tmp, "wb") as out:
        while True:
            chunk = r.read(CHUNK)
            if not chunk:
                break
            out.write(chunk)
            n += len(chunk)
    os.replace(tmp, target)
    return n


def _unsafe(name: str) -> bool:
    return name.startswith("/") or ".." in name.split("/")


def extract_archive(zip_path: str, folder: str, fil: str) -> list[dict]:
    """Extract one ZIP into ``folder``; returns one dict per member (unsafe ones not written)."""
    members = []
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(zip_path) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            name = info.filename
            file_name = (fil + name) if name.startswith(".") else name
            unsafe = _unsafe(file_name)
            with zf.open(info) as src:
                magic = src.read(16)
            path = None
            if not unsafe:
                path = os.path.join(folder, file_name)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                tmp = f"{path}.{uuid.uuid4().hex}.part"
                with zf.open(info) as src, open(tmp, "wb") as out:
                    shutil.copyfileobj(src, out, CHUNK)
                os.replace(tmp, path)
            y, mo, d, h, mi, s = info.date_time
            members.append(dict(
                member=name, file_name=file_name, size_bytes=info.file_size,
                modified_at=datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc), magic=magic, unsafe=unsafe,
                path=None if path is None else "file:" + path,
            ))
    return members


def fetch_one(version: int, abr: str, fil: str | None, urls: list[str] | None, dest: str, timeout: float) -> dict:
    """Try the mirrors of one archive in order; the first that downloads and extracts wins."""
    folder = os.path.join(local_path(dest), f"version={version}", abr)
    attempts, errors = [], []
    if not urls:
        return dict(version=version, abr=abr, downloaded=False, errors="no mirrors", attempts=[], members=[])
    os.makedirs(folder, exist_ok=True)
    zip_path = os.path.join(folder, f".{uuid.uuid4().hex}.zip")
    for i, url in enumerate(urls, start=1):
        got = None
        try:
            got = _download(url, zip_path, timeout)
            members = extract_archive(zip_path, folder, fil if fil is not None else abr)
        except Exception as e:
            msg = f"{url}: {type(e).__name__}: {e}"
            attempts.append(dict(attempt_no=i, url=url, error=msg, bytes_received=got))
            errors.append(msg)
            continue
        finally:
            if os.path.exists(zip_path):
                os.remove(zip_path)
        attempts.append(dict(attempt_no=i, url=url, error=None, bytes_received=got))
        return dict(version=version, abr=abr, downloaded=True, errors=None, attempts=attempts, members=members)
    return dict(version=version, abr=abr, downloaded=False, errors="".join(errors), attempts=attempts, members=[])


def archive_fetch(pending: DataFrame, dest: str, timeout: float = 30.0, partitions: int | None = None) -> DataFrame:
    """Fetch and extract every pending archive (version, abr, fil, urls) into ``dest``.

    Archives are spread over tasks by (version, abr); each task handles its archives one at a
    time, streaming downloads to disk, so memory does not depend on archive sizes.
    """
    n = partitions or int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = pending.select("version", "abr", "fil", "urls").repartition(n, "version", "abr")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            out = [
                fetch_one(int(r.version), r.abr, r.fil, None if r.urls is None else list(r.urls), dest, timeout)
                for r in pdf.itertuples(index=False)
            ]
            yield pd.DataFrame(out, columns=["version", "abr", "downloaded", "errors", "attempts", "members"])

    ship_package(pending.sparkSession)
    return work.mapInPandas(run, FETCH_SCHEMA)


def fetched_members(outcomes: DataFrame) -> DataFrame:
    """Members of the fetched archives in the shape of the archive-member table, plus path."""
    return outcomes.select("version", "abr", F.inline("members")).select(
        "version", "abr", "member", "size_bytes", "modified_at", "magic", "file_name", "unsafe", "path"
    )


def fetched_attempts(outcomes: DataFrame) -> DataFrame:
    """One row per mirror attempt: (version, abr, attempt_no, url, error, bytes_received)."""
    return outcomes.select("version", "abr", F.inline("attempts"))
