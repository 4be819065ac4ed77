"""Filtering of fetched pages by dated lists of domains and pages.

List entries come as dated additions and removals. They become intervals in which an entry is
valid, and each capture is judged by the entries that were valid when it was fetched. So a
later change of a list never changes the verdict on an older capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modulake.sources.store import cut_lineage

#: Lists of up to this many intervals are broadcast; captures meet longer ones by shuffle.
BROADCAST_INTERVALS = 200_000


def page_key(url: Column) -> Column:
    """Host and path of a URL in one form: host in lower case, without scheme, user, port, query, fragment and closing slashes."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@", ""), r"\.?(:\d*)?$", ""))
    return F.regexp_replace(F.concat(host, F.regexp_replace(bare, "^[^/]*", "")), "/+$", "")


def valid_intervals(entries: DataFrame) -> DataFrame:
    """When each entry was valid: list_name, key, valid_from, valid_to (null: still valid).

    ``entries`` has list_name, pattern (a domain, or a host with a path), changed_at and added (false
    for a removal). Additions of a valid entry and removals of an invalid one change nothing. Of
    changes at the same time, an addition wins. Rows with a null pattern, time or flag are not used.
    """
    rows = entries.select("list_name", page_key(F.col("pattern")).alias("key"), "changed_at", "added").where("key != '' AND changed_at IS NOT NULL AND added IS NOT NULL")
    rows = rows.groupBy("list_name", "key", "changed_at").agg(F.max("added").alias("added"))
    order = Window.partitionBy("list_name", "key").orderBy("changed_at")
    changes = rows.withColumn("before", F.lag("added", 1, False).over(order)).where("added != before")
    return changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("added").select("list_name", "key", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Verdict on every capture by the list entries valid at its fetch time.

    A domain entry covers its subdomains; an entry with a path covers that page. Returns one row per
    input row: page_id, url, fetched_at, blocked, and the most specific entry that blocks it
    (list_name, matched, valid_from; null if none). A capture without a URL or time is not blocked. The verdict
    depends on URL and time only, so a page that was fetched several times has one for each time.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    fetched = rows.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at", page_key(F.col("url")).alias("page"))
    labels = F.split(F.substring_index("page", "/", 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, -i, i), "."))
    keys = fetched.select("url", "fetched_at", F.explode(F.array_distinct(F.concat(domains, F.array("page")))).alias("key"))
    spans = cut_lineage(valid_intervals(entries))
    if spans.count() <= BROADCAST_INTERVALS:
        spans = F.broadcast(spans)
    hits = keys.join(spans, "key").where("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    best = hits.groupBy(F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at")).agg(F.max(F.struct(F.length("key").alias("size"), "key", "list_name", "valid_from")).alias("hit"))
    return rows.join(best, (F.col("url") == F.col("hit_url")) & (F.col("fetched_at") == F.col("hit_at")), "left").select(
        "page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.list_name", F.col("hit.key").alias("matched"), "hit.valid_from")
