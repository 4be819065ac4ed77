"""Main text of web pages, with the template of each site deduced from its pages.

Containers and text blocks are tokens; the number of times a token occurs in each page of a site
is its occurrence vector. Tokens with equal vectors form a class. A class is valid if it nests: a
text belongs to the template if it is in one class with the container that it stands in, so that
both come together on every page. All other texts are slots and hold what the pages are about. A
vector is kept as sums of hashes, so that no task sees all pages of a site.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.page_blocks import Block, page_blocks
from modulake.llm.url_lists import page_key
from modulake.sources.store import cut_lineage

#: A template is deduced from this many pages up, of tokens that at least this part of the site's pages have.
MIN_PAGES = 10
MIN_SHARE = 0.1
#: Templates of up to this many sites are broadcast (each is short); more are joined by shuffle.
BROADCAST_SITES = 20_000
#: Tokens whose counts a task holds before it passes them on.
HELD_TOKENS = 200_000
_HALF = (1 << 30) - 1
STATS = "site long, token long, container long, pages long, times long, vector1 long, vector2 long, chars long, linked long"


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def text_token(block: Block) -> int:
    return _number(f"{block.container} {block.text}")


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums over pages for each token of each site; token 0 stands for the pages themselves."""
    held: dict[tuple[int, int], list[int]] = {}
    names = [field.split()[0] for field in STATS.split(", ")]

    def add(site: int, token: int, container: int | None, page: int, times: int, chars: int, linked: int) -> None:
        spread = (page ^ times * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        own = held.setdefault((site, token), [container, 0, 0, 0, 0, 0, 0])
        for i, value in enumerate((1, times, spread >> 34, spread >> 4 & _HALF, chars, linked), 1):
            own[i] += value

    def rows() -> pa.RecordBatch:
        columns = zip(*((*key, *own) for key, own in held.items()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    for batch in slices(batches):
        for site, html in zip(batch.column("site").to_pylist(), batch.column("text").to_pylist(), strict=True):
            page, (blocks, containers) = _number(html), page_blocks(html)
            sizes: dict[int, list[int]] = {}
            texts: dict[int, list[int]] = {}
            for block in blocks:
                for group, key in ((sizes, block.container), (texts, text_token(block))):
                    own = group.setdefault(key, [block.container, 0, 0, 0])
                    own[1:] = own[1] + 1, own[2] + len(block.text), own[3] + block.linked
            add(site, 0, None, page, 1, sum(s[2] for s in sizes.values()), 0)
            for container, times in containers.items():
                add(site, container, None, page, times, *sizes.get(container, (0, 0, 0, 0))[2:])
            for token, (container, times, chars, linked) in texts.items():
                add(site, token, container, page, times, chars, linked)
        if len(held) > HELD_TOKENS:
            yield rows()
            held.clear()
    if held:
        yield rows()


def site_templates(source: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """What belongs to the template of each site: site, fixed (text tokens) and menus (containers that hold mostly links).

    A site whose texts are mostly fixed consists of copies of one page, and has no template.
    """
    tokens = source.mapInArrow(_token_counts, STATS).groupBy("site", "token").agg(F.first("container").alias("container"), *[
        F.sum(c).alias(c) for c in ("pages", "times", "vector1", "vector2", "chars", "linked")]).where(F.col("pages") >= min_pages)
    tokens = cut_lineage(tokens)
    sites = tokens.where("token = 0").select("site", F.col("pages").alias("site_pages"), F.col("chars").alias("site_chars"))
    common = tokens.where("token != 0").join(sites, "site").where(F.col("pages") >= min_share * F.col("site_pages"))
    member = F.struct("token", "container", "chars", "linked")
    classes = common.groupBy("site", "site_chars", "pages", "times", "vector1", "vector2").agg(F.collect_list(member).alias("members"))
    containers = F.filter("members", lambda m: m["container"].isNull())
    nested = F.filter("members", lambda m: F.array_contains(F.transform(containers, lambda c: c["token"]), m["container"]))
    classes = classes.select("site", "site_chars", nested.alias("fixed"), F.filter(containers, lambda c: 2 * c["linked"] > c["chars"]).alias("menus"))
    found = classes.groupBy("site").agg(F.first("site_chars").alias("site_chars"), F.flatten(F.collect_list("fixed")).alias("fixed"), F.flatten(F.collect_list("menus")).alias("menus"))
    chars = F.aggregate("fixed", F.lit(0).cast("long"), lambda n, m: n + m["chars"])
    fixed = F.when(2 * chars < F.col("site_chars"), F.transform("fixed", lambda m: m["token"])).otherwise(F.array().cast("array<long>"))
    return found.select("site", fixed.alias("fixed"), F.transform("menus", lambda m: m["token"]).alias("menus")).where("size(fixed) + size(menus) > 0")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = []
        for html, fixed, menus in zip(*(batch.column(c).to_pylist() for c in ("text", "fixed", "menus")), strict=True):
            blocks, _ = page_blocks(html)
            if fixed or menus:
                fixed, menus = set(fixed), set(menus)
                blocks = [b for b in blocks if b.container not in menus and text_token(b) not in fixed]
            texts.append("\n".join(b.text for b in blocks))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url and text, one row per input row.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line feeds. Null and empty pages, and pages without a main text, have an empty one. Pages with
    a null or unreadable URL count as one site. Repeated rows are kept.
    """
    site = F.xxhash64(F.substring_index(page_key(F.coalesce(F.col(url_col), F.lit(""))), "/", 1))
    source = texts_of(pages, id_col, html_col, F.col(url_col).alias("url"), site.alias("site"))
    templates = cut_lineage(site_templates(source.select("site", "text")))
    if templates.count() <= BROADCAST_SITES:
        templates = F.broadcast(templates)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.join(templates, "site", "left").select("doc_id", "url", "text", "fixed", "menus").mapInArrow(_extract, f"page_id {kind}, url string, text string")
