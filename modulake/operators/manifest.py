"""Manifest intake: fetched registry documents to a versioned store and a download catalog.

Documents are parsed with ``try_parse_json`` into Variant values, which keeps unknown fields,
rejects repeated member names and lets each field be read by its JSON type (a priority may be a
number or a string, ``def`` a boolean or the string "true"). Everything here is per manifest
version, so these tables stay small next to the module data; the jobs are still plain
DataFrame plans and never pass documents through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modulake.functions import strip_bom

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
CATALOG_TEXT_FIELDS = ("aln", "reg", "des", "inf", "fil", "upd", "cmt", "siz")
CATALOG_COLUMNS = ["version", "abr", "aln", "reg", "des", "lds", "inf", "fil", "upd", "cmt", "def", "siz", "hid"]


def _vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return _vget(v, f"$.{name}", "variant")


def _text(v: Column, name: str) -> Column:
    """A member as text: a string's value, a number's JSON text, NULL when absent or null."""
    return _vget(v, f"$.{name}", "string")


def _flag(v: Column, name: str) -> Column:
    """A JSON boolean, or the string true/false in any case; anything else is NULL."""
    f = _field(v, name)
    t = _vtype(f)
    s = F.lower(_vget(f, "$", "string"))
    return (
        F.when(t == "BOOLEAN", _vget(f, "$", "boolean"))
        .when((t == "STRING") & (s == "true"), F.lit(True))
        .when((t == "STRING") & (s == "false"), F.lit(False))
    )


def _json_text(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(f.isNotNull() & (_vtype(f) != "VOID"), F.to_json(f))


def read_fetches(fetches: DataFrame) -> DataFrame:
    """(fetch_id, expected_version, fetched_at, version, parsed, document) per fetch.

    ``document`` is the payload without one leading byte-order mark. ``version`` is the
    top-level integer member ``version`` of a parsed object (NULL otherwise).
    """
    doc = strip_bom("payload")
    v = F.try_parse_json(doc)
    # The parser stops after the first value; text after it shows once the document stands inside another one.
    whole = [F.try_parse_json(F.concat(F.lit(a), doc, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"d":', "}"))]
    v = F.when(whole[0] & whole[1], v)
    ver = _field(v, "version")
    version = F.when(_vtype(ver).isin(*_INTEGER_TYPES), _vget(ver, "$", "int"))
    return fetches.select(
        "fetch_id",
        F.col("expected_version").cast("int").alias("expected_version"),
        "fetched_at",
        version.alias("version"),
        v.isNotNull().alias("parsed"),
        doc.alias("document"),
    )


def accepted_fetches(read: DataFrame) -> DataFrame:
    """The first acceptable fetch of each version, in (fetched_at, fetch_id) order."""
    ok = read.where(F.col("parsed") & (F.col("version") == F.col("expected_version")))
    first = ok.groupBy("version").agg(
        F.min_by(F.struct("fetch_id", "fetched_at", "document"), F.struct("fetched_at", "fetch_id")).alias("f")
    )
    return first.select("version", "f.fetch_id", "f.fetched_at", "f.document")


def registry_append(fetches: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Rows to append to the registry store: accepted versions the store does not hold yet."""
    new = accepted_fetches(read_fetches(fetches))
    if store is not None:
        new = new.join(store.select("version"), "version", "left_anti")
    return new


def fetch_outcomes(fetches: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Outcome of every fetch applied in (fetched_at, fetch_id) order to a store.

    'skipped' when its expected version was stored before it (checked before the document is
    examined), 'stored' for the first acceptable fetch of a version, 'wrong_version' when it
    parses but its version is missing or different, 'unparsed' otherwise.
    """
    read = read_fetches(fetches)
    first = accepted_fetches(read).select(
        F.col("version").alias("expected_version"), F.col("fetched_at").alias("s_at"), F.col("fetch_id").alias("s_id")
    )
    j = read.join(first, "expected_version", "left")
    earlier_store = F.col("s_id").isNotNull() & (F.struct("fetched_at", "fetch_id") > F.struct("s_at", "s_id"))
    outcome = (
        F.when(earlier_store, F.lit("skipped"))
        .when(F.col("s_id") == F.col("fetch_id"), F.lit("stored"))
        .when(F.col("parsed"), F.lit("wrong_version"))
        .otherwise(F.lit("unparsed"))
    )
    if store is not None:
        held = store.select(F.col("version").alias("expected_version"), F.lit(True).alias("held"))
        j = j.join(held, "expected_version", "left")
        outcome = F.when(F.col("held"), F.lit("skipped")).otherwise(outcome)
    return j.select("fetch_id", "expected_version", outcome.alias("outcome"))


def rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that cannot be stored, with the reason: 'unparsed' or 'wrong_version'."""
    return fetch_outcomes(fetches).where(F.col("outcome").isin("unparsed", "wrong_version")).select(
        "fetch_id", "expected_version", F.col("outcome").alias("reason")
    )


# Everything up to the next number outside a string, and that number. \\G keeps matches side by side, so no match starts inside a string.
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(document: Column) -> Column:
    """A JSON document with its numbers in quotes, which keeps them as written (1.50, 10.0, 1e2)."""
    return F.regexp_replace(document, _NEXT_NUMBER, '$1"$2"')


def _elements(store: DataFrame, member: str) -> DataFrame:
    """One row per element of a top-level array: version, e, and t, the element with its numbers as text."""
    read = lambda document: _vget(F.try_parse_json(document), f"$.{member}", "array<variant>")
    both = store.select("version", read(F.col("document")).alias("plain"), read(numbers_as_text(F.col("document"))).alias("texts"))
    return both.select("version", F.explode(F.arrays_zip("plain", "texts")).alias("x")).select("version", F.col("x.plain").alias("e"), F.col("x.texts").alias("t"))


def manifest_hosts(store: DataFrame) -> DataFrame:
    """One row per element of ``$.hosts``: alias, path, priority and weight as text, numbers as written."""
    return _elements(store, "hosts").select("version", *[_text(F.col("t"), n).alias(n) for n in ("alias", "path", "priority", "weight")])


def manifest_downloads(store: DataFrame) -> DataFrame:
    """One row per element of ``$.downloads`` with the twelve catalog fields; numbers stay as written."""
    d, t = F.col("e"), F.col("t")
    return _elements(store, "downloads").select(
        "version",
        _text(t, "abr").alias("abr"),
        *[_text(t, n).alias(n) for n in ("aln", "reg", "des")],
        _json_text(d, "lds").alias("lds"),
        *[_text(t, n).alias(n) for n in ("inf", "fil", "upd", "cmt")],
        _flag(d, "def").alias("def"),
        _text(t, "siz").alias("siz"),
        _flag(d, "hid").alias("hid"),
    )


def manifest_url_masks(store: DataFrame) -> DataFrame:
    """One row per (download, mask) with its 1-based position; a lone string is one mask and a
    download without masks keeps one row with NULL pos and mask."""
    d, t = F.col("e"), F.col("t")
    url = _field(d, "url")
    kind = _vtype(url)
    masks = F.when(kind.startswith("ARRAY"), _vget(url, "$", "array<variant>")).when(kind == "STRING", F.array(url))
    exploded = _elements(store, "downloads").select(
        "version", _text(t, "abr").alias("abr"), _text(t, "fil").alias("fil"),
        F.posexplode_outer(masks).alias("p", "m"),
    )
    mask = F.when(_vtype(F.col("m")) == "STRING", _vget(F.col("m"), "$", "string"))
    return exploded.select("version", "abr", "fil", (F.col("p") + 1).cast("int").alias("pos"), mask.alias("mask"))


def url_mask_parse(masks: DataFrame) -> DataFrame:
    """Split ``{alias}name``: alias is the part before the first '}' minus its first character,
    fname the part between the first and second '}' ('' when there is no '}')."""
    m = F.col("mask")
    alias = F.substring(F.split_part(m, F.lit("}"), F.lit(1)), 2, 1 << 30)
    fname = F.split_part(m, F.lit("}"), F.lit(2))
    return masks.where(m.isNotNull()).select(
        "version", "abr", *(["fil"] if "fil" in masks.columns else []), "pos", "mask",
        alias.alias("alias"), fname.alias("fname"),
    )


def url_resolve(parsed: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join masks to the same version's hosts on alias; every '%s' in the path becomes fname."""
    j = parsed.join(hosts, ["version", "alias"])
    return j.select(
        "version", "abr", *(["fil"] if "fil" in parsed.columns else []), "pos", "alias",
        F.replace(F.col("path"), F.lit("%s"), F.col("fname")).alias("url"), "priority", "weight",
    )


def url_catalog_versions(store: DataFrame) -> DataFrame:
    """The flat mirror catalog of every stored version: one row per (version, download, mirror)
    with the download's fil, the resolved URL, the host's priority and weight as text and the
    mask's file name, ordered by abr (NULL last), then version, mask position and URL."""
    parsed = url_mask_parse(manifest_url_masks(store))
    j = parsed.join(manifest_hosts(store), ["version", "alias"])
    return j.select(
        "version", "abr", "fil", F.replace(F.col("path"), F.lit("%s"), F.col("fname")).alias("url"),
        "priority", "weight", "fname", "pos",
    ).orderBy(F.col("abr").asc_nulls_last(), "version", "pos", "url").drop("pos")


def url_mirror_list(resolved: DataFrame) -> DataFrame:
    """Each download's URLs ordered by priority as text (NULL last), then URL."""
    items = F.sort_array(F.collect_list(F.struct(F.col("priority").isNull().alias("np"), "priority", "url")))
    return resolved.groupBy("version", "abr").agg(F.transform(items, lambda x: x["url"]).alias("urls"))


def resolved_urls(store: DataFrame) -> DataFrame:
    return url_resolve(url_mask_parse(manifest_url_masks(store)), manifest_hosts(store))


def download_catalog(store: DataFrame, check_key: bool = True) -> DataFrame:
    """The per-version download catalog: the twelve fields plus ordered mirror ``urls``.

    ``urls`` is NULL when no mask resolves. With ``check_key`` a document listing one abr
    twice fails the job before anything is returned.
    """
    downloads = manifest_downloads(store)
    catalog = downloads.join(url_mirror_list(resolved_urls(store)), ["version", "abr"], "left").select(
        *CATALOG_COLUMNS, "urls"
    )
    if check_key:
        from modulake.operators.reports import key_violations

        bad = key_violations(downloads, ["version", "abr"]).limit(1).collect()
        if bad:
            raise ValueError(f"download catalog key (version, abr) repeats: {bad[0].asDict()}")
    return catalog


def download_plan(store: DataFrame, version: int | None = None) -> DataFrame:
    """One version's ordered attempt list per abr as 'fil^url' items joined by spaces:
    priority as text ascending (NULL last), weight as text descending (NULL first), then url."""
    resolved = resolved_urls(store).where(F.col("abr").isNotNull())
    if version is None:
        resolved = resolved.join(store.agg(F.max("version").alias("version")), "version", "left_semi")
    else:
        resolved = resolved.where(F.col("version") == F.lit(version))
    item = F.concat(F.col("fil"), F.lit("^"), F.col("url")).alias("item")
    return resolved.select("abr", item, "priority", "weight", "url").groupBy("abr").agg(
        F.expr("listagg(item, ' ') WITHIN GROUP (ORDER BY priority ASC NULLS LAST, weight DESC NULLS FIRST, url)")
        .alias("plan")
    )


def version_current(store: DataFrame, strict: bool = False) -> DataFrame:
    """The greatest stored version and the number of stored versions (NULL and 0 when empty)."""
    out = store.agg(F.max("version").cast("int").alias("current_version"), F.count(F.lit(1)).alias("stored_versions"))
    if strict:
        n = out.collect()[0]["stored_versions"]
        if n != 1:
            raise ValueError(f"expected exactly one stored registry version, found {n}")
    return out


def catalog_version_diff(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Downloads added, removed or changed (upd, fil or urls; NULL equals NULL) between each
    version of the registry ``store`` and the greatest stored version below it; a stored
    version may have no downloads."""
    cat = catalog.where(F.col("abr").isNotNull()).select("version", "abr", "upd", "fil", "urls")
    # One row per stored version: a handful of rows, so a global window is cheap here.
    versions = store.select("version").distinct()
    pairs = versions.select("version", F.lag("version").over(Window.orderBy("version")).alias("prev")).where(
        F.col("prev").isNotNull()
    )
    cur = cat.join(pairs, "version")
    prev = cat.select(
        F.col("version").alias("prev"), "abr", F.col("upd").alias("p_upd"), F.col("fil").alias("p_fil"),
        F.col("urls").alias("p_urls"),
    )
    added = cur.join(prev, ["prev", "abr"], "left_anti").select("version", "abr", F.lit("added").alias("change"))
    removed = (
        prev.join(pairs, "prev")
        .join(cat.select("version", "abr"), ["version", "abr"], "left_anti")
        .select("version", "abr", F.lit("removed").alias("change"))
    )
    same = (
        F.col("upd").eqNullSafe(F.col("p_upd")) & F.col("fil").eqNullSafe(F.col("p_fil"))
        & F.col("urls").eqNullSafe(F.col("p_urls"))
    )
    changed = cur.join(prev, ["prev", "abr"]).where(~same).select("version", "abr", F.lit("changed").alias("change"))
    return added.unionByName(removed).unionByName(changed)
