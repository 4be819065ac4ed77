"""Per-module validation: required tables and columns, integer casts and duplicate keys.

Each spec table is checked with a fixed number of grouped aggregations over all modules at
once, so the plan does not grow with the number of modules:

1. staged rows are converted by the integer rule;
2. rows with a value that fails an integer column, few in most tables, are counted by module;
3. complete keys are counted, and the smallest duplicated one of each module is kept;
4. findings on columns that the module does not declare, and on modules that are not checked, are dropped.

All aggregations combine partially before the shuffle, and only duplicated keys and failing rows
reach the steps keyed by module, so a module holding a large share of all rows is spread over many tasks.
The catalog meets these few findings and never the rows. Findings from all tables are folded into one report per module.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modulake.functions.text import quote_name, whole_int_sql
from modulake.operators.catalog import table_catalog
from modulake.sources.staged import StagedTables, module_type_filter
from modulake.specs import SPECS_BY_TYPE, TableSpec

# Finding ranks: the first message of a table is the lowest rank, then the lowest sub-order.
MISSING, CAST, DUPLICATE = 0, 1, 2

FINDING_COLUMNS = [
    "module", "table_name", "table_order", "rank", "sub", "column_name", "message",
    "bad_values", "example", "witness", "copies",
]


def _finding(df: DataFrame, table: Column, order: Column, rank: int, sub: Column, column: Column,
             message: Column, bad_values: Column | None = None, example: Column | None = None,
             witness: Column | None = None, copies: Column | None = None, **more: Column) -> DataFrame:
    return df.select(
        "module",
        table.alias("table_name"),
        order.cast("int").alias("table_order"),
        F.lit(rank).alias("rank"),
        sub.cast("int").alias("sub"),
        column.cast("string").alias("column_name"),
        message.alias("message"),
        (bad_values if bad_values is not None else F.lit(None)).cast("bigint").alias("bad_values"),
        (example if example is not None else F.lit(None)).cast("string").alias("example"),
        (witness if witness is not None else F.lit(None)).cast("string").alias("witness"),
        (copies if copies is not None else F.lit(None)).cast("bigint").alias("copies"),
        *[c.alias(name) for name, c in more.items()],
    )


def declared_sql(name: str) -> str:
    """SQL for a staged column that is NULL unless the module declares it (``columns``)."""
    return f"CASE WHEN array_contains(columns, '{name}') THEN {quote_name(name)} END"


# Every table's rows are brought to one shape so that all tables of a module type are checked
# by the same aggregations: key slots k0, k1, ..., each a struct (i int, t string) holding a
# converted integer part or a text part, and for each integer column the raw text of a value that
# fails (raw0, raw1, ...). The longest key and the most integer columns of the specs in use set the
# number of slots. Struct ordering compares slots in key order, so the smallest duplicated key is
# the struct minimum.
_SLOT = "struct<i:int,t:string>"


def _slot(spec: TableSpec, pos: int) -> Column:
    key = spec.key
    if key is None:
        return F.lit(None).cast(_SLOT)
    if pos >= len(key):
        return F.expr("named_struct('i', 0, 't', '')")
    name = key[pos]
    if spec.column(name).integer:
        return F.expr(f"named_struct('i', {whole_int_sql(quote_name(name))}, 't', CAST(NULL AS STRING))")
    return F.expr(f"named_struct('i', CAST(NULL AS INT), 't', CAST({quote_name(name)} AS STRING))")


def _slots(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


def normalized_rows(rows: DataFrame, spec: TableSpec, specs: tuple[TableSpec, ...]) -> DataFrame:
    """(module, table_name, k0.., raw0..) for one table's staged rows, as wide as ``specs`` need."""
    ints = spec.integer_columns
    raws = []
    for j in range(max(len(s.integer_columns) for s in specs)):
        c = quote_name(ints[j]) if j < len(ints) else "CAST(NULL AS STRING)"
        raws.append(F.expr(f"CASE WHEN ({whole_int_sql(c)}) IS NULL THEN {c} END" if j < len(ints) else c).alias(f"raw{j}"))
    keys = [_slot(spec, i).alias(f"k{i}") for i in range(max(len(s.key or ()) for s in specs))]
    return rows.select("module", F.lit(spec.table).alias("table_name"), *keys, *raws)


def failed_casts(normalized: DataFrame) -> DataFrame:
    """(module, table_name, sub, bad, ex): how many values of an integer column fail, and the smallest."""
    raws = F.array(*_slots(normalized, "raw"))
    failing = normalized.where(F.exists(raws, lambda x: x.isNotNull())).select("module", "table_name", F.posexplode(raws).alias("sub", "ex"))
    return failing.where(F.col("ex").isNotNull()).groupBy("module", "table_name", "sub").agg(F.count(F.lit(1)).alias("bad"), F.min("ex").alias("ex"))


def duplicate_keys(normalized: DataFrame) -> DataFrame:
    """(module, table_name, dup): the smallest duplicated key and its row count; keys with a NULL
    part never collide."""
    kcols = _slots(normalized, "k")
    complete = reduce(lambda a, b: a & b, [
        F.col(k).isNotNull() & (F.col(f"{k}.i").isNotNull() | F.col(f"{k}.t").isNotNull()) for k in kcols
    ])
    per_key = normalized.where(complete).groupBy("module", "table_name", *kcols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_key.groupBy("module", "table_name").agg(F.min(F.struct(*kcols, F.col("n").alias("copies"))).alias("dup"))


def _lookup(pairs: dict[str, object], key: Column) -> Column:
    """A literal map lookup, e.g. table name to rule order."""
    if not pairs:
        return F.lit(None)
    flat = [x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*flat), key)


def missing_findings(modules: DataFrame, catalog: DataFrame, orders: dict[TableSpec, int]) -> DataFrame:
    """A missing required table, and every missing required column of a declared table."""
    expected = modules.select("module", F.inline(F.array(*[
        F.struct(F.lit(s.table).alias("table_name"), F.lit(order).alias("table_order"), F.lit(s.required).alias("required"),
                 F.lit(s.required_columns).alias("must"))
        for s, order in orders.items()
    ])))
    t, col = F.col("table_name"), F.col("column_name")
    no_table = F.when(F.col("required"), F.array(F.struct(F.lit(0).alias("sub"), F.lit(None).cast("string").alias("column_name"))))
    no_columns = F.transform(F.filter("must", lambda c: ~F.array_contains("columns", c)),
                             lambda c, i: F.struct((i + 1).alias("sub"), c.alias("column_name")))
    missing = expected.join(catalog, ["module", "table_name"], "left").select(
        "module", "table_name", "table_order", F.inline(F.when(F.col("columns").isNull(), no_table).otherwise(no_columns)))
    message = F.when(col.isNull(), F.format_string("table %s is missing", t)).otherwise(F.format_string("column %s.%s is missing", t, col))
    return _finding(missing, t, F.col("table_order"), MISSING, F.col("sub"), col, message)


def check_findings(normalized: DataFrame, catalog: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Cast and duplicate findings of all tables from their normalized rows.

    A column that the module does not declare counts as NULL whatever is staged, so it has no failing
    value, and a key with such a part is never duplicated.
    """
    t = F.col("table_name")
    order = _lookup({s.table: i for i, s in enumerate(specs)}, t)
    col_name = _lookup({f"{s.table}#{j}": c for s in specs for j, c in enumerate(s.integer_columns)},
                       F.concat(t, F.lit("#"), F.col("sub").cast("string")))
    key = _lookup({s.table: list(s.key) for s in specs if s.key}, t)
    casts = _finding(
        failed_casts(normalized).withColumn("column_name", col_name), t, order, CAST, F.col("sub"), F.col("column_name"),
        F.format_string("invalid integer in %s.%s: '%s'", t, F.col("column_name"), F.col("ex")),
        bad_values=F.col("bad"), example=F.col("ex"), needs=F.array("column_name"),
    )
    parts = F.array(*[F.coalesce(F.col(f"dup.k{i}.i").cast("string"), F.col(f"dup.k{i}.t")) for i in range(len(_slots(normalized, "k")))])
    duplicates = _finding(
        duplicate_keys(normalized).withColumn("witness", F.array_join(F.slice(parts, 1, F.size(key)), " ")),
        t, order, DUPLICATE, F.lit(0), F.lit(None), F.concat(F.lit("Not unique "), t, F.lit(": "), F.col("witness")),
        witness=F.col("witness"), copies=F.col("dup.copies"), needs=key,
    )
    found = casts.unionByName(duplicates).join(catalog, ["module", "table_name"])
    return found.where(F.size(F.array_except("needs", "columns")) == 0).select(*FINDING_COLUMNS)


class Validation:
    """Validation of every module of one type, with each intermediate result exposed.

    ``modules`` defaults to the modules of the type that the catalog lists; the import passes
    its attached modules instead. ``of_type`` replaces the rule for the names of the type.
    """

    def __init__(self, staged: StagedTables, mtype: str, modules: DataFrame | None = None,
                 schema_columns: DataFrame | None = None, of_type: Column | None = None):
        self.staged = staged
        self.mtype = mtype
        self.specs = SPECS_BY_TYPE[mtype]
        sc = schema_columns if schema_columns is not None else staged.schema_columns
        self.schema_columns = sc
        # One row per module table. It is small and used a few times, and a cached copy would keep all the
        # shuffle's partitions: every later step would start that many tasks for a handful of rows.
        own = sc.where(of_type if of_type is not None else module_type_filter(mtype))
        self.catalog = table_catalog(own)
        self.modules = modules if modules is not None else own.select("module").distinct()
        self.checked_catalog = self.catalog.join(self.modules, "module", "left_semi")

    def presence(self, spec: TableSpec) -> DataFrame:
        return self.checked_catalog.where(F.col("table_name") == spec.table).select("module", "columns")

    def normalized(self, specs: tuple[TableSpec, ...] | None = None) -> DataFrame:
        chosen = specs or self.specs
        return reduce(DataFrame.unionByName, [normalized_rows(self.staged.rows(s), s, chosen) for s in chosen])

    def unreadable(self, orders: dict[TableSpec, int]) -> DataFrame | None:
        """One finding per table that could not be read; None if the source of rows has no such errors."""
        errors = [e.select("module", F.lit(s.table).alias("table_name"), F.lit(order).alias("table_order"), "error")
                  for s, order in orders.items() if (e := self.staged.read_errors(s)) is not None]
        if not errors:
            return None
        first = reduce(DataFrame.unionByName, errors).join(self.modules, "module", "left_semi").groupBy(
            "module", "table_name", "table_order").agg(F.min("error").alias("error"))
        t = F.col("table_name")
        return _finding(first, t, F.col("table_order"), MISSING, F.lit(-1), F.lit(None),
                        F.concat(F.lit("table "), t, F.lit(" could not be read: "), F.col("error")))

    def findings(self, specs: tuple[TableSpec, ...] | None = None) -> DataFrame:
        chosen = specs or self.specs
        orders = {s: self.specs.index(s) for s in chosen}
        parts = [missing_findings(self.modules, self.checked_catalog, orders), self.unreadable(orders),
                 check_findings(self.normalized(chosen), self.checked_catalog, self.specs)]
        return reduce(DataFrame.unionByName, [p for p in parts if p is not None])

    def first_messages(self, findings: DataFrame | None = None) -> DataFrame:
        """The first message per (module, table): missing items, then casts, then duplicates."""
        f = findings if findings is not None else self.findings()
        return f.groupBy("module", "table_name", "table_order").agg(
            F.min_by("message", F.struct("rank", "sub")).alias("message")
        )

    def report(self) -> DataFrame:
        """One row per checked module: valid, and the report of failed tables in rule order.

        Findings of a module are few (bounded by its tables and their columns), so they are
        gathered per module in one grouping, sorted, and the first of each table is kept.
        """
        f = self.findings().select("module", F.struct("table_order", "rank", "sub", "table_name", "message").alias("x"))
        per = f.groupBy("module").agg(F.sort_array(F.collect_list("x")).alias("s"))
        firsts = F.filter(
            "s", lambda x, i: (i == 0) | (F.col("s")[i - 1]["table_order"] != x["table_order"])
        )
        text = F.array_join(
            F.transform(firsts, lambda x: F.concat(F.lit("\n----- "), x["table_name"], F.lit(" ------\n"), x["message"])),
            "",
        )
        reports = per.select("module", text.alias("validation_error"))
        return self.modules.join(reports, "module", "left").select(
            "module", F.col("validation_error").isNull().alias("valid"), "validation_error"
        )

    def table_verdicts(self, table: str) -> DataFrame:
        """(module, passed, message) for one table: every module for a required table, and
        only modules that declare it for an optional one."""
        spec = next(s for s in self.specs if s.table == table)
        base = self.modules if spec.required else self.presence(spec).select("module")
        first = self.first_messages(self.findings((spec,))).select("module", "message")
        return base.join(first, "module", "left").select(
            "module", F.col("message").isNull().alias("passed"), "message"
        )

    def valid_modules(self) -> DataFrame:
        return self.report().where("valid").select("module")


def check_required(v: Validation) -> DataFrame:
    """One row per missing required table (column_name NULL) or missing required column."""
    return v.findings().where(F.col("rank") == MISSING).select("module", "table_name", "column_name")


def check_casts(v: Validation) -> DataFrame:
    """One row per (module, table, integer column) with failing values."""
    return v.findings().where(F.col("rank") == CAST).select(
        "module", "table_name", "column_name", "bad_values", "example"
    )


def check_duplicate_keys(v: Validation) -> DataFrame:
    """One row per (module, table) holding a duplicated key: the smallest one and its count."""
    return v.findings().where(F.col("rank") == DUPLICATE).select("module", "table_name", "witness", "copies")


def check_optional_tables(v: Validation) -> DataFrame:
    """(module, table_name) for each optional table a module declares."""
    parts = [v.presence(s).select("module", F.lit(s.table).alias("table_name")) for s in v.specs if not s.required]
    return reduce(DataFrame.unionByName, parts)
