"""Text rules used throughout the import: the integer rule and module-name parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Module types a file name may end with; anything else is an unknown type.
MODULE_TYPES = ("bible", "dictionary", "commentaries", "plan", "devotions", "crossreferences", "subheadings")

# A staged number converts when, after trimming blanks, it is an optional sign and digits,
# optionally followed by '.' and zeros only ('3.0' is 3, '01' is 1, '2.5' and '1a' fail).
_EDGE_BLANKS = r"^\s+|\s+$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
_INTEGER_PART = r"^([+-]?[0-9]+)"


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_int_sql(expr: str) -> str:
    """SQL text of the whole-number rule applied to the SQL expression ``expr``."""
    t = f"regexp_replace({expr}, {_sql_literal(_EDGE_BLANKS)}, '')"
    return (
        f"CASE WHEN {t} RLIKE {_sql_literal(_WHOLE_NUMBER)} "
        f"THEN try_cast(regexp_extract({t}, {_sql_literal(_INTEGER_PART)}, 1) AS INT) END"
    )


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def whole_int(c: Column | str) -> Column:
    """Convert staged text to int by the whole-number rule; NULL when it does not convert.

    Values outside the 32-bit range do not convert either (``try_cast`` gives NULL). A column
    name is compiled from one SQL expression; a Column is composed from functions.
    """
    if isinstance(c, str):
        return F.expr(whole_int_sql(quote_name(c)))
    trimmed = F.regexp_replace(c, _EDGE_BLANKS, "")
    return F.when(
        trimmed.rlike(_WHOLE_NUMBER),
        F.regexp_extract(trimmed, _INTEGER_PART, 1).try_cast("int"),
    )


def abr_of(module: Column | str) -> Column:
    """The download abbreviation of a module: the text before its first '.'."""
    return F.substring_index(_col(module), ".", 1)


def type_suffix(module: Column | str) -> Column:
    """The text after the last '.', or 'bible' for a name without '.'."""
    m = _col(module)
    return F.when(m.contains("."), F.substring_index(m, ".", -1)).otherwise(F.lit("bible"))


def is_bible_module(module: Column | str) -> Column:
    """Bible modules are the ones whose name has no '.'."""
    return ~_col(module).contains(".")


def has_bible_name(module: Column | str) -> Column:
    """Names without a '.', and those that spell their type out: 'A', 'A.bible' and 'A.x.bible'."""
    return is_bible_module(module) | _col(module).endswith(".bible")


def is_dictionary_module(module: Column | str) -> Column:
    """Dictionary modules end with '.dictionary'."""
    return _col(module).endswith(".dictionary")


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF) and nothing else."""
    return F.regexp_replace(_col(c), "^\ufeff", "")
