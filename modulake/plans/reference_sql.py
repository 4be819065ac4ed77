"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job code is one DuckDB query over the input tables
registered as views under their own names; the tests compare each job with its query.
Three conveniences keep the files readable: ``{part}`` includes the common table expressions of
``sql_parts/<part>.sql``, and ``WHOLE_INT(x)`` expands to the whole-number rule for ``x``.
``IS_BIBLE(module)`` is true of names without a '.', unless a query's first line states another rule.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
PARTS = HERE / "sql_parts"

# The integer rule: trim blanks; optional sign and digits, optionally '.' and zeros; 32 bits.
_WHOLE_INT = (
    "(CASE WHEN regexp_matches(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
)


_BIBLE_RULE = re.compile(r"-- IS_BIBLE\(module\): (.*)\n")


def _expand(text: str) -> str:
    own = _BIBLE_RULE.match(text)
    for _ in range(5):
        names = set(re.findall(r"\{([a-z_]+)\}", text))
        if not names:
            break
        for n in names:
            text = text.replace("{" + n + "}", (PARTS / f"{n}.sql").read_text(encoding="utf-8").strip())
    text = _BIBLE_RULE.sub("", text).replace("IS_BIBLE(module)", f"({own[1]})" if own else "NOT contains(module, '.')")
    return re.sub(r"WHOLE_INT\(([A-Za-z_][A-Za-z0-9_.]*)\)", lambda m: _WHOLE_INT.format(x=m.group(1)), text)


def reference_sql() -> dict[str, str]:
    return {p.stem: _expand(p.read_text(encoding="utf-8")) for p in sorted(HERE.glob("*.sql"))}
