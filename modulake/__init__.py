"""modulake: turn a large collection of small, inconsistent module files into clean, typed tables.

The library is a set of Spark DataFrame jobs:

* ``sources``    - staged module tables, SQLite and ZIP readers, published-table stores
* ``functions``  - column expressions shared by every job (integer rule, name parsing)
* ``operators``  - manifest, ledger, module, validation, consolidation and report operators
* ``plans``      - runnable jobs that wire operators to a folder of input tables
* ``streaming``  - incremental intake of fetch and attempt logs with Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
