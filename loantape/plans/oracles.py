"""Reference SQL for the reports, used to test them against an independent engine.

Each report with a reference has ``sql/<report>.sql``: a DuckDB query over the
stored tables registered as views under their names (loan_records,
filing_chunks, filings, deals, field_mapping).  Bodies may use two shared
CTEs: ``curated`` (sql/curated_loan_records.sql) and ``tape``
(sql/loan_tape.sql); ``reference_sql`` prefixes them.  Rounded percentages are
computed with integer arithmetic so the reference is exact too.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = {"curated_loan_records", "loan_tape"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines() if not line.lstrip().startswith("--")).strip()


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in _SHARED)


def reference_sql(name: str) -> str:
    """The full DuckDB query for report ``name`` (shared CTEs prefixed)."""
    return (
        "WITH curated AS MATERIALIZED (\n" + _read("curated_loan_records") + "\n),\n"
        "tape AS MATERIALIZED (\n" + _read("loan_tape") + "\n)\n" + _read(name)
    )
