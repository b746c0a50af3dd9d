"""Reference SQL for queries whose result plain SQL can state.

Each file in ``sql/`` is named after the query it describes and is written for
DuckDB over the landed tables registered as views under their own names
(``daily_metrics``, ``fetch_runs``, ...).  The test suite runs the Spark query
and the SQL on the same tables and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

REFERENCE_SQL: dict[str, str] = {
    p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))
}
