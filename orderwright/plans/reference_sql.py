"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name over the
raw tables registered as views (``order_lines``, ``order_updates``, ...). Files may read
the derived tables ``clean_orders``, ``prepared_lines`` and ``latest_order_updates``;
:func:`reference_sql` prepends their definitions as common table expressions. The
library never runs this SQL itself; tests compare the Spark jobs against it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Derived tables a reference query may read, in dependency order.
DERIVED_TABLES = ["prepared_lines", "clean_orders", "latest_order_updates"]


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str, table: str) -> bool:
    return re.search(rf"\b{table}\b", text) is not None


def reference_sql(name: str) -> str:
    """Self-contained SQL for job ``name`` over the raw tables."""
    body = _body(name)
    needed: list[str] = []
    pending = [t for t in DERIVED_TABLES if t != name and _uses(body, t)]
    while pending:
        table = pending.pop()
        if table in needed:
            continue
        needed.append(table)
        pending += [t for t in DERIVED_TABLES
                    if t != table and t not in needed and _uses(_body(table), t)]
    if not needed:
        return body
    ordered = [t for t in DERIVED_TABLES if t in needed]
    ctes = ",\n".join(f"{t} AS (\n{_body(t)}\n)" for t in ordered)
    if re.match(r"(?is)^\s*with\s", body):
        return f"WITH {ctes},\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
