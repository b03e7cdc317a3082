"""Expected results of the jobs, stated as DuckDB SQL over the raw tables.

Each `sql/<query>.sql` file states what one job returns, independently of the Spark code. It
may read the shared steps `runs` (current valid runs), `checked` (current versions with one flag
per validation rule), `leak` (enriched runs), `scored` (priority scores) and `cascade_full` /
`cascade_machine` (cascade rows and per-machine sums), which the files `clean_runs.sql`,
`leakage.sql`, `scored_runs.sql` and `cascade_rows.sql` define. The tests run both sides over
the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_STEPS = ("clean_runs", "leakage", "scored_runs", "cascade_rows")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(query_sql: str) -> str:
    """Prefix a query with the shared steps as common table expressions."""
    steps = [_strip_comments((SQL_DIR / f"{s}.sql").read_text()) for s in SHARED_STEPS]
    body = _strip_comments(query_sql)
    if body[:5].upper() == "WITH ":
        steps.append(body[5:])
        head = ",\n".join(steps[:-1]) + ",\n" + steps[-1]
        return "WITH " + head
    return "WITH " + ",\n".join(steps) + "\n" + body


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_STEPS)


def expected_sql() -> dict[str, str]:
    """Full DuckDB SQL per query name."""
    return {name: compose((SQL_DIR / f"{name}.sql").read_text()) for name in query_names()}
