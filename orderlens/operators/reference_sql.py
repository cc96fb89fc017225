"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file is written independently of the Spark code, over
views named after the raw tables. The shared curated tables live in
``sql/curated_tables.sql`` as common table expressions; ``load`` prepends them.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "curated_tables"


def _read(name: str) -> str:
    return resources.files("orderlens.operators").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("orderlens.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _PREFIX)


def load(name: str) -> str:
    """Complete reference SQL for one query: the shared CTEs followed by its body."""
    prefix = _read(_PREFIX).strip()
    body = _read(name).strip().rstrip(";")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH"):
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"
