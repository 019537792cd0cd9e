"""DuckDB statements stating what the jobs return, kept beside them as checks.

Each statement reads the input tables as views named after them. Shared
common table expressions live in ``sql/_*.sql`` and are spliced in where a
statement names them (``/*master*/``, ``/*panel*/``, ``/*frame*/``, ``/*grid*/``).
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def _frame_current() -> str:
    text = _read("_frame")
    return text[: text.index("frame AS (")].rstrip().rstrip(",")


def statement(name: str) -> str:
    """The full statement for job ``name`` with its shared parts expanded."""
    sql = _read(name)
    parts = {
        "/*master*/": _read("_master").replace("/*store_filter*/", ""),
        "/*master:store12*/": _read("_master").replace("/*store_filter*/", "AND store_nbr = 12"),
        "/*panel*/": _read("_panel"),
        "/*frame*/": _read("_frame"),
        "/*frame_current*/": _frame_current(),
        "/*grid*/": _read("_grid"),
    }
    for token, text in parts.items():
        sql = sql.replace(token, text)
    return sql


def available() -> list[str]:
    """Names of all jobs with a statement."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
