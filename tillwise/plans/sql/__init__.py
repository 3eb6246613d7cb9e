"""DuckDB statements stating what several jobs return, used to test them.

Each ``<job>.sql`` file computes the same result as the job of that name from
the input tables registered as views under their own names.  ``{name}`` in a
statement stands for the statement of job ``name``.
"""

from __future__ import annotations

import re
from importlib import resources


def expanded(statement: str) -> str:
    """``statement`` with the statements that it names put in."""
    return re.sub(r"\{([a-z]\w+)\}", lambda named: f"({duckdb_statement(named[1])})", statement)


def duckdb_statement(name: str) -> str:
    """The statement for job ``name``."""
    return expanded(resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def available() -> list[str]:
    """Names of all jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
