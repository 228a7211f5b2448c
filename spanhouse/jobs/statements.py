"""Reference SQL statements, in DuckDB's dialect, that define the expected output of jobs.

They favour clarity and correctness over performance, and the tests compare job output to them. If
a job assigns surrogate keys in nondeterministic order, its statement notes this and omits that
column. A header comment lists all of the job's columns with their Spark types.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_NO_SURROGATE_KEY_MARKER = "-- Without srg_key"


def read_job_statement(job: Callable[..., object]) -> str | None:
    """Read ``<job name>.sql`` next to the job's module, or return None if it does not exist."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def parse_declared_columns(statement: str) -> list[tuple[str, str]]:
    """Parse the job's column names and Spark types from a statement's header comment."""
    header_match = re.search(r"^-- Columns:(.*(?:\n--  .*)*)", statement, re.MULTILINE)
    return (
        re.findall(r"(\w+) (\w\S*?),?(?=\s|$)", header_match[1]) if header_match else []
    )


def omits_surrogate_key(statement: str) -> bool:
    """Return whether a statement is marked as omitting its job's surrogate key column."""
    return _NO_SURROGATE_KEY_MARKER in statement
