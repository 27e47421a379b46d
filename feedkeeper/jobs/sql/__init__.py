"""Reference SQL, one file per result, in DuckDB's dialect over the tables by name.

Each file states what a job returns in plain SQL, independent of the Spark
plan; the tests run both and compare. ``{name}`` in a file stands for the result of
another one.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({load_sql(other[1])})", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
