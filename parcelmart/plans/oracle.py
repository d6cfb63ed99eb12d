"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name, written independently in portable SQL over the input tables (registered
as views under their table names). Tests run it on DuckDB and compare.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text.

    A file may use another query's result as a subquery by writing ``{{name}}``."""
    folder = resources.files("parcelmart.plans") / "sql"
    raw = {entry.name[:-4]: entry.read_text(encoding="utf-8")
           for entry in sorted(folder.iterdir(), key=lambda e: e.name)
           if entry.name.endswith(".sql")}

    def expand(text: str) -> str:
        return _INCLUDE.sub(lambda m: "(" + expand(raw[m.group(1)]) + ")", text)

    return {name: expand(text) for name, text in raw.items()}
