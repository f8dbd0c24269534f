"""Reference SQL of the feed analyses, for checking results in DuckDB.

Each analysis has a ``sql/<name>.sql`` file stating what it returns as one
SELECT over the input tables (registered as views under their own names).
The first line names the shared steps it reads: ``classes`` (sectors of the
chapters), ``flows`` (the current figures of the feed, with ``classes``),
``panel`` or ``exports`` (what countries are good at), which read both. This module puts those shared steps in front as
common table expressions.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

_SHARED = {"classes": ["_classes"], "flows": ["_flows", "_classes"], "panel": ["_flows", "_classes", "_panel"],
           "exports": ["_flows", "_classes", "_exports"], "none": []}


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for analysis ``name``."""
    body = _read(name)
    first = body.splitlines()[0]
    if not first.startswith("-- needs:"):
        raise ValueError(f"{name}.sql must start with a '-- needs:' line")
    shared = _SHARED[first.split(":", 1)[1].strip()]
    if not shared:
        return body
    ctes = ",\n".join(_read(s) for s in shared)
    return f"WITH {ctes},\nresult AS (\n{body}\n)\nSELECT * FROM result"
