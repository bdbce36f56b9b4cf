"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, over the
source tables registered as views under their names) what the job of the
same name returns.  ``{name}`` inside a file stands for the text of
``sql/<name>.sql`` (``{tracked}`` for the tracked-download extract), so the
shared definitions are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENTS = {"tracked": "_tracked", "tracked_arrivals": "_tracked_arrivals"}
_TOKEN = re.compile(r"\{([a-z_]+)\}")


def _raw(name: str) -> str:
    return resources.files("adoptlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL text for query ``name`` with its fragments expanded."""
    def expand(m: re.Match) -> str:
        return reference_sql(_FRAGMENTS.get(m.group(1), m.group(1)))
    return _TOKEN.sub(expand, _raw(name)).strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("adoptlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
