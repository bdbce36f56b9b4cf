"""Entity names: request addresses and spelling normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def entity_url(prefix: str, name: str | Column) -> Column:
    """``prefix`` followed by the name exactly as stored (no escaping)."""
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(prefix), n)


def normal_name(name: str | Column) -> Column:
    """Lower-case form with every run of '-', '_' and '.' replaced by one '-'.

    Two package names with the same normal form are spellings of one package.
    """
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(n), r"[-_.]+", "-")


def normal_name_py(name: str) -> str:
    """The same normal form for a Python string (for parameters)."""
    import re
    return re.sub(r"[-_.]+", "-", name.lower())
