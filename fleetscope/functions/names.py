"""Mapping from metric or feature names to column names.

Metric names carry punctuation (``disk_pct_C:``); a column is the name lower-cased
with every character other than ``a-z``, ``0-9`` and ``_`` removed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_NAME = re.compile(r"[^a-z0-9_]")


def column_name_of(name: str) -> str:
    """``disk_pct_C:`` -> ``disk_pct_c``."""
    return _NOT_NAME.sub("", name.lower())


def column_name_expr(col: Column | str) -> Column:
    """The same mapping as a Spark expression."""
    return F.regexp_replace(F.lower(F.col(col) if isinstance(col, str) else col), "[^a-z0-9_]", "")


def column_names_for(names) -> dict[str, str]:
    """Map each name to its column, rejecting two names that share a column."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for name in names:
        col = column_name_of(name)
        if not col:
            raise ValueError(f"metric name {name!r} leaves no column name")
        if col in seen and seen[col] != name:
            raise ValueError(f"metrics {seen[col]!r} and {name!r} both map to column {col!r}")
        seen[col] = name
        out[name] = col
    return out
