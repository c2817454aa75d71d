"""Column-name helpers: every operator quotes the names it is given.

Names may hold spaces, slashes, dots or backticks, so they are always escaped before Spark
parses them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote an identifier, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for an arbitrary column name (no nested-field or wildcard parsing)."""
    return F.col(quote(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(n) for n in names]


def null_safe_equal(left_names: Iterable[str], right_names: Iterable[str], left, right) -> Column:
    """Conjunction of ``left[a] <=> right[b]`` for paired names (NULL equals NULL)."""
    cond = None
    for a, b in zip(left_names, right_names):
        term = left[quote(a)].eqNullSafe(right[quote(b)])
        cond = term if cond is None else cond & term
    return cond
