"""Join forms over DataFrames.

Spark picks the physical join (broadcast hash when adaptive execution measures one side as
small, sort-merge with skew splitting otherwise); these helpers only fix the logical shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.columns import col, quote


def key_condition(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                  right_keys: Sequence[str]) -> Column:
    """``left.a = right.b AND ...`` (NULL matches nothing)."""
    cond = None
    for a, b in zip(left_keys, right_keys):
        term = left[quote(a)] == right[quote(b)]
        cond = term if cond is None else cond & term
    return cond


def join_on(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
            right_keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join of aliased inputs (``l``, ``r``) with any join type."""
    lft, rgt = left.alias("l"), right.alias("r")
    return lft.join(rgt, key_condition(lft, rgt, left_keys, right_keys), how)


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every same-named column, keeping one copy of each."""
    common = [c for c in left.columns if c in set(right.columns)]
    if not common:
        raise ValueError("no common column names")
    return left.join(right, common, how)


def join_dropping_copy(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join by an expression on a clashing name, then drop the right-hand copy."""
    return left.join(right, left[quote(key)] == right[quote(key)]).drop(right[quote(key)])


def array_membership_join(left: DataFrame, array_col: str, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` paired with rows of ``right`` whose ``key`` is in ``left[array_col]``.

    ``array_contains`` as a join condition forces a nested-loop join; exploding the distinct
    elements turns it into a hash equi-join with the same rows (a code listed twice still pairs
    once; NULL elements, empty and NULL lists pair with nothing).
    """
    exploded = left.withColumn("__elem", F.explode(F.array_distinct(col(array_col))))
    return exploded.join(right, exploded["__elem"] == right[quote(key)]).drop("__elem")


def join_as_pairs(left: DataFrame, right: DataFrame, cond_keys: tuple[str, str],
                  left_name: str, right_name: str, how: str = "inner") -> DataFrame:
    """Join and keep each side's row whole as one struct column (a typed ``joinWith``)."""
    lft, rgt = left.alias("l"), right.alias("r")
    joined = lft.join(rgt, lft[quote(cond_keys[0])] == rgt[quote(cond_keys[1])], how)
    return joined.select(F.struct(*[lft[quote(c)] for c in left.columns]).alias(left_name),
                         F.struct(*[rgt[quote(c)] for c in right.columns]).alias(right_name))


def cartesian(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows.  The output is the product of the sizes: use only when that is the
    point (small dimension tables).  Spark broadcasts a side that it knows to be small."""
    return left.crossJoin(right)
