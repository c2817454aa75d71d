"""Relational helpers: sorted positions, top-k, set checks and SQL/DataFrame parity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import positions


def sorted_with_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Every row with its 1-based position in a global order (range-partitioned sort; no single
    task holds all rows)."""
    return positions(df, order, (), name=name)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows of an order with positions 1..n.  Sort and limit plan as a
    top-k (``TakeOrderedAndProject``): each task keeps only its best ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows.  Each side runs once: the rows of one count
    up, those of the other down."""
    names = [f"c{i}" for i, _ in enumerate(a.columns)]
    both = a.toDF(*names).withColumn("side", F.lit(1)).union(
        b.toDF(*names).withColumn("side", F.lit(-1)))
    return both.groupBy(*names).agg(F.sum("side").alias("more")).where("more != 0").isEmpty()


def require_same_rows(a: DataFrame, b: DataFrame, what: str) -> None:
    if not same_rows(a, b):
        raise AssertionError(f"{what}: the two forms returned different rows")
