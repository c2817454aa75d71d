"""Scores by rank, and segments of rows with similar scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.columns import col, cols
from tessera.operators.windows import positions
from tessera.session import checkpoint_root


def share_worse(df: DataFrame, measure: str, name: str, *, more_is_better: bool = True) -> DataFrame:
    """``df`` with ``name``: the share of its rows that have a strictly worse ``measure``.

    All rows are put in order over many tasks (:func:`positions`), and equal values share the place of
    the first of them.
    """
    order = col(measure).asc() if more_is_better else col(measure).desc()
    placed = positions(df.select(col(measure)), [order], name="__place")
    total = df.count()
    worse = placed.groupBy(col(measure)).agg(((F.min("__place") - 1) / F.lit(total)).alias(name))
    return df.join(worse, measure).select(*cols(df.columns), col(name))


def _squared(columns: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((col(name) - F.lit(value)) * (col(name) - F.lit(value))
                for name, value in zip(columns, centre)), F.lit(0.0))


def _nearest(columns: Sequence[str], centres: list[list[float]]) -> Column:
    """``distance`` (squared) and ``segment`` of the nearest centre, the first of equals."""
    return F.array_min(F.array(*[F.struct(_squared(columns, centre).alias("distance"),
                                          F.lit(number).alias("segment"))
                                 for number, centre in enumerate(centres)]))


def segment(df: DataFrame, columns: Sequence[str], k: int = 5, *, moved_share: float = 0.002,
            most_rounds: int = 200) -> DataFrame:
    """``df`` with ``segment``, 0 to ``k - 1``: rows with similar ``columns`` share a segment.

    The first centres are rows that lie far from each other; then centres move to the mean of their rows
    until at most ``moved_share`` of all rows are nearer to another centre than to their own.  No segment
    is empty; there are fewer than ``k`` only if the rows have fewer different values.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()

    def farthest(centres: list[list[float]]) -> list[float] | None:
        far = (rows.select(*cols(columns), _nearest(columns, centres)["distance"].alias("__far"))
               .orderBy(F.desc("__far"), *cols(columns)).first())
        return list(far[:-1]) if far and far[-1] > 0 else None

    centres = [list(row) for row in rows.select(*cols(columns)).orderBy(*cols(columns)).limit(1).collect()]
    while centres and len(centres) < k and (far := farthest(centres)):
        centres.append(far)
    if not centres:
        return rows.withColumn("segment", F.lit(None).cast("int"))

    before = centres
    for _ in range(most_rounds):
        old, new = (_nearest(columns, c)["segment"] for c in (before, centres))
        found = {row.segment: row for row in rows.groupBy(new.alias("segment")).agg(
            F.count("*").alias("n"), F.count_if(old != new).alias("moved"),
            F.array(*[F.avg(col(name)) for name in columns]).alias("mean")).collect()}
        moved = sum(row.moved for row in found.values())
        if before is not centres and moved <= moved_share * sum(row.n for row in found.values()):
            break
        means = [found[number].mean if number in found else None for number in range(len(centres))]
        before = centres
        while None in means:  # a segment lost all its rows: it starts again from the farthest one
            means[means.index(None)] = farthest([mean for mean in means if mean])
        centres = means
    return rows.withColumn("segment", _nearest(columns, before)["segment"])
