"""Effects of factor levels on a measure, each with the other factors held equal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.columns import col, cols


def adjusted_effects(df: DataFrame, factors: Sequence[str], target: str, *,
                     most_levels: int = 500) -> DataFrame:
    """``factor, level, n, mean, effect`` for every level of every factor: its rows, their mean
    ``target``, and by how much the level raises or lowers it.

    The expected measure of a row is the overall mean plus an effect for each of its levels, fitted by
    least squares.  Effects weighted by ``n`` sum to 0 within a factor; where factors overlap so far that
    several sets of effects fit equally well, the smallest is taken.  NULL levels are levels, and rows
    without a measure are left out.

    The rows are summed up by cell, and the cells by pairs of levels.  Only these sums go to the driver,
    so the factors may have ``most_levels`` levels together; beyond that it is an error.
    """
    cells = (df.where(col(target).isNotNull()).groupBy(*cols(factors))
             .agg(F.count("*").alias("__n"), F.sum(col(target)).alias("__sum")))
    entries = [F.struct(F.lit(place).alias("f"), col(name).cast("string").alias("v"))
               for place, name in enumerate(factors)]
    levels = (cells.select(F.explode(F.array(*entries)).alias("level"), "__n", "__sum")
              .groupBy("level").agg(F.sum("__n").alias("n"), F.sum("__sum").cast("double").alias("total"))
              .limit(most_levels + 1).collect())
    if len(levels) > most_levels:
        raise ValueError(f"the factors have more than {most_levels} levels")
    levels.sort(key=lambda row: (row.level.f, row.level.v is None, row.level.v or ""))
    place = {(row.level.f, row.level.v): number for number, row in enumerate(levels)}

    pairs = [F.struct(entries[i].alias("a"), entries[j].alias("b"))
             for i in range(len(factors)) for j in range(i + 1, len(factors))]
    together = np.diag([float(row.n) for row in levels]) if levels else np.zeros((0, 0))
    if pairs and levels:
        for row in (cells.select(F.explode(F.array(*pairs)).alias("p"), "__n").groupBy("p")
                    .agg(F.sum("__n").alias("n")).collect()):
            a, b = (place[side.f, side.v] for side in row.p)
            together[a, b] = together[b, a] = row.n

    rows = []
    if levels:
        counts = np.diag(together)
        totals = np.array([row.total for row in levels])
        factor = np.array([row.level.f for row in levels])
        mean = totals[factor == 0].sum() / counts[factor == 0].sum()
        balance = np.array([np.where(factor == f, counts, 0) for f in range(len(factors))])
        effects = np.linalg.lstsq(np.concatenate([together, balance]), np.concatenate(
            [totals - mean * counts, np.zeros(len(factors))]), rcond=1e-12)[0]
        rows = [(factors[row.level.f], row.level.v, row.n, row.total / row.n, float(effect))
                for row, effect in zip(levels, effects)]
    return df.sparkSession.createDataFrame(
        rows, "factor string, level string, n long, mean double, effect double")
