"""Statistics of a measure by categorical factors: cells, cubes and marginals.

Shared rules: NULL measures are ignored and ``n`` counts the non-NULL ones; a NULL factor value
is a level of its own; levels are compared exactly as stored; factor levels come out as
strings.  Subtotal rows of a cube are told apart by ``grouping_id`` bits, never by a label, so
a real NULL (or a real ``ALL``) level is never mistaken for a subtotal.

Every operator is one aggregation plan: map-side partial aggregates are shuffled, never rows,
so a hot cell costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col, cols, quote
from tessera.functions.stats import finish_any, is_integral, merge_moments, moment_columns
from tessera.operators.medians import lower_medians

TARGET = "__target"


def _bit(i: int, k: int) -> int:
    """grouping_id bit of the i-th of k grouping columns (the first is the most significant)."""
    return 1 << (k - 1 - i)


def _variance(fin: dict[str, Column], ddof: int, singleton_variance: float | None) -> Column:
    if ddof == 0:
        return fin["var_pop"]
    if ddof != 1:
        raise ValueError("ddof must be 0 or 1")
    if singleton_variance is None:
        return fin["var_samp"]
    return F.when(fin["n"] == 1, F.lit(float(singleton_variance))).otherwise(fin["var_samp"])


def cell_stats(df: DataFrame, factors: Sequence[str], target: str, *, median: str = "lower",
               ddof: int = 0, singleton_variance: float | None = None) -> DataFrame:
    """Count, mean, median and variance of ``target`` per observed combination of ``factors``.

    ``median="lower"`` is the value at position floor((n+1)/2) in ascending order.  Whole numbers
    take ``percentile_disc(0.5)``, an exact, mergeable aggregate holding one counter per distinct
    value; floating measures take :func:`lower_medians`, which runs at once.  ``"interpolated"`` is
    the midpoint median.  ``ddof`` 0 gives population variance.
    """
    continuous = median == "lower" and isinstance(df.schema[target].dataType, (T.FloatType, T.DoubleType))
    if continuous:
        med = F.lit(None).cast(df.schema[target].dataType)
    elif median == "lower":
        med = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {quote(target)})")
        med = med.cast(df.schema[target].dataType)
    elif median == "interpolated":
        med = F.median(col(target))
    else:
        raise ValueError("median must be 'lower' or 'interpolated'")
    grouped = df.groupBy(*cols(factors)).agg(*moment_columns(df, target), med.alias("median"))
    if continuous:
        found = lower_medians(df, factors, target).select(
            F.struct(*cols(factors)).alias("__cell"), F.col("median").cast(df.schema[target].dataType))
        grouped = (grouped.drop("median").withColumn("__cell", F.struct(*cols(factors)))
                   .join(found, "__cell", "left"))
    fin = finish_any(df, target)
    return grouped.select(
        *cols(factors),
        fin["n"].cast("long").alias("n"),
        fin["mean"].alias("mean"),
        F.col("median"),
        _variance(fin, ddof, singleton_variance).alias("variance"),
    )


def cell_median_approx(df: DataFrame, factors: Sequence[str], target: str,
                       accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median per cell (rank error at most n / accuracy)."""
    med = F.percentile_approx(col(target), 0.5, accuracy).cast(df.schema[target].dataType)
    return df.groupBy(*cols(factors)).agg(
        F.count(col(target)).alias("n"), med.alias("median_approx"))


def _grouped_moments(df: DataFrame, factors: Sequence[str], target: str,
                     group: Callable[[DataFrame], GroupedData]) -> DataFrame:
    """Moments of ``target`` at each level that ``group`` (a cube or grouping sets) makes.

    Integral measures are summed up by cell first, so only cells are copied once per level, not
    rows.  Floating measures are grouped as they are: their variance can't be merged from sums
    without losing digits.
    """
    gid = F.grouping_id().cast("long").alias("grouping_id")
    if is_integral(df, target):
        cells = df.groupBy(*cols(factors)).agg(*moment_columns(df, target))
        return group(cells).agg(gid, *merge_moments("m"))
    return group(df).agg(gid, *moment_columns(df, target))


def explained_by_sets(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """``factors, n_cells, explained, by_chance`` for each non-empty set of factors: how much of the
    variance of an integral ``target`` lies between the combinations of the set's levels.

    ``factors`` joins the set's names with commas, ``n_cells`` counts the combinations, and ``by_chance``
    is the share that as many random groups would explain on average.  Both shares are rounded to nine
    decimal places, and NULL if the measure doesn't vary.
    """
    if not is_integral(df, target):
        raise ValueError(f"{target} must hold whole numbers")
    k = len(factors)
    scored = df.where(col(target).isNotNull())
    cube = _grouped_moments(scored, factors, target, lambda rows: rows.cube(*cols(factors)))
    total = F.col("m_s").cast("double")
    by_set = cube.groupBy("grouping_id").agg(
        F.count("*").alias("n_cells"), F.sum(total * total / F.col("m_n")).alias("between"),
        F.sum("m_n").alias("n"), F.sum("m_ss").cast("double").alias("squares"))
    whole = by_set.where(F.col("grouping_id") == (1 << k) - 1).select(
        F.col("n").alias("rows"), F.col("between").alias("level"),
        F.nullif(F.col("squares") - F.col("between"), F.lit(0.0)).alias("spread"))
    names = [(sum(_bit(i, k) for i in range(k) if not chosen & _bit(i, k)),
              ",".join(f for i, f in enumerate(factors) if chosen & _bit(i, k)))
             for chosen in range(1, 1 << k)]
    sets = df.sparkSession.createDataFrame(names, "grouping_id long, factors string")
    share = (F.col("between") - F.col("level")) / F.col("spread")
    chance = (F.col("n_cells") - 1) / F.when(F.col("spread").isNotNull(), F.col("rows") - 1)
    return sets.join(by_set.join(whole), "grouping_id", "left").select(
        "factors", F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        F.round(F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0) * share), 9).alias("explained"),
        F.round(chance, 9).alias("by_chance"))


def _labelled(grouped: DataFrame, df: DataFrame, factors: Sequence[str], target: str, ddof: int,
              singleton_variance: float | None, label: str) -> DataFrame:
    k = len(factors)
    fin = finish_any(df, target)
    gid = F.col("grouping_id")
    labelled = [
        F.when(gid.bitwiseAND(_bit(i, k)) != 0, F.lit(label))
        .otherwise(col(f).cast("string")).alias(f)
        for i, f in enumerate(factors)
    ]
    return grouped.select(
        *labelled, gid,
        fin["n"].cast("long").alias("n"),
        fin["mean"].alias("mean"),
        _variance(fin, ddof, singleton_variance).alias("variance"),
    )


def cube_stats(df: DataFrame, factors: Sequence[str], target: str, *, ddof: int = 1,
               singleton_variance: float | None = 0.0, label: str = "ALL") -> DataFrame:
    """Count, mean and variance at every level of the cube over ``factors``.

    A factor rolled up at a row shows ``label``; ``grouping_id`` has one bit per rolled-up
    factor, the first factor being the most significant.  A cube has 2^k levels; use
    :func:`grouping_sets_stats` when only some are needed.
    """
    grouped = _grouped_moments(df, factors, target, lambda rows: rows.cube(*cols(factors)))
    return _labelled(grouped, df, factors, target, ddof, singleton_variance, label)


def grouping_sets_stats(df: DataFrame, factors: Sequence[str], sets: Sequence[Sequence[str]],
                        target: str, *, ddof: int = 1, singleton_variance: float | None = 0.0,
                        label: str = "ALL") -> DataFrame:
    """The rows of :func:`cube_stats` for the given grouping sets only (each a subset of
    ``factors``), with the same labels and ``grouping_id`` bits."""
    unknown = {f for s in sets for f in s} - set(factors)
    if unknown:
        raise ValueError(f"not grouping factors: {sorted(unknown)}")
    grouped = _grouped_moments(df, factors, target, lambda rows: rows.groupingSets(
        [[col(f) for f in s] for s in sets], *cols(factors)))
    return _labelled(grouped, df, factors, target, ddof, singleton_variance, label)


def _single_factor_sets(cube: DataFrame, factors: Sequence[str], names: Sequence[str],
                        grouping_col: str) -> DataFrame:
    """Rows of a cube where exactly one factor is set, with ``factor`` and ``level`` columns."""
    k = len(factors)
    full = (1 << k) - 1
    gid = col(grouping_col)
    wanted = [full ^ _bit(i, k) for i in range(k)]
    factor = F.lit(None).cast("string")
    level = F.lit(None).cast("string")
    for i, f in enumerate(factors):
        factor = F.when(gid == wanted[i], F.lit(names[i])).otherwise(factor)
        level = F.when(gid == wanted[i], col(f).cast("string")).otherwise(level)
    return cube.where(gid.isin(wanted)).withColumns({"__factor": factor, "__level": level})


def cube_marginals(cube: DataFrame, factors: Sequence[str], *, names: Sequence[str] | None = None,
                   grouping_col: str = "grouping_id",
                   keep: Sequence[str] = ("n", "mean")) -> DataFrame:
    """Single-factor marginals read out of an existing cube (one filter, no regrouping).

    ``names`` are the factor names to report (default: the cube's column names).
    """
    names = list(names or factors)
    rows = _single_factor_sets(cube, factors, names, grouping_col)
    return rows.select(F.col("__factor").alias("factor"), F.col("__level").alias("level"),
                       *cols(keep))


def cube_lookup(cube: DataFrame, factors: Sequence[str], levels: Mapping[str, object], *,
                grouping_col: str = "grouping_id") -> DataFrame:
    """The cube row with exactly ``levels`` set and every other factor rolled up.

    A level given as ``None`` matches the real NULL level, never a subtotal.
    """
    unknown = set(levels) - set(factors)
    if unknown:
        raise ValueError(f"not cube factors: {sorted(unknown)}")
    k = len(factors)
    gid = sum(_bit(i, k) for i, f in enumerate(factors) if f not in levels)
    cond = col(grouping_col) == gid
    for f, value in levels.items():
        cond = cond & col(f).eqNullSafe(F.lit(value).cast("string"))
    return cube.where(cond)


def _long_form(df: DataFrame, factors: Sequence[str], target: str | None) -> DataFrame:
    """One row per (input row, factor): ``factor`` (the column name), ``level`` and the
    measure, generated inline from each row (no shuffle)."""
    extra = [col(target).alias(TARGET)] if target is not None else []
    entries = [F.struct(F.lit(f).alias("factor"), col(f).cast("string").alias("level"), *extra)
               for f in factors]
    return df.select(F.inline(F.array(*entries)))


def level_stats(df: DataFrame, factors: Sequence[str], target: str, *, ddof: int = 0) -> DataFrame:
    """Count, mean and variance of ``target`` for every level of every factor, keyed by
    ``(factor, level)`` so a value shared by two factors gives two rows.

    Each row is expanded once per factor (k copies, not the 2^k of a cube) before the partial
    aggregate.
    """
    long = _long_form(df, factors, target)
    grouped = long.groupBy("factor", "level").agg(*moment_columns(long, TARGET))
    fin = finish_any(long, TARGET)
    return grouped.select(
        "factor", "level",
        fin["n"].cast("long").alias("n"),
        fin["mean"].alias("mean"),
        _variance(fin, ddof, None).alias("variance"),
    )


def level_summary(df: DataFrame, factors: Sequence[str], target: str, *,
                  ddof: int = 0) -> DataFrame:
    """One pass for both :func:`levels` and :func:`level_stats`: per (factor, level) the row
    count ``n_rows`` and ``n``, ``mean``, ``variance`` of ``target``."""
    long = _long_form(df, factors, target)
    grouped = long.groupBy("factor", "level").agg(
        F.count("*").alias("n_rows"), *moment_columns(long, TARGET))
    fin = finish_any(long, TARGET)
    return grouped.select(
        "factor", "level", F.col("n_rows"),
        fin["n"].cast("long").alias("n"),
        fin["mean"].alias("mean"),
        _variance(fin, ddof, None).alias("variance"),
    )


def marginal_means(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """Row-weighted mean of ``target`` per factor level, all factors in one pass."""
    return level_stats(df, factors, target).select("factor", "level", "n", "mean")


def mean_of_cell_means(cells: DataFrame, factors: Sequence[str],
                       mean_col: str = "mean") -> DataFrame:
    """Unweighted mean of leaf-cell means per factor level.

    ``cells`` holds one row per leaf cell (all factors set).  ``n_cells`` counts cells whose
    mean is not NULL.
    """
    long = _long_form(cells, factors, mean_col)
    return long.groupBy("factor", "level").agg(
        F.count(TARGET).alias("n_cells"), F.avg(TARGET).alias("mean_of_means"))


def levels(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Distinct levels of each factor with their row counts, NULL included."""
    return _long_form(df, factors, None).groupBy("factor", "level").agg(
        F.count("*").alias("n_rows"))


def filter_by_levels(levels_map: Mapping[str, object]) -> Column:
    """Conjunction ``factor <=> level`` over a mapping, for selecting one cell of raw rows."""
    cond = F.lit(True)
    for f, value in levels_map.items():
        cond = cond & col(f).eqNullSafe(F.lit(value))
    return cond


def reconcile(left: DataFrame, right: DataFrame, *, round_cols: Sequence[str] = (),
              digits: int = 6) -> DataFrame:
    """Compare two results: ``n_left``, ``n_right`` (row counts) and ``n_common`` (distinct rows
    present in both, NULLs equal), after rounding ``round_cols``.

    One tagged union and one aggregation (no joins), so it scales like a ``distinct``.
    """
    names = left.columns

    def prep(df: DataFrame, side: int) -> DataFrame:
        exprs = [F.round(col(c), digits).alias(c) if c in round_cols else col(c) for c in names]
        return df.select(*exprs, F.lit(side).alias("__side"))

    tagged = prep(left, 1).unionByName(prep(right.select(*cols(names)), 2))
    per_row = tagged.groupBy(*cols(names)).agg(
        F.count_if(F.col("__side") == 1).alias("__nl"),
        F.count_if(F.col("__side") == 2).alias("__nr"))
    return per_row.agg(
        F.coalesce(F.sum("__nl"), F.lit(0)).cast("long").alias("n_left"),
        F.coalesce(F.sum("__nr"), F.lit(0)).cast("long").alias("n_right"),
        F.count_if((F.col("__nl") > 0) & (F.col("__nr") > 0)).cast("long").alias("n_common"))
