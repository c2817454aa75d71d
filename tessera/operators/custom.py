"""Operators for work usually written with RDDs, accumulators or custom partitioners,
expressed with DataFrames so the optimizer still sees the plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.columns import col
from tessera.functions.stats import exact_moments, finish_moments, is_integral, merge_moments


def two_level_moments(df: DataFrame, measures: Sequence[str], *, name: str = "score") -> DataFrame:
    """Count, mean and variances of numeric columns from per-shard partial results.

    Stage one aggregates inside each input partition (the shard); stage two merges the
    partials.  Integral columns use exact ``(n, sum, sum of squares)``, so the result does not
    depend on how rows are split; floating columns merge ``(n, mean, M2)`` with the parallel
    variance formula.  One row per measure.
    """
    if all(is_integral(df, m) for m in measures):
        shard = F.spark_partition_id().alias("__shard")
        partials = df.groupBy(shard).agg(
            *[c for i, m in enumerate(measures) for c in exact_moments(col(m), f"m{i}")])
        merged = partials.agg(*[c for i, _ in enumerate(measures) for c in merge_moments(f"m{i}")])
        rows = []
        for i, m in enumerate(measures):
            fin = finish_moments(f"m{i}")
            rows.append(F.struct(F.lit(m).alias(name), fin["n"].cast("long").alias("n"),
                                 fin["mean"].alias("mean"), fin["var_pop"].alias("var_pop"),
                                 fin["var_samp"].alias("var_samp")))
        return merged.select(F.inline(F.array(*rows)))
    return _merged_float_moments(df, measures, name)


def _merged_float_moments(df: DataFrame, measures: Sequence[str], name: str) -> DataFrame:
    long = df.select(F.spark_partition_id().alias("__shard"), F.inline(F.array(*[
        F.struct(F.lit(m).alias(name), col(m).cast("double").alias("__x")) for m in measures])))
    partials = long.groupBy(name, "__shard").agg(
        F.count("__x").alias("__n"), F.avg("__x").alias("__mean"),
        (F.var_pop("__x") * F.count("__x")).alias("__m2"))
    per_measure = Window.partitionBy(name)
    n = F.sum("__n").over(per_measure)
    mean = F.sum(F.col("__n") * F.col("__mean")).over(per_measure) / n
    spread = F.col("__m2") + F.col("__n") * (F.col("__mean") - mean) * (F.col("__mean") - mean)
    terms = partials.where(F.col("__n") > 0).withColumns({"__total": n, "__gmean": mean,
                                                         "__spread": spread})
    merged = terms.groupBy(name).agg(
        F.first("__total").alias("n"), F.first("__gmean").alias("mean"),
        F.sum("__spread").alias("__m2"))
    out = merged.select(name, F.col("n").cast("long").alias("n"), "mean",
                        (F.col("__m2") / F.col("n")).alias("var_pop"),
                        F.when(F.col("n") > 1, F.col("__m2") / (F.col("n") - 1)).alias("var_samp"))
    names = df.sparkSession.createDataFrame([(m,) for m in measures], f"{name} string")
    return names.join(out, name, "left").select(
        name, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "var_pop",
        "var_samp")


def salted_aggregate(df: DataFrame, key: str, aggs: dict, *, salts: int = 32,
                     salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Aggregate by ``key`` in two steps so that no task sees all rows of a hot key.

    Step one groups by ``(key, salt)``; the salt is a hash of the row content (deterministic,
    so a recomputed task sends every row to the same place).  Step two merges the at most
    ``salts`` partials of each key.  ``aggs`` maps an output name to ``(partial, merge)``
    where ``partial`` is an aggregate Column and ``merge`` a function of the partial column's
    name returning the merging aggregate.
    """
    salt_cols = [col(c) for c in (salt_columns or df.columns)]
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).alias("__salt")
    partial = df.groupBy(col(key), salt).agg(*[p.alias(n) for n, (p, _) in aggs.items()])
    return partial.groupBy(col(key)).agg(*[m(n).alias(n) for n, (_, m) in aggs.items()])


def observed_write(df: DataFrame, path: str, metrics: dict, *, name: str = "quality",
                   fmt: str = "parquet", mode: str = "errorifexists") -> dict:
    """Write ``df`` and gather ``metrics`` (name -> aggregate Column) during the same job.

    The counters are evaluated as the rows stream into the writer, once per row, and are
    returned after the write commits.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[c.alias(n) for n, c in metrics.items()])
    observed.write.mode(mode).format(fmt).save(path)
    return observation.get


def lookup_array(df: DataFrame, array_col: str, dictionary: DataFrame, key: str, value: str, *,
                 name: str) -> DataFrame:
    """Replace every element of an array by its dictionary value, order and repeats kept.

    The dictionary becomes a one-row table holding a map, which each task gets whole, so the main
    table is never shuffled: meant for reference tables; join larger ones.  NULL keys are left
    out, repeated keys are an error when the query runs.  Missing codes and NULL elements give
    NULL; an empty list stays empty and a NULL list stays NULL.
    """
    entries = dictionary.where(col(key).isNotNull()).agg(F.map_from_entries(
        F.collect_list(F.struct(col(key), col(value)))).alias("__entries"))
    names = F.transform(col(array_col), lambda x: F.try_element_at(F.col("__entries"), x))
    return df.crossJoin(entries).withColumn(name, names).drop("__entries")
