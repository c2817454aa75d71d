"""Data profiling: summary statistics and missing values of every column, in one scan each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row per column.

    A single aggregate computes every statistic of every column; the one-row result is then
    turned into one row per column.  Numeric min and max are written as plain decimal digits,
    text min and max compare by code point; mean and stddev are NULL for text.
    """
    return describe_from(df, df.agg(*_describe_aggs(df)))


def profile_row(df: DataFrame) -> DataFrame:
    """One aggregate row holding every statistic of :func:`describe` and
    :func:`missing_counts`, so both reports come from a single scan."""
    return df.agg(*_describe_aggs(df), *_missing_aggs(df, prefix="m"))


def describe_from(df: DataFrame, row: DataFrame) -> DataFrame:
    """:func:`describe` of ``df`` from its :func:`profile_row`."""
    rows = F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col(f"c{i}").alias("count"),
                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, field in enumerate(df.schema.fields)
    ])
    return row.select(F.inline(rows))


def missing_from(df: DataFrame, row: DataFrame) -> DataFrame:
    """:func:`missing_counts` of ``df`` from its :func:`profile_row`."""
    return row.select(*[F.col(f"m{i}").alias(f.name) for i, f in enumerate(df.schema.fields)])


def _describe_aggs(df: DataFrame) -> list:
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        numeric = isinstance(field.dataType, NUMERIC)
        aggs += [
            F.count(c).alias(f"c{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"a{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            _plain(F.min(c), field.dataType).alias(f"lo{i}"),
            _plain(F.max(c), field.dataType).alias(f"hi{i}"),
        ]
    return aggs


def _plain(c, data_type):
    """Extreme value as text; floats with all their digits, without exponent notation."""
    if not isinstance(data_type, FLOATING):
        return c.cast("string")
    text = (c + F.lit(0).cast(data_type)).cast("string")  # -0.0 becomes 0.0
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.regexp_replace(F.regexp_extract(text, r"([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    return (F.when(power < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
            .when(power >= 0, F.concat(sign, whole, F.when(rest != "", F.concat(F.lit("."), rest))
                                       .otherwise("")))
            .otherwise(F.regexp_replace(text, r"\.0$", "")))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: per column the number of NULLs (or NaNs, for floating columns only)."""
    return df.agg(*[e.alias(f.name) for e, f in zip(_missing_aggs(df), df.schema.fields)])


def _missing_aggs(df: DataFrame, prefix: str | None = None) -> list:
    exprs = []
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, FLOATING):
            missing = missing | F.isnan(c)
        count = F.count_if(missing).cast("long")
        exprs.append(count.alias(f"{prefix}{i}") if prefix else count)
    return exprs
