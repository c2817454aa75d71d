"""Sampling and random splits.

Spark's samplers draw per partition from a seeded generator, so a result is repeatable for the
same input and layout.  :func:`exact_stratified_sample` instead ranks rows by a seeded hash of
their content, so it is repeatable for the same rows in any layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.columns import col
from tessera.operators.windows import positions


def sample_rows(df: DataFrame, fraction: float, seed: int, *,
                with_replacement: bool = False) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli), or draw Poisson
    copies with replacement.  One pass, no shuffle."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint weighted parts as separate DataFrames (each part rescans the input)."""
    return df.randomSplit(list(weights), seed)


def label_random_split(df: DataFrame, weights: Sequence[float], seed: int, *,
                       name: str = "split") -> DataFrame:
    """Tag every row with the index of its random part, drawn with ``weights``.

    Equivalent to :func:`random_split` but a single pass: one uniform draw per row compared
    with the cumulative weights.
    """
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    # One draw per row, kept in a column: every comparison below reads the same value.
    drawn = df.withColumn("__u", F.rand(seed))
    u = F.col("__u")
    label = F.lit(len(weights) - 1)
    bound = 0.0
    cumulative = []
    for w in weights[:-1]:
        bound += w / total
        cumulative.append(bound)
    for i in reversed(range(len(cumulative))):
        label = F.when(u < cumulative[i], F.lit(i)).otherwise(label)
    return drawn.withColumn(name, label.cast("int")).drop("__u")


def stratified_sample(df: DataFrame, key: str, fractions: dict, seed: int) -> DataFrame:
    """Approximate per-key rates (Bernoulli per row, ``sampleBy``)."""
    return df.sampleBy(col(key), fractions, seed)


def exact_stratified_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * m) rows of every key value with m rows, without replacement.

    Rows are ordered inside each key by a seeded 64-bit hash of their content and the first
    ceil(fraction * m) are kept.  Positions come from :func:`positions`, which splits a hot key
    over many tasks instead of windowing all of its rows in one.
    """
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *[col(c) for c in df.columns]))
    ranked = positions(hashed, [F.col("__h").asc()], [key], name="__pos", group_size="__m")
    # Exact decimal arithmetic: in doubles ceil(0.1 * 30) would be 4.
    share = F.lit(Decimal(repr(float(fraction))))
    keep = F.col("__pos") <= F.ceil(share * F.col("__m").cast("decimal(20,0)"))
    return ranked.where(keep).select(*[col(c) for c in df.columns])


def key_hash_fraction(seed: int, keys: Sequence[str]):
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key text>'); the key
    text joins the key columns with '|' (NULL as empty text)."""
    text = F.concat_ws("|", *[F.coalesce(col(k).cast("string"), F.lit("")) for k in keys])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def sample_by_key_hash(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose seeded key hash falls below ``fraction``: the same rows for the same keys in
    any layout, in any engine that has MD5, and every row of a key kept or dropped together."""
    return df.where(key_hash_fraction(seed, keys) < F.lit(float(fraction)))
