"""Exact medians of continuous measures against sorted values."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.factors import cell_stats
from tessera.operators.medians import lower_medians


def test_median_of_a_million_different_values(spark):
    values = spark.range(1_000_001).select(F.lit("a").alias("f"), F.exp(F.col("id") / 5000).alias("x"))
    few = spark.createDataFrame([(None, 3.5), (None, None), (None, 1.25)], "f string, x double")
    found = {row.f: row.median for row in lower_medians(values.union(few), ["f"], "x", bins=64).collect()}
    exact = values.where("id = 500000").first().x
    assert found == {"a": exact, None: 1.25}


def test_medians_of_odd_values(spark):
    inf, nan = math.inf, math.nan
    cells = {"ends": [-inf, -inf, -1e308, 1e308, inf], "large": [-1.7e308, 1.7e308, 1.7e308], "same": [2.0] * 9,
             "nan": [nan, nan, 1.0], "low": [-inf] * 3 + [0.0], "tiny": [0.0, 5e-324, 1e-300, 1.0],
             "skewed": (10.0 ** np.arange(-150, 151)).tolist()}
    rows = [(name, float(x)) for name, values in cells.items() for x in values] + [("none", None)]
    found = {row.f: row for row in cell_stats(
        spark.createDataFrame(rows, "f string, x double"), ["f"], "x").collect()}
    for name, values in cells.items():
        np.testing.assert_equal(found[name].median, np.sort(values)[(len(values) - 1) // 2], name)
    assert found["none"].median is None and found["none"].n == 0
