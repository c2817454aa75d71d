"""Vectorized user functions (Arrow batches, one call per batch, never per row)."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.LongType())
def cubed(values: pd.Series) -> pd.Series:
    """x ** 3 as a 64-bit integer; NULL stays NULL."""
    v = values.astype("Int64")
    return v * v * v
