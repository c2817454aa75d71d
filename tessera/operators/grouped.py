"""Per-customer user functions fed with pre-aggregated rows.

Lines are first reduced with built-in aggregates to one row per (customer, calendar day); a
customer handed to Python is one list of at most one entry per day of its history, however
many lines it has, and a vectorized UDF processes whole Arrow batches of customers.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.columns import col

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RHYTHM_TYPE = T.StructType([T.StructField("n_days", T.LongType()),
                            T.StructField("mean_gap_days", T.DoubleType())])


@pandas_udf(RHYTHM_TYPE)
def purchase_rhythm(days: pd.Series) -> pd.DataFrame:
    """Per customer, from the list of its purchase days: the number of distinct days and the
    mean gap between them in days (NULL for a single day).  One call per Arrow batch."""
    n_days, gaps = [], []
    for values in days:
        distinct = np.unique(np.asarray(values, dtype="datetime64[D]"))
        n = len(distinct)
        n_days.append(n)
        gaps.append((distinct[-1] - distinct[0]).astype("int64") / (n - 1) if n > 1 else None)
    return pd.DataFrame({"n_days": pd.array(n_days, dtype="Int64"),
                         "mean_gap_days": pd.array(gaps, dtype="Float64")})


def customer_activity(lines: DataFrame, *, customer: str = "CustomerId",
                      invoice: str = "InvoiceNo", ts: str = "InvoiceDate") -> DataFrame:
    """Per customer: distinct invoices, distinct days, first and last invoice time and mean
    gap between purchase days.  Lines without a customer are left out; repeats change nothing.

    Lines are reduced to one row per (customer, day) and per (customer, invoice) with
    map-side aggregates; each customer's days then reach :func:`purchase_rhythm` together as
    one list, whose length is bounded by the calendar span, not by the customer's lines.
    """
    known = lines.where(col(customer).isNotNull()).select(
        col(customer).alias("CustomerId"), col(invoice).alias("__inv"), col(ts).alias("__ts"))
    invoices = (known.select("CustomerId", "__inv").distinct()
                .groupBy("CustomerId").agg(F.count("*").alias("n_invoices")))
    days = known.groupBy("CustomerId", F.to_date("__ts").alias("day")).agg(
        F.min("__ts").alias("first_ts"), F.max("__ts").alias("last_ts"))
    per_customer = days.groupBy("CustomerId").agg(
        F.collect_list("day").alias("days"), F.min("first_ts").alias("first_invoice"),
        F.max("last_ts").alias("last_invoice"))
    rhythm = per_customer.withColumn("__r", purchase_rhythm("days"))
    return rhythm.join(invoices, "CustomerId").select(
        "CustomerId", "n_invoices", F.col("__r.n_days").alias("n_days"), "first_invoice",
        "last_invoice", F.col("__r.mean_gap_days").alias("mean_gap_days"))
