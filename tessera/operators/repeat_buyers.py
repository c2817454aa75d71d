"""How likely customers are to buy again, learned from what earlier customers did next."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.columns import col
from tessera.session import scratch_path

HABITS = ["visits", "recent_visits", "latest_visits", "silence", "rhythm", "age"]


def _at(time: datetime) -> Column:
    """A wall-clock time, whatever the session's time zone."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def habits(visits: DataFrame, until: datetime, horizon: timedelta) -> DataFrame:
    """``customer`` and its habits before ``until``, from one row per customer and invoice (``customer,
    time``): numbers of invoices, overall and lately, time since the last, and time between them."""
    days = F.timestamp_diff("SECOND", "time", _at(until)) / 86400.0
    span = horizon.total_seconds() / 86400
    seen = (visits.where(F.col("time") < _at(until)).withColumn("days", days).groupBy("customer").agg(
        F.count("*").alias("n"), F.min("days").alias("last"), F.max("days").alias("first"),
        F.count_if(F.col("days") <= span).alias("recent"),
        F.count_if(F.col("days") <= span / 3).alias("latest")))
    return seen.select(
        "customer", F.log1p("n").alias("visits"), F.log1p("recent").alias("recent_visits"),
        F.log1p("latest").alias("latest_visits"), F.log1p("last").alias("silence"),
        F.log1p(F.col("n") * span / (F.col("first") + span / 3)).alias("rhythm"), F.log1p("first").alias("age"))


def buys_between(customers: DataFrame, visits: DataFrame, start: datetime, stop: datetime) -> DataFrame:
    """``customers`` with ``again``: whether they have an invoice from ``start`` up to ``stop``."""
    later = (visits.where((F.col("time") >= _at(start)) & (F.col("time") < _at(stop)))
             .select("customer", F.lit(True).alias("again")).distinct())
    return customers.join(later, "customer", "left").na.fill(False, ["again"])


def repeat_buyers(sales: DataFrame, customer: str, invoice: str, time: str, cutoff: datetime,
                  horizon: timedelta) -> DataFrame:
    """``customer, probability, again`` for each customer with a sale before ``cutoff``: how likely they
    were to buy again within ``horizon``, and whether they did.

    A logistic model learns from the customers of one ``horizon`` earlier and what they did up to the
    cutoff, so no probability depends on later sales.  Where that shows only one outcome or none, it is
    the share of those who came back, with one more customer of each outcome.  NULL customers are left out.
    """
    visits = (sales.where(col(customer).isNotNull())
              .select(col(customer).alias("customer"), col(invoice).alias("invoice"), col(time).alias("time"))
              .distinct())
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits")
    before = cutoff - horizon
    known = vectors.transform(buys_between(habits(visits, before, horizon), visits, before, cutoff)
                              .withColumn("label", F.col("again").cast("double"))).select("habits", "label")
    known = known.persist()
    try:
        total, came_back = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        judged = vectors.transform(buys_between(habits(visits, cutoff, horizon), visits, cutoff, cutoff + horizon))
        if 0 < came_back < total:
            model = LogisticRegression(featuresCol="habits", regParam=1.0 / total).fit(known)
            # A model read again has no training summary, which can't be sent to tasks once a write was observed.
            path = scratch_path(sales.sparkSession, "repeat-buyers")
            model.save(path)
            model = LogisticRegressionModel.load(path)
            judged = model.transform(judged).withColumn("probability", vector_to_array("probability")[1])
        else:
            judged = judged.withColumn("probability", F.lit((came_back + 1) / (total + 2)))
    finally:
        known.unpersist()
    return judged.select(F.col("customer").alias(customer), "probability", "again")
