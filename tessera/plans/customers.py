"""How customers behave: returns, products bought together, loyalty and segments.

A purchase line has an invoice number that starts with neither ``C`` (cancellation) nor ``A``
(adjustment).  Repeated and late lines are part of the table and change only what counts lines.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import to_money, total_cost
from tessera.llm.stored import stored
from tessera.operators.asof import latest_before
from tessera.operators.baskets import best_pairs, companions, numbered_items
from tessera.operators.forecasts import smoothed
from tessera.operators.repeat_buyers import repeat_buyers
from tessera.operators.segments import segment, share_worse
from tessera.operators.windows import top_per_group
from tessera.plans.invoice import first_deliveries, lines
from tessera.session import unique_name
from tessera.sources.tables import create_table_as

PURCHASE = "NOT (startswith(InvoiceNo, 'C') OR startswith(InvoiceNo, 'A'))"
PURCHASE_SQL = "NOT (starts_with(InvoiceNo, 'C') OR starts_with(InvoiceNo, 'A'))"


def match_returns(sales: DataFrame) -> DataFrame:
    """Each cancellation line with the invoice and time of the customer's latest earlier purchase of the
    same product."""
    columns = ["InvoiceNo", "StockCode", "CustomerId", "InvoiceDate", "Quantity"]
    return latest_before(sales.where("startswith(InvoiceNo, 'C')").select(columns), sales.where(PURCHASE),
                         ["CustomerId", "StockCode"], "InvoiceDate", "InvoiceNo",
                         value_name="purchase_invoice", time_name="purchase_date")


def return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """``StockCode, n_purchases, n_returns, return_rate`` for each product with purchase lines: its
    matched cancellation lines by its purchase lines."""
    bought = sales.where(PURCHASE).groupBy("StockCode").agg(F.count("*").alias("n_purchases"))
    back = (returns.where("purchase_invoice IS NOT NULL").groupBy("StockCode")
            .agg(F.count("*").alias("n_returns")))
    return (bought.join(back, "StockCode", "left").na.fill(0, ["n_returns"])
            .withColumn("return_rate", F.col("n_returns") / F.col("n_purchases")))


def invoice_returns_matched(spark: SparkSession, tables_dir: str,
                            rates_table: str | None = None) -> DataFrame:
    """Cancellations matched to purchases; the return rate of each product goes to the new table
    ``rates_table``, by default one with a unique name that begins with ``return_rates``."""
    sales = lines(spark, tables_dir)
    returns = match_returns(sales)
    create_table_as(spark, rates_table or unique_name("return_rates"), return_rates(sales, returns),
                    if_not_exists=False)
    return returns


INVOICE_RETURNS_MATCHED_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS line, * FROM invoice_lines WHERE starts_with(InvoiceNo, 'C')),
m AS (SELECT c.line, max(row(p.InvoiceDate, p.InvoiceNo)) AS found
      FROM c JOIN (SELECT * FROM invoice_lines WHERE {PURCHASE_SQL}) p
        ON p.CustomerId = c.CustomerId AND p.StockCode = c.StockCode AND p.InvoiceDate < c.InvoiceDate
      GROUP BY c.line)
SELECT c.InvoiceNo, c.StockCode, c.CustomerId, c.InvoiceDate, c.Quantity,
       found[2] AS purchase_invoice, found[1] AS purchase_date
FROM c LEFT JOIN m USING (line)
"""

RETURN_RATES_SQL = f"""
SELECT p.StockCode, p.n_purchases, COALESCE(r.n, 0) AS n_returns,
       COALESCE(r.n, 0) / p.n_purchases AS return_rate
FROM (SELECT StockCode, COUNT(*) AS n_purchases FROM invoice_lines WHERE {PURCHASE_SQL} GROUP BY 1) p
LEFT JOIN (SELECT StockCode, COUNT(*) AS n FROM ({INVOICE_RETURNS_MATCHED_SQL})
           WHERE purchase_invoice IS NOT NULL GROUP BY 1) r USING (StockCode)
"""


def retail_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five products that are most clearly bought with it."""
    return companions(lines(spark, tables_dir).where(PURCHASE), "InvoiceNo", "StockCode")


RETAIL_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE {PURCHASE_SQL}),
t AS (SELECT CAST(COUNT(DISTINCT InvoiceNo) AS DOUBLE) AS t FROM b),
n AS (SELECT StockCode, CAST(COUNT(*) AS DOUBLE) AS n FROM b GROUP BY 1),
p AS (SELECT x.StockCode, y.StockCode AS companion_code, COUNT(*) AS n_together
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY 1, 2),
o AS (SELECT p.*, a.n AS na, c.n AS nb, t, [n_together, a.n - n_together, c.n - n_together,
             t - a.n - c.n + n_together] AS seen,
             [a.n * c.n / t, a.n * (t - c.n) / t, (t - a.n) * c.n / t, (t - a.n) * (t - c.n) / t] AS e
      FROM p JOIN n a USING (StockCode) JOIN n c ON c.StockCode = companion_code, t),
s AS (SELECT StockCode, companion_code, n_together, n_together * t / (na * nb) AS lift,
             round(2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / e[i]) ELSE 0 END
                                 for i in range(1, 5)]), 6) AS score
      FROM o WHERE n_together * t > na * nb)
SELECT StockCode, CAST(rank AS INTEGER) AS rank, companion_code, n_together, lift, score
FROM (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY score DESC, companion_code) AS rank FROM s)
WHERE rank <= 5
"""


def recommend(sales: DataFrame, k: int = 10) -> DataFrame:
    """``CustomerId, rank, StockCode, score``: up to ``k`` products that each customer never bought and
    that go best with those they did buy.

    A product adds its score as a companion (:func:`companions`) of each product that the customer
    bought.  Only a customer's distinct products are joined, not lines, and a product has at most five
    companions.  A product also names itself, without a score: so what a customer has is told from what
    they lack where the scores are added up, and a customer's products are passed on only once.
    """
    bought = sales.where(PURCHASE).select("InvoiceNo", "CustomerId", "StockCode")
    names = numbered_items(bought, "StockCode").withColumnRenamed("item", "StockCode")
    coded = bought.join(names, "StockCode", "left")
    # Whole millionths add up exactly, and faster than decimals.
    pairs = best_pairs(coded, "InvoiceNo", "code").groupBy("a").agg(F.collect_list(F.struct(
        "b", F.round(F.col("score") * 1e6).cast("long").alias("score"))).alias("near"))
    # A product without companions is nobody's companion either, and needs no row.
    near = stored(pairs.select(F.col("a").alias("code"), F.concat("near", F.array(F.struct(
        F.col("a").alias("b"), F.lit(None).cast("long").alias("score")))).alias("near")), "companions")
    owned = coded.where("CustomerId IS NOT NULL").select("CustomerId", "code").distinct().repartition("CustomerId")
    scored = (owned.join(near, "code").select("CustomerId", F.inline("near")).groupBy("CustomerId", "b")
              .agg(F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("owned"))
              .where("owned = 0"))
    best = top_per_group(scored, ["CustomerId"], [F.desc("score"), F.asc("b")], k)
    return best.join(names.withColumnRenamed("code", "b"), "b").select(
        "CustomerId", "rank", "StockCode", (F.col("score") / 1e6).alias("score"))


def retail_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Products that go best with everything a customer bought, of those they never bought."""
    return recommend(lines(spark, tables_dir), k)


RETAIL_RECOMMENDATIONS_SQL = f"""
WITH near AS MATERIALIZED ({RETAIL_BOUGHT_TOGETHER_SQL}),
owned AS (SELECT DISTINCT CustomerId, StockCode FROM invoice_lines
          WHERE CustomerId IS NOT NULL AND {PURCHASE_SQL}),
scored AS (SELECT CustomerId, companion_code AS StockCode, SUM(CAST(score AS DECIMAL(28,6))) AS score
           FROM owned JOIN near USING (StockCode) GROUP BY 1, 2)
SELECT CustomerId, CAST(rank AS INTEGER) AS rank, StockCode, CAST(score AS DOUBLE) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY score DESC, StockCode) AS rank
      FROM scored ANTI JOIN owned USING (CustomerId, StockCode))
WHERE rank <= 10
"""


def retail_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month, months
    without buyers included."""
    months = (lines(spark, tables_dir).where(PURCHASE).where("CustomerId IS NOT NULL")
              .groupBy("CustomerId").agg(F.collect_set(F.trunc("InvoiceDate", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("n_active")))
    cohorts = months.where("month = cohort_month").select("cohort_month", F.col("n_active").alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    grid = cohorts.join(last).select("cohort_month", "cohort_size", F.explode(F.expr(
        "sequence(cohort_month, last, interval 1 month)")).alias("month"))
    active = F.coalesce("n_active", F.lit(0))
    return grid.join(months, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", active.alias("n_active"), (active / F.col("cohort_size")).alias("retention"))


RETAIL_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT CustomerId, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
           FROM invoice_lines WHERE CustomerId IS NOT NULL AND {PURCHASE_SQL}),
f AS (SELECT CustomerId, min(month) AS cohort_month FROM p GROUP BY 1),
c AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
        CAST(cohort_month AS TIMESTAMP), CAST((SELECT max(month) FROM p) AS TIMESTAMP), INTERVAL 1 MONTH))
        AS DATE) AS month FROM c)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       COUNT(p.CustomerId) AS n_active, COUNT(p.CustomerId) / cohort_size AS retention
FROM g LEFT JOIN (f JOIN p USING (CustomerId)) USING (cohort_month, month)
GROUP BY cohort_month, month, cohort_size
"""


def retail_customer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Recency, frequency and spend of each customer with a purchase, the share of customers who are
    worse in each, and segments of similar scores."""
    bought = F.when(F.expr(PURCHASE), F.struct("InvoiceNo", "InvoiceDate"))
    customers = (lines(spark, tables_dir).where("CustomerId IS NOT NULL").groupBy("CustomerId")
                 .agg(F.to_date(F.max(bought["InvoiceDate"])).alias("last_day"),
                      F.count_distinct(bought["InvoiceNo"]).alias("n_invoices"),
                      total_cost().alias("cost")).where("last_day IS NOT NULL"))
    latest = customers.agg(F.max("last_day").alias("latest"))
    measured = customers.join(latest).select(
        "CustomerId", F.date_diff("latest", "last_day").alias("recency_days"), "n_invoices",
        to_money(F.col("cost")).alias("spend"))
    scored = share_worse(measured, "recency_days", "recency_score", more_is_better=False)
    scored = share_worse(scored, "n_invoices", "frequency_score")
    scored = share_worse(scored, "spend", "spend_score")
    return segment(scored, ["recency_score", "frequency_score", "spend_score"], k)


CUSTOMER_SCORES_SQL = f"""
WITH c AS (SELECT CustomerId, max(CAST(InvoiceDate AS DATE)) FILTER ({PURCHASE_SQL}) AS day,
                  COUNT(DISTINCT InvoiceNo) FILTER ({PURCHASE_SQL}) AS n_invoices,
                  SUM(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity) AS spend
           FROM invoice_lines WHERE CustomerId IS NOT NULL GROUP BY 1 HAVING day IS NOT NULL)
SELECT CustomerId, CAST((SELECT max(day) FROM c) - day AS INTEGER) AS recency_days, n_invoices,
       CAST(spend AS DOUBLE) AS spend,
       (rank() OVER (ORDER BY day) - 1) / (SELECT COUNT(*) FROM c) AS recency_score,
       (rank() OVER (ORDER BY n_invoices) - 1) / (SELECT COUNT(*) FROM c) AS frequency_score,
       (rank() OVER (ORDER BY spend) - 1) / (SELECT COUNT(*) FROM c) AS spend_score
FROM c
"""


def weekly_units(sales: DataFrame) -> DataFrame:
    """``StockCode, units``: units sold of each product in every week from its first sale on, oldest first.
    The last week ends on the latest day of all sales, and a line delivered again counts once."""
    once = (first_deliveries(sales.where(PURCHASE))
            .select("StockCode", "Quantity", F.to_date("InvoiceDate").alias("day")))
    latest = sales.where(PURCHASE).agg(F.to_date(F.max("InvoiceDate")).alias("latest"))
    weeks = (once.join(latest).groupBy("StockCode", F.expr("datediff(latest, day) div 7").alias("ago"))
             .agg(F.sum("Quantity").alias("units")))
    by_age = weeks.groupBy("StockCode").agg(
        F.max("ago").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("sold"))
    return by_age.select("StockCode", F.expr(
        "transform(sequence(oldest, 0L, -1L), ago -> coalesce(sold[ago], 0L))").alias("units"))


def retail_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product expected next week, and how far such forecasts were off."""
    return smoothed(weekly_units(lines(spark, tables_dir)), "units").select(
        "StockCode", F.size("units").alias("n_weeks"), "smoothing", "forecast", "mean_error")


RETAIL_DEMAND_FORECAST_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT * EXCLUDE (batch_date) FROM invoice_lines WHERE {PURCHASE_SQL}),
w AS (SELECT StockCode, ((SELECT max(CAST(InvoiceDate AS DATE)) FROM l) - CAST(InvoiceDate AS DATE)) // 7 AS ago,
             SUM(Quantity) AS units FROM l GROUP BY 1, 2),
g AS (SELECT StockCode, unnest(generate_series(0, max(ago))) AS ago FROM w GROUP BY 1),
u AS (SELECT StockCode, ago, CAST(COALESCE(units, 0) AS DOUBLE) AS units FROM g LEFT JOIN w USING (StockCode, ago)),
s AS (SELECT StockCode, a / 10 AS a, ago, units AS level, 0.0::DOUBLE AS squares, 0.0::DOUBLE AS off, 1 AS n
      FROM u JOIN (SELECT StockCode, max(ago) AS ago FROM g GROUP BY 1) USING (StockCode, ago), range(1, 10) t(a)
      UNION ALL
      SELECT StockCode, a, u.ago, a * units + (1 - a) * level, squares + (units - level) ** 2,
             off + abs(units - level), n + 1
      FROM s JOIN u USING (StockCode) WHERE u.ago = s.ago - 1),
f AS (SELECT *, min(squares) OVER (PARTITION BY StockCode) AS best FROM s WHERE ago = 0)
SELECT StockCode, CAST(n AS INTEGER) AS n_weeks, a AS smoothing, level AS forecast,
       round(off / NULLIF(n - 1, 0), 6) AS mean_error
FROM f WHERE squares - best < 0.000001
QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY a) = 1
"""


def retail_repeat_buyers(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2011, 7, 1),
                         horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """How likely each customer was to buy again after ``cutoff``, and whether they did."""
    return repeat_buyers(lines(spark, tables_dir).where(PURCHASE), "CustomerId", "InvoiceNo", "InvoiceDate",
                         cutoff, horizon).withColumnRenamed("again", "bought_again")


BOUGHT_AGAIN_SQL = f"""
SELECT CustomerId, max(InvoiceDate) >= '2011-07-01' AS bought_again
FROM (SELECT * FROM invoice_lines WHERE InvoiceDate < TIMESTAMP '2011-07-01' + INTERVAL 90 DAY)
WHERE CustomerId IS NOT NULL AND {PURCHASE_SQL}
GROUP BY 1 HAVING min(InvoiceDate) < '2011-07-01'
"""
