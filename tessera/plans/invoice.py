"""Queries over raw retail invoice lines (``invoice_lines``).

A line's cost is UnitPrice * Quantity, summed exactly in cents.  Customer 99991-style wholesale
accounts and one dominant home country make the data heavily skewed, so every per-key query
aggregates map-side before shuffling and never gathers one key's lines in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.money import line_cost, to_money
from tessera.operators.custom import observed_write, salted_aggregate
from tessera.operators.grouped import customer_activity
from tessera.operators.sampling import exact_stratified_sample, sample_rows
from tessera.session import scratch_path, unique_name
from tessera.sources import tables
from tessera.sources.files import (cluster_by_key, read_partitioned, read_table, write_parquet,
                                   write_sorted_within_partitions)
from tessera.sources.schemas import INVOICE_LINES

LINE_COLUMNS = ", ".join(f.name for f in INVOICE_LINES.fields)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines under the declared schema."""
    return read_table(spark, tables_dir, "invoice_lines", INVOICE_LINES)


INVOICE_LINES_SQL = f"SELECT {LINE_COLUMNS} FROM invoice_lines"


def invoice_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_activity(lines(spark, tables_dir))


INVOICE_CUSTOMER_ACTIVITY_SQL = """
SELECT CustomerId, COUNT(DISTINCT InvoiceNo) AS n_invoices,
       COUNT(DISTINCT CAST(InvoiceDate AS DATE)) AS n_days,
       MIN(InvoiceDate) AS first_invoice, MAX(InvoiceDate) AS last_invoice,
       CASE WHEN COUNT(DISTINCT CAST(InvoiceDate AS DATE)) = 1 THEN NULL ELSE
         (CAST(MAX(InvoiceDate) AS DATE) - CAST(MIN(InvoiceDate) AS DATE))
         / (COUNT(DISTINCT CAST(InvoiceDate AS DATE)) - 1.0) END AS mean_gap_days
FROM invoice_lines WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def invoice_spend_salted(spark: SparkSession, tables_dir: str, salts: int = 32) -> DataFrame:
    """Lines and exact spend per customer, the hot customers spread over ``salts`` tasks."""
    df = lines(spark, tables_dir)
    out = salted_aggregate(df, "CustomerId", {
        "n_lines": (F.count("*"), lambda n: F.sum(n)),
        "total_cost": (F.sum(line_cost()), lambda n: F.sum(n)),
    }, salts=salts, salt_columns=["InvoiceNo", "StockCode"])
    return out.select("CustomerId", F.col("n_lines").cast("long"),
                      to_money(F.col("total_cost")).alias("total_cost"))


INVOICE_SPEND_SALTED_SQL = """
SELECT CustomerId, COUNT(*) AS n_lines,
       CAST(SUM(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity) AS DOUBLE) AS total_cost
FROM invoice_lines GROUP BY CustomerId
"""

QUALITY_NAMES = ["n_rows", "n_null_customer", "n_cancellation", "n_zero_price",
                 "n_null_description"]
QUALITY_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in QUALITY_NAMES])


def quality_counters() -> dict:
    """Data-quality conditions of invoice lines, as aggregate expressions."""
    return {
        "n_rows": F.count(F.lit(1)),
        "n_null_customer": F.count_if(F.col("CustomerId").isNull()),
        "n_cancellation": F.count_if(F.col("InvoiceNo").startswith("C")),
        "n_zero_price": F.count_if(F.col("UnitPrice") == 0),
        "n_null_description": F.count_if(F.col("Description").isNull()),
    }


def invoice_observed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters gathered while the lines are written (no second scan)."""
    counts = observed_write(lines(spark, tables_dir), scratch_path(spark, "observed"),
                            quality_counters())
    return spark.createDataFrame([tuple(int(counts[n]) for n in QUALITY_NAMES)],
                                 QUALITY_SCHEMA)


INVOICE_OBSERVED_COUNTERS_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE CustomerId IS NULL) AS n_null_customer,
       COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS n_cancellation,
       COUNT(*) FILTER (WHERE UnitPrice = 0) AS n_zero_price,
       COUNT(*) FILTER (WHERE Description IS NULL) AS n_null_description
FROM invoice_lines
"""


def invoice_lines_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines(spark, tables_dir).groupBy("Country").agg(F.count("*").alias("n_lines"))


INVOICE_LINES_PER_COUNTRY_SQL = """
SELECT Country, COUNT(*) AS n_lines FROM invoice_lines GROUP BY Country
"""


def _country_customers(df: DataFrame) -> DataFrame:
    """Lines and exact cost by country and customer: the rows that larger groups are summed from."""
    return df.groupBy("Country", "CustomerId").agg(F.count("*").alias("n_lines"),
                                                   F.sum(line_cost()).alias("cost"))


def invoice_spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotals by (Country, CustomerId), by Country, and the grand total, tagged by
    ``grouping_id`` (0, 1, 3) so a NULL customer is never mistaken for a subtotal."""
    return _country_customers(lines(spark, tables_dir)).rollup("Country", "CustomerId").agg(
        F.grouping_id().cast("long").alias("grouping_id"),
        F.sum("n_lines").alias("n_lines"),
        to_money(F.sum("cost")).alias("total_cost"))


INVOICE_SPEND_ROLLUP_SQL = """
SELECT Country, CustomerId, CAST(GROUPING(Country, CustomerId) AS BIGINT) AS grouping_id,
       COUNT(*) AS n_lines,
       CAST(SUM(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity) AS DOUBLE) AS total_cost
FROM invoice_lines GROUP BY ROLLUP (Country, CustomerId)
"""


def invoice_description_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences over all descriptions: split at runs of white space, lower-cased,
    punctuation kept.  Explode and a partial-then-final count (the reduce-by-key pattern)."""
    words = lines(spark, tables_dir).select(
        F.explode(F.split(F.lower(F.col("Description")), r"(?U)\s+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count("*").alias("n"))


INVOICE_DESCRIPTION_WORD_COUNTS_SQL = r"""
SELECT word, COUNT(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(Description), '\s+')) AS word FROM invoice_lines
) WHERE word <> '' GROUP BY word
"""


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per distinct line (all columns but batch_date equal, NULLs equal), with its earliest
    delivery day.  Most lines are delivered once, so they are dealt out by content before they are
    grouped: a task then holds the lines of its own share, not all those of the files it reads."""
    keys = [f.name for f in INVOICE_LINES.fields if f.name != "batch_date"]
    return df.repartition(*keys).groupBy(*keys).agg(F.min("batch_date").alias("batch_date"))


def invoice_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line once, with the earliest delivery day."""
    return first_deliveries(lines(spark, tables_dir))


INVOICE_EXACT_DEDUP_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerId, Country,
       MIN(batch_date) AS batch_date
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerId, Country
"""


def invoice_parquet_gzip_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "lines-gzip")
    write_parquet(lines(spark, tables_dir), path, compression="gzip")
    return spark.read.parquet(path)


def invoice_partitioned_by_day(spark: SparkSession, tables_dir: str,
                               day: datetime.date = datetime.date(2011, 11, 15)) -> DataFrame:
    """Lines written one folder per batch_date; reading one day opens only that folder."""
    path = scratch_path(spark, "lines-by-day")
    write_parquet(lines(spark, tables_dir), path, partition_by=["batch_date"])
    return read_partitioned(spark, path, INVOICE_LINES, F.col("batch_date") == F.lit(day))


INVOICE_PARTITIONED_BY_DAY_SQL = (
    f"SELECT {LINE_COLUMNS} FROM invoice_lines WHERE batch_date = DATE '2011-11-15'")


def invoice_bucketed_join(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Lines and per-customer line counts saved bucketed and sorted by CustomerId into the
    same number of buckets, then joined bucket by bucket (no exchange on either side)."""
    df = lines(spark, tables_dir)
    totals = (df.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
              .agg(F.count("*").alias("customer_lines")))
    base = scratch_path(spark, "bucketed")
    left = tables.save_bucketed(df.select("InvoiceNo", "StockCode", "CustomerId"),
                                unique_name("lines_by_customer"), "CustomerId", buckets,
                                f"{base}/lines")
    right = tables.save_bucketed(totals, unique_name("customer_totals"), "CustomerId", buckets,
                                 f"{base}/totals")
    # A sort-merge join over equally bucketed, sorted tables reads bucket i of both sides in
    # one task: neither side is shuffled or broadcast.
    return left.join(right.hint("merge"), "CustomerId").select(
        "InvoiceNo", "StockCode", "CustomerId", "customer_lines")


INVOICE_BUCKETED_JOIN_SQL = """
SELECT InvoiceNo, StockCode, CustomerId,
       COUNT(*) OVER (PARTITION BY CustomerId) AS customer_lines
FROM invoice_lines WHERE CustomerId IS NOT NULL
"""


def invoice_sized_files(spark: SparkSession, tables_dir: str, max_rows: int = 100000) -> DataFrame:
    path = scratch_path(spark, "lines-sized")
    write_parquet(lines(spark, tables_dir), path, max_records_per_file=max_rows)
    return spark.read.parquet(path)


def invoice_repartition_by_customer(spark: SparkSession, tables_dir: str, n: int = 200,
                                    m: int = 20) -> DataFrame:
    return cluster_by_key(lines(spark, tables_dir), "CustomerId", n, m)


def invoice_sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    return sample_rows(lines(spark, tables_dir), fraction, seed)


def invoice_stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                              seed: int = 42) -> DataFrame:
    return exact_stratified_sample(lines(spark, tables_dir), "Country", fraction, seed)


def invoice_products_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's sorted distinct product codes.  Codes are made distinct per invoice
    first (map-side), so the collected list per invoice is as short as possible."""
    pairs = lines(spark, tables_dir).groupBy("InvoiceNo", "StockCode").agg(
        F.count("*").alias("__n"))
    baskets = pairs.groupBy("InvoiceNo").agg(
        F.sort_array(F.collect_list("StockCode")).alias("stock_codes"),
        F.sum("__n").cast("long").alias("n_lines"))
    return baskets.withColumn("n_codes", F.size("stock_codes"))


INVOICE_PRODUCTS_PER_INVOICE_SQL = """
SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS stock_codes, COUNT(*) AS n_lines,
       CAST(COUNT(DISTINCT StockCode) AS INTEGER) AS n_codes
FROM invoice_lines GROUP BY InvoiceNo
"""


def invoice_recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day-partitioned table defined while only part of the days exist; the other days are
    written straight into its folder, then picked up by partition recovery."""
    df = lines(spark, tables_dir)
    path = scratch_path(spark, "lines-recover")
    early = F.dayofmonth("batch_date") <= 15
    write_parquet(df.where(early), path, partition_by=["batch_date"])
    name = unique_name("invoice_lines_by_day")
    tables.create_external_table(spark, name, INVOICE_LINES, path, fmt="parquet",
                                 partition_by=["batch_date"])
    tables.recover_partitions(spark, name)
    write_parquet(df.where(~early), path, mode="append", partition_by=["batch_date"])
    tables.recover_partitions(spark, name)
    return spark.table(name)


def invoice_sorted_within_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "lines-sorted")
    write_sorted_within_partitions(
        lines(spark, tables_dir), path,
        [F.col("CustomerId").asc_nulls_first(), F.col("InvoiceDate").asc()])
    return spark.read.schema(INVOICE_LINES).parquet(path)


TIER_BOUNDS = (("wholesale", 100), ("regular", 10))


def invoice_spend_by_customer_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per country and customer tier.  Customers are tiered by their number of distinct
    invoices (wholesale at 100 or more, regular at 10 or more, else occasional; lines without a
    customer are guest).  The lines are summed by country and customer before they are joined
    with the tiers, so a hot customer has a row per country there."""
    df = lines(spark, tables_dir)
    per_customer = (df.where(F.col("CustomerId").isNotNull())
                    .select("CustomerId", "InvoiceNo").distinct()
                    .groupBy("CustomerId").agg(F.count("*").alias("n_invoices")))
    tier = F.lit("occasional")
    for name, bound in reversed(TIER_BOUNDS):
        tier = F.when(F.col("n_invoices") >= bound, F.lit(name)).otherwise(tier)
    tiers = per_customer.select("CustomerId", tier.alias("tier"))
    joined = _country_customers(df).join(tiers, "CustomerId", "left").withColumn(
        "tier", F.coalesce(F.col("tier"), F.lit("guest")))
    return joined.groupBy("Country", "tier").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("CustomerId").alias("n_customers"),
        to_money(F.sum("cost")).alias("total_cost"))


INVOICE_SPEND_BY_CUSTOMER_TIER_SQL = """
WITH c AS (SELECT CustomerId, COUNT(DISTINCT InvoiceNo) AS k FROM invoice_lines
           WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT l.Country,
       CASE WHEN l.CustomerId IS NULL THEN 'guest' WHEN c.k >= 100 THEN 'wholesale'
            WHEN c.k >= 10 THEN 'regular' ELSE 'occasional' END AS tier,
       COUNT(*) AS n_lines, COUNT(DISTINCT l.CustomerId) AS n_customers,
       CAST(SUM(CAST(l.UnitPrice AS DECIMAL(18,2)) * l.Quantity) AS DOUBLE) AS total_cost
FROM invoice_lines l LEFT JOIN c ON l.CustomerId = c.CustomerId
GROUP BY 1, 2
"""

LINE_KIND_EXPRS = [
    "InvoiceNo",
    "StockCode",
    "concat(InvoiceNo, '/', StockCode) AS line_key",
    "CASE WHEN startswith(InvoiceNo, 'C') THEN 'cancellation' "
    "WHEN startswith(InvoiceNo, 'A') THEN 'adjustment' ELSE 'sale' END AS kind",
    "concat(StockCode, ' ', Description) AS label",
    "CAST(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity AS DOUBLE) AS cost",
]


def invoice_line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with a text key, its kind (sale, cancellation or adjustment, from the invoice
    prefix), a label (NULL when the description is NULL: concat propagates NULL) and its exact
    cost, all as SQL expressions evaluated in generated code."""
    return lines(spark, tables_dir).selectExpr(*LINE_KIND_EXPRS)


INVOICE_LINE_KINDS_SQL = """
SELECT InvoiceNo, StockCode, InvoiceNo || '/' || StockCode AS line_key,
       CASE WHEN starts_with(InvoiceNo, 'C') THEN 'cancellation'
            WHEN starts_with(InvoiceNo, 'A') THEN 'adjustment' ELSE 'sale' END AS kind,
       StockCode || ' ' || Description AS label,
       CAST(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity AS DOUBLE) AS cost
FROM invoice_lines
"""


def invoice_normalized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line mapped to a cleaned record: description trimmed and upper-cased, country
    without trailing spaces, and the line's exact cost; sales only (cancellations, adjustments
    and zero prices left out).  A record filter and a record map, both as column expressions."""
    df = lines(spark, tables_dir)
    sale = (~F.col("InvoiceNo").startswith("C")) & (~F.col("InvoiceNo").startswith("A")) \
        & (F.col("UnitPrice") > 0) & (F.col("Quantity") > 0)
    return df.where(sale).select(
        "InvoiceNo", "StockCode",
        F.upper(F.trim(F.col("Description"))).alias("Description"),
        "Quantity", "InvoiceDate", "UnitPrice", "CustomerId",
        F.rtrim(F.col("Country")).alias("Country"),
        to_money(line_cost()).alias("cost"))


INVOICE_NORMALIZED_LINES_SQL = """
SELECT InvoiceNo, StockCode, upper(trim(Description)) AS Description, Quantity, InvoiceDate,
       UnitPrice, CustomerId, rtrim(Country) AS Country,
       CAST(CAST(UnitPrice AS DECIMAL(18,2)) * Quantity AS DOUBLE) AS cost
FROM invoice_lines
WHERE NOT starts_with(InvoiceNo, 'C') AND NOT starts_with(InvoiceNo, 'A')
  AND UnitPrice > 0 AND Quantity > 0
"""


def invoice_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: lines delivered, lines whose invoice day is earlier than the delivery
    day (late lines), and the largest delay in days."""
    df = lines(spark, tables_dir)
    delay = F.datediff(F.col("batch_date"), F.to_date("InvoiceDate"))
    return df.groupBy("batch_date").agg(
        F.count("*").alias("n_lines"),
        F.count_if(delay > 0).cast("long").alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"))


INVOICE_LATE_ARRIVALS_SQL = """
SELECT batch_date, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE batch_date > CAST(InvoiceDate AS DATE)) AS n_late,
       CAST(MAX(batch_date - CAST(InvoiceDate AS DATE)) AS INTEGER) AS max_delay_days
FROM invoice_lines GROUP BY batch_date
"""


def invoice_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: lines that an earlier daily file already delivered (every column but
    batch_date equal, NULLs equal).  The earliest delivery of each line is a window over the
    line's copies (a handful of rows per window group), then later copies are counted per day."""
    df = lines(spark, tables_dir)
    content = [f.name for f in INVOICE_LINES.fields if f.name != "batch_date"]
    first = F.min("batch_date").over(Window.partitionBy(*content))
    later = df.select("batch_date", first.alias("__first")).where(
        F.col("batch_date") > F.col("__first"))
    return later.groupBy("batch_date").agg(F.count("*").alias("n_redelivered"))


INVOICE_REDELIVERIES_SQL = """
WITH c AS (
  SELECT *, MIN(batch_date) OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity,
         InvoiceDate, UnitPrice, CustomerId, Country) AS first_day
  FROM invoice_lines)
SELECT batch_date, COUNT(*) AS n_redelivered FROM c WHERE batch_date > first_day GROUP BY batch_date
"""
