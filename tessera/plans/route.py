"""Queries over yearly flight summaries per reporting carrier (``route_counts``).

Names may hold commas, quotes, parentheses or trailing spaces and are compared exactly;
NULL names are values of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import first_rows, require_same_rows, sorted_with_positions
from tessera.session import scratch_path, unique_name
from tessera.sources import tables
from tessera.sources.files import read_table
from tessera.sources.schemas import ROUTE_COUNTS

OUT = ["pos", "carrier", "year", "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count"]


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_counts")


def route_nested_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summaries through a view nesting both country names in one struct column."""
    view = unique_name("routes")
    routes(spark, tables_dir).createOrReplaceTempView(view)
    nested = unique_name("nested_routes")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {nested} AS "
              f"SELECT struct(DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME) AS country, count "
              f"FROM {view}")
    return spark.table(nested)


ROUTE_NESTED_STRUCT_SQL = """
SELECT struct_pack(DEST_COUNTRY_NAME := DEST_COUNTRY_NAME,
                   ORIGIN_COUNTRY_NAME := ORIGIN_COUNTRY_NAME) AS country, count
FROM route_counts
"""


def route_year_count_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, a map from year to total flights (one entry per year flown)."""
    per_year = routes(spark, tables_dir).groupBy(
        "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "year").agg(F.sum("count").alias("total"))
    return per_year.groupBy("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("year", "total"))))
        .alias("year_counts"))


ROUTE_YEAR_COUNT_MAP_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME,
       map(list(year ORDER BY year), list(total ORDER BY year)) AS year_counts
FROM (SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, year, SUM(count) AS total
      FROM route_counts GROUP BY ALL)
GROUP BY DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME
"""

TOP_DESTINATIONS_TEXT = """
SELECT DEST_COUNTRY_NAME, SUM(count) AS destination_total
FROM {view} WHERE year = :year
GROUP BY DEST_COUNTRY_NAME
ORDER BY destination_total DESC, DEST_COUNTRY_NAME ASC NULLS LAST
LIMIT {n}
"""


def top_destinations(df: DataFrame, year: int, n: int = 5) -> DataFrame:
    """DataFrame form: top ``n`` destinations by total flights in ``year``."""
    totals = df.where(F.col("year") == year).groupBy("DEST_COUNTRY_NAME").agg(
        F.sum("count").alias("destination_total"))
    return totals.orderBy(F.col("destination_total").desc(),
                          F.col("DEST_COUNTRY_NAME").asc_nulls_last()).limit(n)


def route_top_destinations(spark: SparkSession, tables_dir: str, year: int = 2015,
                           n: int = 5) -> DataFrame:
    """Top destinations computed from SQL over a view and from DataFrame calls; both agree."""
    df = routes(spark, tables_dir)
    view = unique_name("routes")
    df.createOrReplaceTempView(view)
    in_sql = spark.sql(TOP_DESTINATIONS_TEXT.format(view=view, n=int(n)), args={"year": year})
    in_frames = top_destinations(df, year, n)
    require_same_rows(in_sql, in_frames, "top destinations")
    return in_frames


ROUTE_TOP_DESTINATIONS_SQL = """
SELECT DEST_COUNTRY_NAME, SUM(count) AS destination_total FROM route_counts WHERE year = 2015
GROUP BY DEST_COUNTRY_NAME ORDER BY destination_total DESC, DEST_COUNTRY_NAME ASC NULLS LAST
LIMIT 5
"""


def route_sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per destination, in SQL over a temporary view and with DataFrame calls."""
    df = routes(spark, tables_dir)
    view = unique_name("routes")
    df.createOrReplaceTempView(view)
    in_sql = spark.sql(f"SELECT DEST_COUNTRY_NAME, COUNT(*) AS n_rows FROM {view} "
                       f"GROUP BY DEST_COUNTRY_NAME")
    in_frames = df.groupBy("DEST_COUNTRY_NAME").agg(F.count("*").alias("n_rows"))
    require_same_rows(in_sql, in_frames, "rows per destination")
    return in_sql


ROUTE_SQL_OVER_VIEW_SQL = """
SELECT DEST_COUNTRY_NAME, COUNT(*) AS n_rows FROM route_counts GROUP BY DEST_COUNTRY_NAME
"""

ROUTE_TRIPLES_SQL = "SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count FROM route_counts"


def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes(spark, tables_dir).select("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count")


def route_table_ctas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A managed table created (if absent) from a query; read back."""
    return tables.create_table_as(spark, unique_name("flights"), _triples(spark, tables_dir))


def route_table_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table partitioned by destination; rows stored per partition."""
    name = unique_name("flights_by_dest")
    table = tables.create_table_as(spark, name, _triples(spark, tables_dir),
                                   partition_by=["DEST_COUNTRY_NAME"])
    return table.groupBy("DEST_COUNTRY_NAME").agg(F.count("*").alias("n_rows"))


def busiest_destination(df: DataFrame):
    """The destination with the most rows (ties: smallest name)."""
    top = (df.groupBy("DEST_COUNTRY_NAME").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("DEST_COUNTRY_NAME").asc_nulls_last()).limit(1)
           .collect())
    return top[0][0] if top else None


def route_insert_partition(spark: SparkSession, tables_dir: str,
                           dest: str | None = None) -> DataFrame:
    """Rows of one destination inserted into the named partition of an empty table."""
    df = routes(spark, tables_dir)
    target = busiest_destination(df) if dest is None else dest
    name = unique_name("flights_partitioned")
    schema = T.StructType([T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
                           T.StructField("count", T.LongType()),
                           T.StructField("DEST_COUNTRY_NAME", T.StringType())])
    tables.create_empty_table(spark, name, schema, partition_by=["DEST_COUNTRY_NAME"])
    rows = df.where(F.col("DEST_COUNTRY_NAME").eqNullSafe(F.lit(target))).select(
        "count", "ORIGIN_COUNTRY_NAME")
    tables.insert_by_name(spark, name, rows, partition={"DEST_COUNTRY_NAME": target})
    return spark.table(name)


ROUTE_INSERT_PARTITION_SQL = """
WITH top AS (SELECT DEST_COUNTRY_NAME AS d FROM route_counts GROUP BY 1
             ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 1)
SELECT ORIGIN_COUNTRY_NAME, count, DEST_COUNTRY_NAME FROM route_counts, top
WHERE DEST_COUNTRY_NAME IS NOT DISTINCT FROM top.d
"""


def route_view_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic routes as a permanent view over a catalog table, a temporary view and a global
    temporary view; all three agree, are listed and dropped, and the rows are returned."""
    base = unique_name("route_summaries")
    tables.create_table_as(spark, base, routes(spark, tables_dir))
    names = tables.define_views(
        spark, base, "SELECT * FROM {source} WHERE DEST_COUNTRY_NAME = ORIGIN_COUNTRY_NAME",
        unique_name("domestic"))
    perm, temp, glob = (spark.table(names[k]) for k in ("permanent", "temporary", "global"))
    require_same_rows(perm, temp, "permanent and temporary view")
    require_same_rows(perm, glob, "permanent and global view")
    listed = tables.listed_views(spark)
    missing = [n for n in names.values() if n not in listed]
    if missing:
        raise AssertionError(f"views not listed: {missing}")
    tables.drop_views(spark, names)
    return spark.table(base).where(F.col("DEST_COUNTRY_NAME") == F.col("ORIGIN_COUNTRY_NAME"))


ROUTE_VIEW_SCOPES_SQL = """
SELECT * FROM route_counts WHERE DEST_COUNTRY_NAME = ORIGIN_COUNTRY_NAME
"""


def route_database_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries published in a new database and queried by qualified name; the database is
    dropped with its tables and the per-year result is kept in the shared folder."""
    db = unique_name("flights_db")
    table = tables.publish_in_database(spark, db, "route_counts", routes(spark, tables_dir))
    per_year = table.groupBy("year").agg(F.count("*").alias("n_rows"),
                                         F.sum("count").alias("total_count"))
    out = scratch_path(spark, "per-year")
    per_year.write.parquet(out)
    tables.drop_database(spark, db)
    return spark.read.parquet(out)


ROUTE_DATABASE_TABLES_SQL = """
SELECT year, COUNT(*) AS n_rows, SUM(count) AS total_count FROM route_counts GROUP BY year
"""


def route_scalar_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = unique_name("routes")
    routes(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT DEST_COUNTRY_NAME, SUM(count) AS destination_total,
               SUM(count) / (SELECT SUM(count) FROM {view}) AS share
        FROM {view} GROUP BY DEST_COUNTRY_NAME""")


ROUTE_SCALAR_SUBQUERY_SQL = """
SELECT DEST_COUNTRY_NAME, SUM(count) AS destination_total,
       SUM(count) / (SELECT SUM(count) FROM route_counts) AS share
FROM route_counts GROUP BY DEST_COUNTRY_NAME
"""

MULTI_KEY_ORDER = ("count DESC, DEST_COUNTRY_NAME ASC NULLS FIRST, "
                   "ORIGIN_COUNTRY_NAME ASC NULLS FIRST, carrier ASC NULLS FIRST, "
                   "year ASC NULLS FIRST")


def multi_key_order():
    return [F.col("count").desc(), F.col("DEST_COUNTRY_NAME").asc_nulls_first(),
            F.col("ORIGIN_COUNTRY_NAME").asc_nulls_first(), F.col("carrier").asc_nulls_first(),
            F.col("year").asc_nulls_first()]


def route_sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_with_positions(routes(spark, tables_dir), multi_key_order()).select(*OUT)


ROUTE_SORT_MULTI_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY {MULTI_KEY_ORDER}) AS pos, carrier, year, DEST_COUNTRY_NAME,
       ORIGIN_COUNTRY_NAME, count FROM route_counts
"""

NULLS_ORDER = ("DEST_COUNTRY_NAME ASC NULLS LAST, ORIGIN_COUNTRY_NAME DESC NULLS FIRST, count ASC, "
               "carrier ASC, year ASC")


def route_sort_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    order = [F.col("DEST_COUNTRY_NAME").asc_nulls_last(),
             F.col("ORIGIN_COUNTRY_NAME").desc_nulls_first(), F.col("count").asc(),
             F.col("carrier").asc(), F.col("year").asc()]
    return sorted_with_positions(routes(spark, tables_dir), order).select(*OUT)


ROUTE_SORT_NULLS_SQL = f"""
SELECT row_number() OVER (ORDER BY {NULLS_ORDER}) AS pos, carrier, year, DEST_COUNTRY_NAME,
       ORIGIN_COUNTRY_NAME, count FROM route_counts
"""


def route_first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return first_rows(routes(spark, tables_dir), multi_key_order(), n).select(*OUT)


ROUTE_FIRST_ROWS_SQL = f"SELECT * FROM ({ROUTE_SORT_MULTI_KEY_SQL}) WHERE pos <= 10"


def route_global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes(spark, tables_dir).agg(F.count("*").alias("n_rows"),
                                         F.max("count").alias("max_count"),
                                         F.sum("count").alias("total_count"))


ROUTE_GLOBAL_TOTALS_SQL = """
SELECT COUNT(*) AS n_rows, MAX(count) AS max_count, SUM(count) AS total_count FROM route_counts
"""

NEW_ROUTES = [("Nova Terra", "Far Isle", 5), ("Nova Terra 2", "Far Isle 3", 1)]
NEW_ROUTES_SCHEMA = T.StructType([
    T.StructField("DEST_COUNTRY_NAME", T.StringType()),
    T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
    T.StructField("count", T.LongType()),
])


def route_union_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal rows appended by position; routes flown exactly once kept."""
    extra = spark.createDataFrame(NEW_ROUTES, NEW_ROUTES_SCHEMA)
    return _triples(spark, tables_dir).union(extra).where(F.col("count") == 1)


ROUTE_UNION_NEW_ROWS_SQL = """
SELECT * FROM (SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count FROM route_counts
  UNION ALL VALUES ('Nova Terra', 'Far Isle', 5), ('Nova Terra 2', 'Far Isle 3', 1)) WHERE count = 1
"""


def read_route_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All headed CSV files of a folder as one table, types inferred; count and year are
    returned as bigint and int whatever width inference chose."""
    from tessera.sources.files import read_csv
    df = read_csv(spark, folder, infer=True)
    return df.select("carrier", F.col("year").cast("int"), "DEST_COUNTRY_NAME",
                     "ORIGIN_COUNTRY_NAME", F.col("count").cast("long"))


def read_route_json_declared(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines under the declared schema (count carries a description); no inference."""
    from tessera.sources.files import read_json
    return read_json(spark, folder, ROUTE_COUNTS)


def read_route_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines with the schema inferred: fields in name order, whole numbers as bigint."""
    from tessera.sources.files import read_json
    return read_json(spark, folder)


EXTERNAL_SCHEMA = NEW_ROUTES_SCHEMA


def external_route_table(spark: SparkSession, folder: str) -> DataFrame:
    """A table over headed CSV files; dropping it keeps the files, and a new table over the
    same folder returns the same rows."""
    from tessera.sources.files import CSV_OPTIONS
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    first = unique_name("flights_external")
    tables.create_external_table(spark, first, EXTERNAL_SCHEMA, folder, fmt="csv",
                                 options=options)
    before = spark.table(first)
    before.count()
    tables.drop_table(spark, first)
    again = unique_name("flights_external")
    return tables.create_external_table(spark, again, EXTERNAL_SCHEMA, folder, fmt="csv",
                                        options=options)


def route_domestic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and year: all flights, flights on domestic routes (destination equal to
    origin, both present) and the domestic share of the carrier's year."""
    df = routes(spark, tables_dir)
    domestic = F.col("DEST_COUNTRY_NAME") == F.col("ORIGIN_COUNTRY_NAME")
    out = df.groupBy("carrier", "year").agg(
        F.sum("count").alias("total_count"),
        F.coalesce(F.sum(F.when(domestic, F.col("count"))), F.lit(0)).cast("long")
        .alias("domestic_count"))
    return out.withColumn("domestic_share", F.col("domestic_count") / F.col("total_count"))


ROUTE_DOMESTIC_SHARE_SQL = """
SELECT carrier, year, SUM(count) AS total_count,
       COALESCE(SUM(count) FILTER (WHERE DEST_COUNTRY_NAME = ORIGIN_COUNTRY_NAME), 0)
         AS domestic_count,
       COALESCE(SUM(count) FILTER (WHERE DEST_COUNTRY_NAME = ORIGIN_COUNTRY_NAME), 0)
         / SUM(count) AS domestic_share
FROM route_counts GROUP BY carrier, year
"""


def route_yearly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of every route in every year of the table, against the year before in the table.

    A route is new, dropped, growing or shrinking by its ``change``; years without a row have 0 flights.
    """
    totals = routes(spark, tables_dir).groupBy("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "year").agg(
        F.sum("count").alias("flights"))
    years = totals.agg(F.sort_array(F.collect_set("year")).alias("years"))
    by_route = totals.groupBy("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "flights"))).alias("found"))
    found = by_route.join(F.broadcast(years)).select(
        "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", F.posexplode("years").alias("place", "year"), "found",
        "years")
    flights = F.coalesce(F.try_element_at("found", "year"), F.lit(0))
    earlier = F.expr("years[place - 1]")
    previous = F.when(F.col("place") > 0, F.coalesce(F.try_element_at("found", earlier), F.lit(0)))
    return (found.select("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "year", flights.alias("flights"),
                         previous.alias("previous_flights"))
            .withColumn("change", F.col("flights") - F.col("previous_flights"))
            .withColumn("growth", F.col("change") / F.nullif("previous_flights", F.lit(0))))


ROUTE_YEARLY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT DEST_COUNTRY_NAME AS d, ORIGIN_COUNTRY_NAME AS o FROM route_counts),
y AS (SELECT DISTINCT year FROM route_counts),
f AS (SELECT r.d, r.o, y.year, CAST(COALESCE(SUM(c.count), 0) AS BIGINT) AS flights
      FROM r CROSS JOIN y LEFT JOIN route_counts c
        ON c.DEST_COUNTRY_NAME IS NOT DISTINCT FROM r.d AND c.ORIGIN_COUNTRY_NAME IS NOT DISTINCT FROM r.o
           AND c.year = y.year
      GROUP BY r.d, r.o, y.year),
p AS (SELECT *, lag(flights) OVER (PARTITION BY d, o ORDER BY year) AS previous_flights FROM f)
SELECT d AS DEST_COUNTRY_NAME, o AS ORIGIN_COUNTRY_NAME, year, flights, previous_flights,
       flights - previous_flights AS change,
       CASE WHEN previous_flights > 0 THEN (flights - previous_flights) / previous_flights END AS growth
FROM p
"""
