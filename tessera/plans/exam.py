"""Queries over the student exam records (``exam_scores``).

Factors are gender, race_ethnicity, parental_level_of_education, lunch and
test_preparation_course; the measure is math_score.  A NULL factor value is a level; every
row counts, repeated rows included; NULL scores are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.apps import cell_means_report, cube_report, factor_report, marginal_reports
from tessera.apps.common import FACTORS, SHORT_NAMES, TARGET
from tessera.columns import col, cols
from tessera.functions.udfs import cubed
from tessera.operators import factors as fx
from tessera.operators.custom import two_level_moments
from tessera.operators.effects import adjusted_effects
from tessera.operators.profile import describe, missing_counts
from tessera.operators.sampling import label_random_split
from tessera.operators.windows import group_totals, positions, rank_in_groups
from tessera.session import checkpoint_root, scratch_path, unique_name
from tessera.sources import tables
from tessera.sources.files import cast_columns, read_csv, read_table, table_path, write_csv
from tessera.sources.schemas import EXAM_SCORES

SCORES = ["math_score", "reading_score", "writing_score"]
SHORT = [SHORT_NAMES[f] for f in FACTORS]
F_LIST = ", ".join(FACTORS)


def exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_scores")


def exam_factor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell report of the factor-statistics application (profile, cells, levels, reconcile)."""
    out = factor_report.run(spark, table_path(tables_dir, "exam_scores"),
                            scratch_path(spark, "factor-report"), mode="overwrite")
    return out["cells"]


EXAM_FACTOR_REPORT_SQL = f"""
SELECT {F_LIST}, COUNT(math_score) AS n, AVG(math_score) AS mean,
       CAST(quantile_disc(math_score, 0.5) AS INTEGER) AS median,
       VAR_POP(math_score) AS variance
FROM exam_scores GROUP BY {F_LIST}
"""


def exam_level_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.level_stats(exams(spark, tables_dir), FACTORS, TARGET, ddof=0)


LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, math_score FROM exam_scores"
    for f in FACTORS)

EXAM_LEVEL_STATS_SQL = f"""
SELECT factor, level, COUNT(math_score) AS n, AVG(math_score) AS mean,
       VAR_POP(math_score) AS variance
FROM ({LONG_FORM_SQL}) GROUP BY factor, level
"""

EXAM_MARGINAL_MEANS_SQL = f"""
SELECT factor, level, COUNT(math_score) AS n, AVG(math_score) AS mean
FROM ({LONG_FORM_SQL}) GROUP BY factor, level
"""


def exam_cube_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube application: writes the cube report and per-factor marginals, returns the cube."""
    return cube_report.run(spark, table_path(tables_dir, "exam_scores"),
                           scratch_path(spark, "cube-report"))


EXAM_CUBE_SQL = f"""
SELECT {", ".join(f"CASE WHEN GROUPING({f}) = 1 THEN 'ALL' ELSE {f} END AS {SHORT_NAMES[f]}"
                  for f in FACTORS)},
       CAST(GROUPING({F_LIST}) AS BIGINT) AS GROUPING_ID,
       COUNT(math_score) AS N, AVG(math_score) AS MEAN,
       CASE WHEN COUNT(math_score) = 1 THEN 0.0 ELSE VAR_SAMP(math_score) END AS VARIANCE
FROM exam_scores GROUP BY CUBE ({F_LIST})
"""


def exam_cube_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-factor marginal means read out of the five-factor cube."""
    return cube_report.marginals_of(cube_report.cube_report(exams(spark, tables_dir)))


def exam_cube_lookup(spark: SparkSession, tables_dir: str, levels: dict | None = None) -> DataFrame:
    """One cube cell: ``levels`` (input factor names) fixed, all other factors rolled up."""
    wanted = {"gender": "female"} if levels is None else levels
    cube = cube_report.cube_report(exams(spark, tables_dir))
    return fx.cube_lookup(cube, SHORT, {SHORT_NAMES[k]: v for k, v in wanted.items()},
                          grouping_col="GROUPING_ID")


EXAM_CUBE_LOOKUP_SQL = (f"SELECT * FROM ({EXAM_CUBE_SQL}) "
                        "WHERE GROUPING_ID = 15 AND GENDER = 'female'")


def exam_reconcile_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level statistics computed directly and from the cube, compared by size and overlap."""
    records = exams(spark, tables_dir)
    left = fx.level_stats(records, FACTORS, TARGET).select("factor", "level", "mean", "variance")
    right = factor_report.level_stats_from_cube(records).select("factor", "level", "mean",
                                                                "variance")
    return fx.reconcile(left, right, round_cols=("mean", "variance"), digits=6)


EXAM_RECONCILE_RESULTS_SQL = f"""
SELECT COUNT(*) AS n_left, COUNT(*) AS n_right, COUNT(*) AS n_common
FROM (SELECT DISTINCT factor, level FROM ({LONG_FORM_SQL}))
"""


def exam_profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(exams(spark, tables_dir))


def _describe_sql() -> str:
    parts = []
    for field in EXAM_SCORES.fields:
        c = field.name
        numeric = field.dataType.typeName() in ("integer", "long")
        mean = f"AVG({c})" if numeric else "CAST(NULL AS DOUBLE)"
        sd = f"STDDEV_SAMP({c})" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(f"SELECT '{c}' AS column_name, COUNT({c}) AS count, {mean} AS mean, "
                     f"{sd} AS stddev, CAST(MIN({c}) AS VARCHAR) AS min, "
                     f"CAST(MAX({c}) AS VARCHAR) AS max FROM exam_scores")
    return " UNION ALL ".join(parts)


EXAM_PROFILE_DESCRIBE_SQL = _describe_sql()


def exam_profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_counts(exams(spark, tables_dir))


EXAM_PROFILE_MISSING_SQL = "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}" for f in EXAM_SCORES.fields
) + " FROM exam_scores"


def exam_profile_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.levels(exams(spark, tables_dir), FACTORS)


EXAM_PROFILE_LEVELS_SQL = f"""
SELECT factor, level, COUNT(*) AS n_rows FROM ({LONG_FORM_SQL}) GROUP BY factor, level
"""


def exam_cell_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.cell_median_approx(exams(spark, tables_dir), FACTORS, TARGET)


def exam_two_level_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_level_moments(exams(spark, tables_dir), SCORES)


EXAM_TWO_LEVEL_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS score, COUNT({s}) AS n, AVG({s}) AS mean, VAR_POP({s}) AS var_pop, "
    f"VAR_SAMP({s}) AS var_samp FROM exam_scores" for s in SCORES)


def exam_cube_cached_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube computed once and cached for three reports (marginals, a lookup, the grand
    total), then released.  Reports are written to the shared folder; the marginals report
    is returned from its written copy."""
    out = scratch_path(spark, "cube-reuse")
    name = unique_name("exam_cube")
    cube = tables.cached(spark, cube_report.cube_report(exams(spark, tables_dir)), name)
    try:
        cube_report.marginals_of(cube).write.parquet(f"{out}/marginals")
        fx.cube_lookup(cube, SHORT, {"GENDER": "female"},
                       grouping_col="GROUPING_ID").write.parquet(f"{out}/lookup")
        cube.where(F.col("GROUPING_ID") == (1 << len(SHORT)) - 1).write.parquet(f"{out}/total")
    finally:
        tables.release(spark, name)
    return spark.read.parquet(f"{out}/marginals")


def exam_cube_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube saved as a reliable checkpoint (lineage cut); the result reads the copy."""
    checkpoint_root(spark)
    return cube_report.cube_report(exams(spark, tables_dir)).checkpoint(eager=True)


def exam_mean_of_cell_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_means_report.run(spark, table_path(tables_dir, "exam_scores"),
                                 scratch_path(spark, "cell-means"))


EXAM_MEAN_OF_CELL_MEANS_SQL = f"""
WITH cells AS (SELECT {F_LIST}, AVG(math_score) AS m FROM exam_scores GROUP BY {F_LIST}),
long AS ({" UNION ALL ".join(f"SELECT '{f}' AS factor, {f} AS level, m FROM cells"
                             for f in FACTORS)})
SELECT factor, level, COUNT(m) AS n_cells, AVG(m) AS mean_of_means FROM long GROUP BY factor, level
"""


def exam_marginal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marginal_reports.run(spark, table_path(tables_dir, "exam_scores"),
                                scratch_path(spark, "marginal-reports"), mode="overwrite")


def exam_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written as one headed CSV, read back as text, ids and scores cast to integers.  The task
    that writes the file reads the compressed table itself, which is far smaller than its shuffled rows."""
    path = scratch_path(spark, "exam-csv")
    write_csv(exams(spark, tables_dir).coalesce(1), path, mode="overwrite")
    text = read_csv(spark, path)
    return cast_columns(text, {"student_id": "bigint", **{s: "int" for s in SCORES}})


def exam_orc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "exam-orc")
    exams(spark, tables_dir).write.orc(path)
    return spark.read.orc(path)


EXAM_SCORES_SQL = "SELECT * FROM exam_scores"


def exam_random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return label_random_split(exams(spark, tables_dir), [0.25, 0.75], seed)


def exam_rank_in_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exams(spark, tables_dir).select("student_id", *FACTORS, TARGET)
    return rank_in_groups(df, FACTORS, TARGET, name="rank")


EXAM_RANK_IN_CELL_SQL = f"""
SELECT student_id, {F_LIST}, math_score,
       CASE WHEN math_score IS NULL THEN NULL ELSE
         CAST(rank() OVER (PARTITION BY {F_LIST} ORDER BY math_score ASC NULLS LAST) AS INTEGER)
       END AS rank
FROM exam_scores
"""


def exam_row_number_in_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exams(spark, tables_dir).select("student_id", *FACTORS, TARGET)
    ranked = positions(df, [col(TARGET).asc_nulls_last(), col("student_id").asc()], FACTORS,
                       name="row_number")
    return ranked.withColumn("row_number", F.col("row_number").cast("int"))


EXAM_ROW_NUMBER_IN_CELL_SQL = f"""
SELECT student_id, {F_LIST}, math_score,
       CAST(row_number() OVER (PARTITION BY {F_LIST}
            ORDER BY math_score ASC NULLS LAST, student_id ASC) AS INTEGER) AS row_number
FROM exam_scores
"""


def exam_cell_stats_join_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exams(spark, tables_dir).select("student_id", *FACTORS, TARGET)
    joined = group_totals(df, FACTORS, TARGET, count_name="cell_n", mean_name="cell_mean")
    return joined.withColumn("deviation", col(TARGET) - F.col("cell_mean"))


EXAM_CELL_STATS_JOIN_BACK_SQL = f"""
SELECT student_id, {F_LIST}, math_score,
       COUNT(math_score) OVER (PARTITION BY {F_LIST}) AS cell_n,
       AVG(math_score) OVER (PARTITION BY {F_LIST}) AS cell_mean,
       math_score - AVG(math_score) OVER (PARTITION BY {F_LIST}) AS deviation
FROM exam_scores
"""


def exam_score_cubed_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exams(spark, tables_dir)
    return df.select("student_id", TARGET, cubed(col(TARGET)).alias("math_cubed"))


EXAM_SCORE_CUBED_UDF_SQL = """
SELECT student_id, math_score, CAST(math_score AS BIGINT) * math_score * math_score AS math_cubed
FROM exam_scores
"""


def exam_score_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exams(spark, tables_dir)
    return (df.groupBy("parental_level_of_education")
            .pivot("gender", ["female", "male"]).agg(F.avg(TARGET)))


EXAM_SCORE_PIVOT_SQL = """
SELECT parental_level_of_education,
       AVG(math_score) FILTER (WHERE gender = 'female') AS female,
       AVG(math_score) FILTER (WHERE gender = 'male') AS male
FROM exam_scores GROUP BY parental_level_of_education
"""


def exam_table_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appends into one empty table, columns matched by name (the second in reverse
    column order)."""
    df = exams(spark, tables_dir)
    name = unique_name("exam_records")
    tables.create_empty_table(spark, name, EXAM_SCORES)
    completed = col("test_preparation_course").eqNullSafe("completed")
    tables.insert_by_name(spark, name, df.where(completed))
    rest = df.where(~completed)
    tables.insert_by_name(spark, name, rest.select(*cols(reversed(rest.columns))))
    return spark.table(name)


SCORE_PAIRS = [("math_score", "reading_score"), ("math_score", "writing_score"),
               ("reading_score", "writing_score")]


def exam_score_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each pair of score columns for every level of every factor, over
    rows where both scores are present (NULL when fewer than two such rows or no spread).
    One pass: rows are expanded once per factor and the correlation aggregates merge
    partial moments."""
    df = exams(spark, tables_dir)
    entries = [F.struct(F.lit(f).alias("factor"), col(f).cast("string").alias("level"),
                        *[col(s) for s in SCORES]) for f in FACTORS]
    long = df.select(F.inline(F.array(*entries)))
    aggs = []
    for a, b in SCORE_PAIRS:
        both = col(a).isNotNull() & col(b).isNotNull()
        aggs.append(F.count_if(both).alias(f"n_{a}_{b}"))
        aggs.append(F.corr(col(a).cast("double"), col(b).cast("double")).alias(f"r_{a}_{b}"))
    grouped = long.groupBy("factor", "level").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("score_a"), F.lit(b).alias("score_b"),
                              F.col(f"n_{a}_{b}").cast("long").alias("n"),
                              F.col(f"r_{a}_{b}").alias("correlation"))
                     for a, b in SCORE_PAIRS])
    return grouped.select("factor", "level", F.inline(rows))


SCORES_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS factor, {f} AS level, math_score, reading_score, writing_score "
    f"FROM exam_scores" for f in FACTORS)

EXAM_SCORE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT factor, level, '{a}' AS score_a, '{b}' AS score_b, "
    f"COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"corr({a}, {b}) AS correlation FROM ({SCORES_LONG_SQL}) GROUP BY factor, level"
    for a, b in SCORE_PAIRS)


def exam_adjusted_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By how many points each level of each factor raises or lowers math_score, the other factors held
    equal."""
    return adjusted_effects(exams(spark, tables_dir), FACTORS, TARGET)


def exam_factor_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the differences in math_score each combination of factors explains."""
    return fx.explained_by_sets(exams(spark, tables_dir), FACTORS, TARGET)


def _explained_sql(chosen: list[str]) -> str:
    names = ", ".join(chosen)
    return (f"SELECT '{','.join(chosen)}' AS factors, COUNT(*) AS n_cells, "
            f"round(1 - SUM(w) / NULLIF(MAX(t), 0), 9) AS explained, "
            f"round((COUNT(*) - 1) / CASE WHEN MAX(t) > 0 THEN SUM(n) - 1 END, 9) AS by_chance "
            f"FROM (SELECT COUNT(*) AS n, VAR_POP(math_score) * COUNT(*) AS w FROM s GROUP BY {names}), "
            f"(SELECT VAR_POP(math_score) * COUNT(*) AS t FROM s)")


EXAM_FACTOR_IMPORTANCE_SQL = (
    "WITH s AS (SELECT * FROM exam_scores WHERE math_score IS NOT NULL) " + " UNION ALL ".join(
        _explained_sql(list(chosen)) for size in range(1, 6) for chosen in combinations(FACTORS, size)))
