"""Factor statistics application.

Profiles the exam records (summary statistics, missing values, factor levels), then reports the
count, mean, lower median and population variance of ``math_score`` for every observed
combination of the five factors, plus the per-level statistics.  The level statistics are
computed twice, directly and from a population-variance cube, and reconciled.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.apps.common import FACTORS, TARGET, main_with, read_records, write_report
from tessera.columns import cols
from tessera.operators import factors as fx
from tessera.operators.profile import describe_from, missing_from, profile_row


def level_stats_from_cube(records: DataFrame) -> DataFrame:
    """(factor, level, n, mean, variance) read out of a population-variance cube."""
    cube = fx.cube_stats(records, FACTORS, TARGET, ddof=0)
    return fx.cube_marginals(cube, FACTORS, keep=("n", "mean", "variance"))


def run(spark: SparkSession, input_path: str, output_path: str, *,
        mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Writes the reports and returns each as read back from its files, by its folder.

    Four scans of the records: the profile aggregate (describe and missing values), the level
    aggregate (factor levels and level statistics), the cells and the check cube.  The two small
    shared aggregates are cached for the run and released at its end."""
    out = output_path.rstrip("/")
    records = read_records(spark, input_path)
    reports = {}

    def write(name: str, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        reports[name] = write_report(df, f"{out}/{name}", mode, sort_by=cols(sort_by) or None)

    row = profile_row(records).persist()
    summary = fx.level_summary(records, FACTORS, TARGET, ddof=0).persist()
    try:
        write("profile/describe", describe_from(records, row))
        write("profile/missing", missing_from(records, row))
        write("profile/levels", summary.select("factor", "level", "n_rows"))
        write("cells", fx.cell_stats(records, FACTORS, TARGET, median="lower", ddof=0), FACTORS)

        levels = summary.select("factor", "level", "n", "mean", "variance")
        write("levels", levels, ["factor", "level"])
        compared = ["factor", "level", "mean", "variance"]
        write("reconcile", fx.reconcile(levels.select(compared),
                                        level_stats_from_cube(records).select(compared),
                                        round_cols=("mean", "variance"), digits=6))
    finally:
        row.unpersist()
        summary.unpersist()
    return reports


def main(argv=None) -> None:
    main_with(run, argv if argv is not None else sys.argv[1:], "factor-report")


if __name__ == "__main__":
    main()
