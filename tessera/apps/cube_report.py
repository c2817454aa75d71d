"""Cube application.

Renames the five factors to their short report names, computes count, mean and sample
variance of ``math_score`` at every level of the cube (subtotals labelled ``ALL`` and told
apart by ``GROUPING_ID``), writes the cube as one headed CSV sorted by the factors, and writes
one marginal report per factor read out of the cube.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.apps.common import FACTORS, SHORT_NAMES, TARGET, main_with, read_records, write_report
from tessera.columns import cols
from tessera.operators import factors as fx
from tessera.sources.files import write_csv

SHORT = [SHORT_NAMES[f] for f in FACTORS]
STAT_NAMES = {"grouping_id": "GROUPING_ID", "n": "N", "mean": "MEAN", "variance": "VARIANCE"}


def cube_report(records: DataFrame) -> DataFrame:
    """The labelled five-factor cube with GROUPING_ID, N, MEAN and VARIANCE (divisor N-1,
    0 for one value, NULL for none)."""
    renamed = records.withColumnsRenamed(SHORT_NAMES)
    cube = fx.cube_stats(renamed, SHORT, TARGET, ddof=1, singleton_variance=0.0)
    return cube.withColumnsRenamed(STAT_NAMES)


def marginals_of(cube: DataFrame) -> DataFrame:
    """Single-factor marginal means from the cube, keyed by the input factor names."""
    out = fx.cube_marginals(cube, SHORT, names=FACTORS, grouping_col="GROUPING_ID",
                            keep=("N", "MEAN"))
    return out.select("factor", "level", F.col("N").alias("n"), F.col("MEAN").alias("mean"))


def run(spark: SparkSession, input_path: str, output_path: str, *,
        mode: str = "errorifexists") -> DataFrame:
    out = output_path.rstrip("/")
    cube = cube_report(read_records(spark, input_path)).persist()
    try:
        report = write_report(cube, f"{out}/cube", mode, sort_by=cols(SHORT))
        write_csv(marginals_of(cube), f"{out}/marginals", mode=mode, partition_by=["factor"],
                  single_file=True, sort_by=cols(["level"]))
    finally:
        cube.unpersist()
    return report


def main(argv=None) -> None:
    main_with(run, argv if argv is not None else sys.argv[1:], "cube-report")


if __name__ == "__main__":
    main()
