"""Per-factor report application: row-weighted mean ``math_score`` for each level of each
factor, all factors from one pass over the records, one report directory per factor."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.apps.common import FACTORS, TARGET, main_with, read_records
from tessera.columns import cols
from tessera.operators import factors as fx
from tessera.sources.files import read_csv, write_csv


def run(spark: SparkSession, input_path: str, output_path: str, *,
        mode: str = "errorifexists") -> DataFrame:
    result = fx.marginal_means(read_records(spark, input_path), FACTORS, TARGET)
    # partitionBy escapes level text, so a name such as "race/ethnicity" stays one folder.
    path = f"{output_path.rstrip('/')}/by_factor"
    write_csv(result, path, mode=mode, partition_by=["factor"],
              single_file=True, sort_by=cols(["level"]))
    return read_csv(spark, path, schema=result.schema, multi_line=True).select(result.columns)


def main(argv=None) -> None:
    main_with(run, argv if argv is not None else sys.argv[1:], "marginal-reports")


if __name__ == "__main__":
    main()
