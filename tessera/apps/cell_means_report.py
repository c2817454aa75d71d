"""Second cube application: unweighted mean of leaf-cell means per factor level.

Stage one writes the cube report as headed CSV.  Stage two reads it back under the report's
schema, keeps the leaf cells (``GROUPING_ID = 0``, never a label test), averages their cell
means per level of each factor and writes one report per factor.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.apps.common import FACTORS, main_with, read_records, write_report
from tessera.apps.cube_report import SHORT, cube_report
from tessera.columns import cols
from tessera.operators import factors as fx
from tessera.sources.files import read_csv, write_csv

CUBE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in SHORT]
    + [T.StructField("GROUPING_ID", T.LongType()), T.StructField("N", T.LongType()),
       T.StructField("MEAN", T.DoubleType()), T.StructField("VARIANCE", T.DoubleType())])


def mean_of_means_from_cube(cube: DataFrame) -> DataFrame:
    leaves = cube.where(F.col("GROUPING_ID") == 0)
    out = fx.mean_of_cell_means(leaves, SHORT, mean_col="MEAN")
    rename = F.lit(None).cast("string")
    for short, name in zip(SHORT, FACTORS):
        rename = F.when(F.col("factor") == short, F.lit(name)).otherwise(rename)
    return out.withColumn("factor", rename)


def run(spark: SparkSession, input_path: str, output_path: str, *,
        mode: str = "errorifexists") -> DataFrame:
    out = output_path.rstrip("/")
    write_report(cube_report(read_records(spark, input_path)), f"{out}/cube", mode,
                 sort_by=cols(SHORT))
    reread = read_csv(spark, f"{out}/cube", schema=CUBE_SCHEMA)
    result = mean_of_means_from_cube(reread)
    write_csv(result, f"{out}/mean_of_means", mode=mode, partition_by=["factor"],
              single_file=True, sort_by=cols(["level"]))
    return result


def main(argv=None) -> None:
    main_with(run, argv if argv is not None else sys.argv[1:], "cell-means-report")


if __name__ == "__main__":
    main()
