"""Shared parts of the exam applications."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import read_csv, write_csv

FACTORS = ["gender", "race_ethnicity", "parental_level_of_education", "lunch",
           "test_preparation_course"]
TARGET = "math_score"
SHORT_NAMES = {
    "gender": "GENDER",
    "race_ethnicity": "RACE_ETHNICITY",
    "parental_level_of_education": "PARENTAL_L_OF_E",
    "lunch": "LUNCH",
    "test_preparation_course": "TEST_P_C",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Exam records from headed CSV (types inferred) or from Parquet (types stored)."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, infer=True)
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str, mode: str, sort_by=None) -> DataFrame:
    """A small report as one headed CSV file, and the report read back from it."""
    write_csv(df, path, mode=mode, single_file=True, sort_by=sort_by)
    return read_csv(df.sparkSession, path, schema=df.schema, multi_line=True)


def parse_args(argv, description: str) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--input", required=True, help="exam records (CSV with header, or Parquet)")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"],
                        help="fail when the output exists (default), or replace it")
    return parser.parse_args(argv)


def main_with(run, argv, description: str) -> None:
    from tessera.session import build_session
    args = parse_args(argv, description)
    spark = build_session(description)
    try:
        run(spark, args.input, args.output, mode=args.mode)
    finally:
        spark.stop()
