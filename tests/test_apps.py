"""The batch applications run from their command line, over headed CSV with inferred types."""

import glob
import os
import tempfile

from tessera.apps import cube_report, factor_report, marginal_reports
from tessera.plans import exam
from tessera.sources.files import read_table, write_csv
from tests.oracle import assert_matches


def csv_input(spark, base_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-apps-", dir="/tmp"), "exams.csv")
    write_csv(read_table(spark, base_dir, "exam_scores"), path, single_file=True)
    return path


def test_cube_report_over_inferred_csv(spark, odd):
    src = csv_input(spark, odd)
    out = tempfile.mkdtemp(prefix="run-cube-", dir="/tmp")
    cube = cube_report.run(spark, src, out)
    assert dict(cube.dtypes)["N"] == "bigint"
    assert_matches(cube, odd, exam.EXAM_CUBE_SQL)
    assert len(glob.glob(os.path.join(out, "cube", "part-*.csv"))) == 1
    assert len(glob.glob(os.path.join(out, "marginals", "factor=*"))) == 5


def test_factor_report_writes_every_report(spark, odd):
    out = tempfile.mkdtemp(prefix="run-factor-", dir="/tmp")
    result = factor_report.run(spark, os.path.join(odd, "exam_scores.parquet"), out)
    for name in ["cells", "levels", "reconcile", "profile/describe", "profile/missing",
                 "profile/levels"]:
        assert len(glob.glob(os.path.join(out, name, "part-*.csv"))) == 1, name
    r = result["reconcile"].first()
    assert r["n_left"] == r["n_right"] == r["n_common"]


def test_rerun_fails_when_asked(spark, sf0001):
    import pytest
    src = os.path.join(sf0001, "exam_scores.parquet")
    out = tempfile.mkdtemp(prefix="run-mode-", dir="/tmp")
    cube_report.run(spark, src, out, mode="errorifexists")
    with pytest.raises(Exception):
        cube_report.run(spark, src, out, mode="errorifexists")
    cube_report.run(spark, src, out, mode="overwrite")


def test_marginal_reports_are_sorted_and_read_back(spark, sf0001):
    src = os.path.join(sf0001, "exam_scores.parquet")
    out = tempfile.mkdtemp(prefix="run-marginals-", dir="/tmp")
    result = marginal_reports.run(spark, src, out)
    assert "exam_scores" not in " ".join(result.inputFiles())
    files = glob.glob(os.path.join(out, "by_factor", "factor=*", "part-*.csv"))
    assert len(files) == 5
    for name in files:
        with open(name) as file:
            levels = [line.split(",")[0].strip('"') for line in file.readlines()[1:]]
        assert len(levels) > 1 and levels == sorted(levels)
