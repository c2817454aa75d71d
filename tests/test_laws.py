"""Queries without a fixed answer, checked by their laws on the real tables."""

import math

from pyspark.sql import functions as F

from tessera.plans import exam, invoice
from tessera.sources.files import read_table


def test_random_split_is_complete_disjoint_and_weighted(spark, sf001):
    src = read_table(spark, sf001, "exam_scores")
    out = exam.exam_random_split(spark, sf001, seed=7)
    assert sorted(out.drop("split").collect(), key=repr) == sorted(src.collect(), key=repr)
    n = src.count()
    n0 = out.where("split = 0").count()
    assert abs(n0 - 0.25 * n) <= 5 * math.sqrt(0.1875 * n) + 1
    again = exam.exam_random_split(spark, sf001, seed=7)
    assert sorted(out.collect(), key=repr) == sorted(again.collect(), key=repr)


def test_sample_is_sub_multiset_of_expected_size(spark, sf001):
    src = read_table(spark, sf001, "invoice_lines")
    out = invoice.invoice_sample_rows(spark, sf001, fraction=0.1, seed=3)
    n, k = src.count(), out.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9) + 1
    assert out.exceptAll(src).isEmpty()


def test_stratified_sample_takes_exact_share_per_country(spark, odd):
    src = read_table(spark, odd, "invoice_lines")
    out = invoice.invoice_stratified_sample(spark, odd, fraction=0.1, seed=11)
    want = {r["Country"]: math.ceil(0.1 * r["n"])
            for r in src.groupBy("Country").agg(F.count("*").alias("n")).collect()}
    got = {r["Country"]: r["n"] for r in out.groupBy("Country").agg(F.count("*").alias("n")).collect()}
    assert got == want
    assert out.exceptAll(src).isEmpty()


def test_median_approx_rank_error_is_small(spark, sf001):
    src = read_table(spark, sf001, "exam_scores")
    approx = exam.exam_cell_median_approx(spark, sf001)
    cells = exam.FACTORS
    scores = {}
    for r in src.where("math_score IS NOT NULL").collect():
        scores.setdefault(tuple(r[c] for c in cells), []).append(r["math_score"])
    for r in approx.collect():
        values = sorted(scores.get(tuple(r[c] for c in cells), []))
        assert r["n"] == len(values)
        if not values:
            assert r["median_approx"] is None
            continue
        target = (len(values) + 1) // 2
        positions = [i + 1 for i, v in enumerate(values) if v == r["median_approx"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_sample_with_replacement_has_expected_size(spark, sf001):
    from tessera.operators.sampling import sample_rows
    src = read_table(spark, sf001, "invoice_lines")
    out = sample_rows(src, 0.5, seed=9, with_replacement=True)
    n, k = src.count(), out.count()
    assert abs(k - 0.5 * n) <= 5 * math.sqrt(0.5 * n) + 1
    assert out.select(*src.columns).subtract(src).isEmpty()


def test_spark_random_split_is_disjoint_and_complete(spark, sf001):
    from tessera.operators.sampling import random_split
    src = read_table(spark, sf001, "exam_scores").withColumn("rid", F.monotonically_increasing_id())
    src = src.cache()
    a, b = random_split(src, [0.25, 0.75], seed=13)
    ids_a = {r[0] for r in a.select("rid").collect()}
    ids_b = {r[0] for r in b.select("rid").collect()}
    assert not ids_a & ids_b
    assert len(ids_a) + len(ids_b) == src.count()
    src.unpersist()


def test_approximate_stratified_rates(spark, sf001):
    from tessera.operators.sampling import stratified_sample
    src = read_table(spark, sf001, "invoice_lines")
    countries = [r[0] for r in src.select("Country").distinct().collect()]
    out = stratified_sample(src, "Country", {c: 0.2 for c in countries}, seed=4)
    n, k = src.count(), out.count()
    assert abs(k - 0.2 * n) <= 5 * math.sqrt(n * 0.2 * 0.8) + 1


def test_key_hash_sample_matches_sql_and_ignores_layout(spark, odd):
    from tessera.operators.sampling import sample_by_key_hash
    from tests.oracle import assert_matches
    src = read_table(spark, odd, "invoice_lines")
    keys = ["InvoiceNo", "CustomerId"]
    got = sample_by_key_hash(src.repartition(7), keys, 0.1, 42)
    sql = """
    SELECT * FROM invoice_lines
    WHERE CAST(('0x' || substr(md5('42:' || concat_ws('|', COALESCE(CAST(InvoiceNo AS VARCHAR), ''),
          COALESCE(CAST(CustomerId AS VARCHAR), ''))), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
    """
    assert_matches(got, odd, sql)
    n, k = src.count(), got.count()
    assert 0 < k < 0.3 * n
