"""Operators on small hand-made rows with the awkward cases spelled out."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tessera.operators import factors as fx
from tessera.operators.custom import lookup_array, salted_aggregate, two_level_moments
from tessera.operators.features import weekday_pipeline
from tessera.operators.joins import array_membership_join
from tessera.operators.profile import describe, missing_counts

SCHEMA = T.StructType([T.StructField("g", T.StringType()), T.StructField("x", T.IntegerType())])


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_lower_median_is_numeric_not_text(spark):
    df = frame(spark, [("a", 9), ("a", 20), ("a", 100)])
    assert one(fx.cell_stats(df, ["g"], "x"))["median"] == 20


def test_even_count_lower_and_interpolated(spark):
    df = frame(spark, [("a", v) for v in (1, 2, 3, 10)])
    assert one(fx.cell_stats(df, ["g"], "x"))["median"] == 2
    assert one(fx.cell_stats(df, ["g"], "x", median="interpolated"))["median"] == 2.5


def test_ties_give_one_row(spark):
    df = frame(spark, [("a", v) for v in (5, 5, 5, 9)])
    assert one(fx.cell_stats(df, ["g"], "x"))["median"] == 5


def test_one_row_variances(spark):
    df = frame(spark, [("a", 7)])
    assert one(fx.cell_stats(df, ["g"], "x"))["variance"] == 0.0
    assert one(fx.cell_stats(df, ["g"], "x", ddof=1))["variance"] is None
    assert one(fx.cell_stats(df, ["g"], "x", ddof=1, singleton_variance=0.0))["variance"] == 0.0


def test_all_null_cell_has_zero_n(spark):
    df = frame(spark, [("a", None), ("a", None)])
    r = one(fx.cell_stats(df, ["g"], "x"))
    assert (r["n"], r["mean"], r["median"], r["variance"]) == (0, None, None, None)


def test_real_all_and_null_levels_are_not_subtotals(spark):
    df = frame(spark, [("ALL", 1), (None, 3), ("b", 5)])
    cube = fx.cube_stats(df, ["g"], "x")
    rows = {(r["g"], r["grouping_id"]): r["n"] for r in cube.collect()}
    assert rows == {("ALL", 0): 1, (None, 0): 1, ("b", 0): 1, ("ALL", 1): 3}
    assert one(fx.cube_lookup(cube, ["g"], {"g": None}))["n"] == 1
    assert one(fx.cube_lookup(cube, ["g"], {"g": "ALL"}))["grouping_id"] == 0


def test_shared_level_gives_two_rows(spark):
    schema = T.StructType([T.StructField("f1", T.StringType()), T.StructField("f2", T.StringType()),
                           T.StructField("x", T.IntegerType())])
    df = frame(spark, [("yes", "yes", 1), ("no", "yes", 3)], schema)
    out = {(r["factor"], r["level"]): r["n"] for r in fx.level_stats(df, ["f1", "f2"], "x").collect()}
    assert out == {("f1", "yes"): 1, ("f1", "no"): 1, ("f2", "yes"): 2}


def test_marginal_mean_and_mean_of_cells_differ(spark):
    schema = T.StructType([T.StructField("f", T.StringType()), T.StructField("c", T.StringType()),
                           T.StructField("x", T.IntegerType())])
    df = frame(spark, [("L", "c1", 0), ("L", "c1", 0), ("L", "c1", 0), ("L", "c2", 8)], schema)
    marg = {(r["factor"], r["level"]): r["mean"]
            for r in fx.marginal_means(df, ["f", "c"], "x").collect()}
    cells = fx.cell_stats(df, ["f", "c"], "x")
    mom = {(r["factor"], r["level"]): r["mean_of_means"]
           for r in fx.mean_of_cell_means(cells, ["f", "c"]).collect()}
    assert marg[("f", "L")] == 2.0 and mom[("f", "L")] == 4.0


def test_cube_marginals_equal_level_stats(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("x", T.IntegerType())])
    df = frame(spark, [("p", None, 1), ("p", "q", 2), (None, "q", None), ("r", "q", 7)], schema)
    cube = fx.cube_stats(df, ["a", "b"], "x", ddof=0)
    from_cube = fx.cube_marginals(cube, ["a", "b"], keep=("n", "mean", "variance"))
    direct = fx.level_stats(df, ["a", "b"], "x")
    assert sorted(from_cube.collect(), key=repr) == sorted(direct.collect(), key=repr)


def test_missing_counts_nan_only_for_floats(spark):
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("d", T.DoubleType())])
    df = frame(spark, [(None, 1.0), ("NaN", None), ("", float("nan"))], schema)
    r = one(missing_counts(df))
    assert (r["t"], r["d"]) == (1, 2)


def test_awkward_names_match_plain_names(spark):
    schema = T.StructType([T.StructField("race/eth nic.ity`", T.StringType()),
                           T.StructField("math score", T.IntegerType())])
    df = frame(spark, [('gr"oup A', 1), ("group 'B'", 3), ('gr"oup A', 5)], schema)
    plain = df.toDF("g", "x")
    got = sorted((r[2], r[3]) for r in fx.level_stats(df, df.columns[:1], "math score").collect())
    want = sorted((r[2], r[3]) for r in fx.level_stats(plain, ["g"], "x").collect())
    assert got == want
    assert {r["column_name"] for r in describe(df).collect()} == set(df.columns)


def test_array_join_counts_each_code_once(spark):
    left = spark.createDataFrame([(1, [1, 1, 2]), (2, []), (3, None), (4, [None, 9])],
                                 "id long, codes array<long>")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "code long, name string")
    out = array_membership_join(left, "codes", right, "code")
    assert sorted((r["id"], r["code"]) for r in out.collect()) == [(1, 1), (1, 2)]


def test_lookup_keeps_order_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, [2, 9, 2, None]), (2, []), (3, None)],
                                 "id long, codes array<long>")
    right = spark.createDataFrame([(2, "two")], "code long, name string")
    out = {r["id"]: r["names"] for r in
           lookup_array(left, "codes", right, "code", "name", name="names").collect()}
    assert out == {1: ["two", None, "two", None], 2: [], 3: None}


def test_salted_aggregate_equals_plain(spark):
    rows = [("hot", i) for i in range(500)] + [(None, 3), ("c", 4)]
    df = frame(spark, rows)
    salted = salted_aggregate(df, "g", {"s": (F.sum("x"), lambda n: F.sum(n)),
                                        "n": (F.count("*"), lambda n: F.sum(n))}, salts=8)
    plain = df.groupBy("g").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_two_level_moments_do_not_depend_on_shards(spark):
    df = frame(spark, [("a", v) for v in range(100)] + [("a", None)])
    a = one(two_level_moments(df.repartition(1), ["x"]))
    b = one(two_level_moments(df.repartition(13), ["x"]))
    assert a == b
    assert a["n"] == 100 and a["mean"] == 49.5
    assert math.isclose(a["var_pop"], 833.25) and math.isclose(a["var_samp"], 833.25 * 100 / 99)


def test_unseen_weekday_codes_as_zeros(spark):
    train = spark.createDataFrame([("Monday", 1.0), ("Monday", 2.0), ("Tuesday", 3.0)],
                                  "day_of_week string, v double")
    test = spark.createDataFrame([("Sunday", 4.0), ("Tuesday", 5.0)], "day_of_week string, v double")
    model = weekday_pipeline(["v"]).fit(train)
    out = {r["day_of_week"]: (r["day_of_week_index"], list(r["__features"].toArray()))
           for r in model.transform(test).collect()}
    assert out["Sunday"] == (2.0, [4.0, 0.0, 0.0])
    assert out["Tuesday"] == (1.0, [5.0, 0.0, 1.0])


def test_reconcile_counts(spark):
    a = spark.createDataFrame([("f", "x", 1.0000001), ("f", None, 2.0)], "a string, b string, m double")
    b = spark.createDataFrame([("f", "x", 1.0), ("g", "y", 3.0), ("g", "y", 3.0)],
                              "a string, b string, m double")
    r = one(fx.reconcile(a, b, round_cols=("m",), digits=6))
    assert (r["n_left"], r["n_right"], r["n_common"]) == (2, 3, 1)


def test_three_way_split_follows_weights(spark):
    from tessera.operators.sampling import label_random_split
    df = spark.range(20000)
    out = label_random_split(df, [0.2, 0.3, 0.5], seed=5)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sum(counts.values()) == 20000
    for part, weight in enumerate([0.2, 0.3, 0.5]):
        sd = (20000 * weight * (1 - weight)) ** 0.5
        assert abs(counts[part] - 20000 * weight) <= 5 * sd


def test_grouping_sets_are_the_matching_cube_rows(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("x", T.IntegerType())])
    df = frame(spark, [("p", None, 1), ("p", "q", 2), (None, "q", None), ("r", "q", 7),
                       ("r", "q", 9)], schema)
    cube = fx.cube_stats(df, ["a", "b"], "x")
    sets = fx.grouping_sets_stats(df, ["a", "b"], [["a"], ["b"], []], "x")
    want = cube.where(F.col("grouping_id").isin(1, 2, 3))
    assert sorted(sets.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_cube_over_many_factors(spark):
    from tessera.operators.factors import cube_stats
    names = [f"f{i}" for i in range(11)]
    df = spark.createDataFrame([tuple("a" * 11) + (1,)] * 3, ", ".join(f"{n} string" for n in names)
                               + ", x int")
    cube = cube_stats(df, names, "x")
    assert cube.count() == 2 ** 11 and cube.where("n != 3").isEmpty()


def test_exact_stratified_counts_use_exact_arithmetic(spark):
    from tessera.operators.sampling import exact_stratified_sample
    df = spark.createDataFrame([("k", i) for i in range(30)] + [("j", i) for i in range(7)],
                               "g string, x int")
    out = exact_stratified_sample(df, "g", 0.1, seed=1)
    counts = {r["g"]: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"k": 3, "j": 1}


def test_two_level_moments_of_doubles_match_one_pass(spark):
    rows = [(float(i) * 0.37 + (i % 7), None if i % 11 == 0 else i * 1.5) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(9)
    got = {r["score"]: r for r in two_level_moments(df, ["a", "b"]).collect()}
    for c in ["a", "b"]:
        want = one(df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"),
                          F.var_pop(c).alias("vp"), F.var_samp(c).alias("vs")))
        assert got[c]["n"] == want["n"]
        assert math.isclose(got[c]["mean"], want["mean"], rel_tol=1e-12)
        assert math.isclose(got[c]["var_pop"], want["vp"], rel_tol=1e-9)
        assert math.isclose(got[c]["var_samp"], want["vs"], rel_tol=1e-9)


def test_lookup_refuses_repeated_keys(spark):
    import pytest
    left = spark.createDataFrame([(1, [2])], "id long, codes array<long>")
    right = spark.createDataFrame([(2, "two"), (2, "deux")], "code long, name string")
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        lookup_array(left, "codes", right, "code", "name", name="names").collect()


def test_level_stats_of_wide_integers(spark):
    from tessera.operators.factors import level_stats
    df = spark.createDataFrame([("a", 2_000_000_000)] * 3, "f string, x int")
    row = level_stats(df, ["f"], "x").first().asDict()
    assert 2_000_000_000.0 in row.values() and 0.0 in row.values()


def test_describe_writes_extreme_floats_in_full(spark):
    values = [[1e25, -1e-20, 12345678.25], [float("nan"), -0.0, 1.5e7]]
    rows = {r["column_name"]: r for r in
            describe(spark.createDataFrame(values, "a double, b double, c double")).collect()}
    assert (rows["a"]["min"], rows["a"]["max"]) == ("1" + "0" * 25, "NaN")
    assert (rows["b"]["min"], rows["b"]["max"]) == ("-0." + "0" * 19 + "1", "0")
    assert (rows["c"]["min"], rows["c"]["max"]) == ("12345678.25", "15000000")
