"""Operators against brute-force pandas versions on random rows with NULLs and repeats."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import factors as fx
from tessera.plans import people
from tessera.sources.files import read_table

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "ALL", None]),
                          st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "f string, g string, v int"


def key(v):
    return (v is None, v)


@SETTINGS
@given(rows=ROWS)
def test_cube_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    cube = {(r["f"], r["g"], r["grouping_id"]): (r["n"], r["mean"])
            for r in fx.cube_stats(df, ["f", "g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["f", "g", "v"], dtype=object)
    want = {}
    for gid in range(4):
        keys = [c for i, c in enumerate(["f", "g"]) if not gid & (2 >> i)]
        groups = pdf.groupby(keys, dropna=False) if keys else [((), pdf)]
        for k, part in groups:
            k = k if isinstance(k, tuple) else (k,)
            vals = dict(zip(keys, k))
            label = tuple("ALL" if c not in vals else (None if pd.isna(vals[c]) else vals[c])
                          for c in ["f", "g"])
            nums = [x for x in part["v"] if x is not None and not pd.isna(x)]
            want[(*label, gid)] = (len(nums), sum(nums) / len(nums) if nums else None)
    assert cube == want


def test_semi_plus_anti_restores_programs(spark, odd):
    programs = read_table(spark, odd, "graduate_programs")
    both = people.programs_with_people(spark, odd).union(people.programs_without_people(spark, odd))
    assert sorted(both.collect(), key=repr) == sorted(programs.collect(), key=repr)


def test_level_stats_do_not_depend_on_partitioning(spark, odd):
    df = read_table(spark, odd, "exam_scores")
    a = fx.level_stats(df.repartition(1), ["gender", "lunch"], "math_score").collect()
    b = fx.level_stats(df.repartition(17), ["gender", "lunch"], "math_score").collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


@SETTINGS
@given(rows=ROWS, fraction=st.sampled_from([0.1, 0.25, 0.5, 0.9]), seed=st.integers(0, 99))
def test_stratified_sample_counts_match_brute_force(spark, rows, fraction, seed):
    import math
    from fractions import Fraction

    from tessera.operators.sampling import exact_stratified_sample
    df = spark.createDataFrame(rows, SCHEMA)
    out = exact_stratified_sample(df, "f", fraction, seed).collect()
    got = {}
    for r in out:
        got[r["f"]] = got.get(r["f"], 0) + 1
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    want = {k: math.ceil(Fraction(repr(fraction)) * m) for k, m in sizes.items()}
    assert got == {k: v for k, v in want.items() if v}
    remaining = list(rows)
    for r in out:
        remaining.remove((r["f"], r["g"], r["v"]))
