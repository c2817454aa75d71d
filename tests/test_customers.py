"""Customer behaviour: queries against SQL, and what SQL can't state by its laws."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import baskets
from tessera.operators.baskets import companions
from tessera.operators.effects import adjusted_effects
from tessera.operators.forecasts import smoothed
from tessera.operators.repeat_buyers import repeat_buyers
from tessera.operators.segments import segment
from tessera.plans import customers, exam, route
from tests.oracle import assert_matches

CASES = [
    (customers.retail_bought_together, customers.RETAIL_BOUGHT_TOGETHER_SQL),
    (customers.retail_cohort_retention, customers.RETAIL_COHORT_RETENTION_SQL),
    (customers.retail_recommendations, customers.RETAIL_RECOMMENDATIONS_SQL),
    (customers.retail_demand_forecast, customers.RETAIL_DEMAND_FORECAST_SQL),
    (exam.exam_factor_importance, exam.EXAM_FACTOR_IMPORTANCE_SQL),
    (route.route_yearly_changes, route.ROUTE_YEARLY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)


def test_returns_and_their_rates(spark, odd):
    returns = customers.invoice_returns_matched(spark, odd, "return_rates_of_test")
    assert_matches(returns, odd, customers.INVOICE_RETURNS_MATCHED_SQL)
    assert_matches(spark.table("return_rates_of_test"), odd, customers.RETURN_RATES_SQL)
    spark.sql("DROP TABLE return_rates_of_test")


def test_large_basket_pairs_every_two_items(spark):
    baskets = spark.range(200).select(F.lit("big").alias("basket"), F.format_string("%03d", "id").alias("item"))
    others = spark.createDataFrame([("small", "x"), ("small", "y"), ("one", "x")], baskets.schema)
    found = companions(baskets.union(others), "basket", "item", most=1000)
    counts = {row.item: row["count"] for row in found.groupBy("item").count().collect()}
    assert counts == {f"{n:03}": 199 for n in range(200)} | {"x": 1, "y": 1}


def test_tasks_count_pairs_of_many_baskets_at_a_time(monkeypatch):
    rng = np.random.default_rng(1)
    rows = [sorted(rng.choice(list("abcdefghijkl"), size, replace=False).tolist()) for size in rng.integers(0, 9, 300)]
    splits = [int(rng.integers(0, max(len(row), 1))) for row in rows]
    expected = Counter(pair for row, split in zip(rows, splits) for pair in
                       (product(row[:split], row[split:]) if split else combinations(row, 2)))
    batches = [pa.RecordBatch.from_pydict({"items": pa.array(rows[n:n + 50], pa.list_(pa.string())),
                                           "split": pa.array(splits[n:n + 50], pa.int64())})
               for n in range(0, 300, 50)]
    assert sum(batch.num_rows for batch in baskets._count_pairs(iter(batches))) == len(expected)
    monkeypatch.setattr(baskets, "LISTED", 40)
    monkeypatch.setattr(baskets, "HELD", 30)
    found = Counter()
    for batch in baskets._count_pairs(iter(batches)):
        for row in batch.to_pylist():
            found[row["a"], row["b"]] += row["n"]
    assert found == expected


def test_tasks_pass_on_a_row_for_each_first_item():
    rows = [[1, 2, 3], [2, 3], [1, 3], [2, 3, 4]]
    batch = pa.RecordBatch.from_pydict({"items": pa.array(rows, pa.list_(pa.int32())),
                                        "split": pa.array([0] * 4, pa.int64())})
    found = [row for part in baskets._list_by_first(iter([batch])) for row in part.to_pylist()]
    assert {row["a"]: {other["b"]: other["n"] for other in row["others"]} for row in found} == {
        1: {2: 1, 3: 2}, 2: {3: 3, 4: 1}, 3: {4: 1}}
    assert len(found) == 3


def test_baskets_of_several_blocks_pair_every_two_items(spark):
    rows = spark.range(600).select(F.lit("big").alias("basket"), F.format_string("%03d", "id").alias("item"))
    pairs = baskets.pair_counts(baskets.filled_baskets(rows.union(rows), "basket", "item"))
    assert pairs.where("a < b AND n_together = 1").distinct().count() == pairs.count() == 600 * 599 // 2


def test_forecast_of_large_values(spark):
    series = spark.createDataFrame([([0, 10**7, 0, 10**7],), ([10**9, 10**9],)], "units array<bigint>")
    found = sorted((row.smoothing, round(row.forecast, 3)) for row in smoothed(series, "units").collect())
    assert found == [(0.1, 1e9), (0.3, 4470000.0)]


def check_laws(table, effects, factors, target):
    """Effects balance within factors, and no level has a surplus left."""
    effect = {(row.factor, row.level): row.effect for row in effects}
    scores = np.array([row[target] for row in table], float)
    levels = [[(name, row[name]) for name in factors] for row in table]
    expected = scores.mean() + np.array([sum(map(effect.get, own)) for own in levels])
    for name in factors:
        assert abs(sum(row.n * row.effect for row in effects if row.factor == name)) < 1e-6 * len(table)
    for level in effect:
        inside = np.array([level in own for own in levels])
        assert abs((scores - expected)[inside].sum()) < 1e-6 * len(table)


def test_adjusted_effects_keep_their_laws(spark, odd):
    effects = exam.exam_adjusted_effects(spark, odd).collect()
    table = exam.exams(spark, odd).where("math_score IS NOT NULL").collect()
    check_laws(table, effects, exam.FACTORS, exam.TARGET)
    means = {(row.factor, row.level): (row.n, round(row["mean"], 9)) for row in effects}
    assert means == {(row.factor, row.level): (row.n, round(row["mean"], 9)) for row in
                     exam.exam_level_stats(spark, odd).where("n > 0").collect()}


def test_adjusted_effects_of_factors_that_overlap(spark):
    rows = [("a", "x", None, 3), ("a", "x", "q", 5), ("b", "y", "q", 9), ("b", "y", "q", None), ("b", "y", None, 8)]
    table = spark.createDataFrame(rows, "f string, g string, h string, score int")
    check_laws(table.where("score IS NOT NULL").collect(),
               adjusted_effects(table, ["f", "g", "h"], "score").collect(), ["f", "g", "h"], "score")
    assert adjusted_effects(table.limit(0), ["f", "g"], "score").count() == 0
    with pytest.raises(ValueError, match="levels"):
        adjusted_effects(table, ["f", "g"], "score", most_levels=3)


def nearer_elsewhere(rows, names):
    """The share of rows that lie nearer to another segment's mean than to their own."""
    points = np.array([[row[name] for name in names] for row in rows])
    own = np.array([row.segment for row in rows])
    centres = np.array([points[own == number].mean(axis=0) for number in range(own.max() + 1)])
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    return (distance.min(axis=1) < distance[np.arange(len(rows)), own] - 1e-12).mean()


def test_customer_segments(spark, odd):
    found = customers.retail_customer_segments(spark, odd)
    assert_matches(found.drop("segment"), odd, customers.CUSTOMER_SCORES_SQL)
    rows = found.collect()
    assert {row.segment for row in rows} == set(range(5))
    assert nearer_elsewhere(rows, ["recency_score", "frequency_score", "spend_score"]) <= 0.01


def test_few_different_rows_make_few_segments(spark):
    rows = spark.createDataFrame([(0.0, 0.0)] * 50 + [(1.0, 0.0)] + [(0.0, 1.0)] * 3, "x double, y double")
    assert {row.segment for row in segment(rows, ["x", "y"], 3).collect()} == {0, 1, 2}
    assert {row.segment for row in segment(rows, ["x", "y"], 5).collect()} == {0, 1, 2}
    assert segment(rows.limit(0), ["x", "y"]).count() == 0


def test_repeat_buyers(spark, sf001):
    found = customers.retail_repeat_buyers(spark, sf001)
    assert_matches(found.drop("probability"), sf001, customers.BOUGHT_AGAIN_SQL)
    rows = found.collect()
    share = sum(row.bought_again for row in rows) / len(rows)
    squares = [(row.probability - row.bought_again) ** 2 for row in rows]
    assert sum(squares) / len(rows) <= 0.8 * share * (1 - share)


def test_repeat_buyers_do_not_depend_on_later_sales(spark):
    day = datetime(2020, 1, 1)
    sales = [(n % 40, f"i{n}", day + timedelta(days=(n * n) % (90 if n % 4 else 25))) for n in range(120)]
    later = [(n, f"later{n}", day + timedelta(days=65)) for n in range(0, 40, 3)]

    def judged(rows):
        table = spark.createDataFrame(rows, "c int, i string, t timestamp_ntz")
        return {row.c: (row.probability, row.again) for row in repeat_buyers(
            table, "c", "i", "t", day + timedelta(days=60), timedelta(days=30)).collect()}

    past = [row for row in sales if row[2] < day + timedelta(days=60)]
    before, after = judged(past), judged(past + later)
    assert {c: round(p, 9) for c, (p, _) in before.items()} == {c: round(p, 9) for c, (p, _) in after.items()}
    assert not any(again for _, again in before.values()) and any(again for _, again in after.values())
    assert judged([(1, "a", day + timedelta(days=50)), (None, "b", day)]) == {1: (0.5, False)}
    assert judged([]) == {}
