import pytest

from tessera.plans import exam
from tests.oracle import assert_matches

CASES = [
    (exam.exam_factor_report, exam.EXAM_FACTOR_REPORT_SQL),
    (exam.exam_level_stats, exam.EXAM_LEVEL_STATS_SQL),
    (exam.exam_cube_report, exam.EXAM_CUBE_SQL),
    (exam.exam_cube_checkpoint, exam.EXAM_CUBE_SQL),
    (exam.exam_cube_marginals, exam.EXAM_MARGINAL_MEANS_SQL),
    (exam.exam_cube_cached_reuse, exam.EXAM_MARGINAL_MEANS_SQL),
    (exam.exam_marginal_reports, exam.EXAM_MARGINAL_MEANS_SQL),
    (exam.exam_cube_lookup, exam.EXAM_CUBE_LOOKUP_SQL),
    (exam.exam_reconcile_results, exam.EXAM_RECONCILE_RESULTS_SQL),
    (exam.exam_profile_describe, exam.EXAM_PROFILE_DESCRIBE_SQL),
    (exam.exam_profile_missing, exam.EXAM_PROFILE_MISSING_SQL),
    (exam.exam_profile_levels, exam.EXAM_PROFILE_LEVELS_SQL),
    (exam.exam_two_level_moments, exam.EXAM_TWO_LEVEL_MOMENTS_SQL),
    (exam.exam_mean_of_cell_means, exam.EXAM_MEAN_OF_CELL_MEANS_SQL),
    (exam.exam_csv_roundtrip, exam.EXAM_SCORES_SQL),
    (exam.exam_orc_roundtrip, exam.EXAM_SCORES_SQL),
    (exam.exam_table_insert, exam.EXAM_SCORES_SQL),
    (exam.exam_rank_in_cell, exam.EXAM_RANK_IN_CELL_SQL),
    (exam.exam_row_number_in_cell, exam.EXAM_ROW_NUMBER_IN_CELL_SQL),
    (exam.exam_cell_stats_join_back, exam.EXAM_CELL_STATS_JOIN_BACK_SQL),
    (exam.exam_score_cubed_udf, exam.EXAM_SCORE_CUBED_UDF_SQL),
    (exam.exam_score_pivot, exam.EXAM_SCORE_PIVOT_SQL),
    (exam.exam_score_correlations, exam.EXAM_SCORE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)
