import pytest

from tessera.plans import people, route
from tests.oracle import assert_matches

CASES = [
    (route.route_nested_struct, route.ROUTE_NESTED_STRUCT_SQL),
    (route.route_year_count_map, route.ROUTE_YEAR_COUNT_MAP_SQL),
    (route.route_top_destinations, route.ROUTE_TOP_DESTINATIONS_SQL),
    (route.route_sql_over_view, route.ROUTE_SQL_OVER_VIEW_SQL),
    (route.route_table_ctas, route.ROUTE_TRIPLES_SQL),
    (route.route_insert_partition, route.ROUTE_INSERT_PARTITION_SQL),
    (route.route_view_scopes, route.ROUTE_VIEW_SCOPES_SQL),
    (route.route_database_tables, route.ROUTE_DATABASE_TABLES_SQL),
    (route.route_scalar_subquery, route.ROUTE_SCALAR_SUBQUERY_SQL),
    (route.route_sort_multi_key, route.ROUTE_SORT_MULTI_KEY_SQL),
    (route.route_sort_nulls, route.ROUTE_SORT_NULLS_SQL),
    (route.route_first_rows, route.ROUTE_FIRST_ROWS_SQL),
    (route.route_global_totals, route.ROUTE_GLOBAL_TOTALS_SQL),
    (route.route_union_new_rows, route.ROUTE_UNION_NEW_ROWS_SQL),
    (route.route_domestic_share, route.ROUTE_DOMESTIC_SHARE_SQL),
    (route.route_table_partitioned, route.ROUTE_SQL_OVER_VIEW_SQL),
    (people.people_programs_inner, people.PEOPLE_PROGRAMS_INNER_SQL),
    (people.people_programs_full_outer, people.PEOPLE_PROGRAMS_FULL_OUTER_SQL),
    (people.programs_people_left, people.PROGRAMS_PEOPLE_LEFT_SQL),
    (people.people_programs_right, people.PEOPLE_PROGRAMS_RIGHT_SQL),
    (people.programs_with_people, people.PROGRAMS_WITH_PEOPLE_SQL),
    (people.programs_without_people, people.PROGRAMS_WITHOUT_PEOPLE_SQL),
    (people.programs_statuses_cross, people.PROGRAMS_STATUSES_CROSS_SQL),
    (people.people_statuses_array_join, people.PEOPLE_STATUSES_ARRAY_JOIN_SQL),
    (people.people_programs_using_key, people.PEOPLE_PROGRAMS_USING_KEY_SQL),
    (people.people_status_lookup, people.PEOPLE_STATUS_LOOKUP_SQL),
    (people.people_programs_pairs, people.PEOPLE_PROGRAMS_PAIRS_SQL),
    (people.people_in_program_subquery, people.PEOPLE_IN_PROGRAM_SUBQUERY_SQL),
    (people.people_exists_subquery, people.PEOPLE_EXISTS_SUBQUERY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)


def test_three_ways_to_resolve_the_key_clash_agree(spark, odd):
    from tessera.operators.joins import join_dropping_copy, natural_join
    from tessera.operators.relational import same_rows
    p, g = people.using_key_inputs(spark, odd)
    cols = people.USING_KEY_COLUMNS
    using = people.people_programs_using_key(spark, odd)
    assert same_rows(using, natural_join(p, g).select(*cols))
    assert same_rows(using, join_dropping_copy(p, g, "graduate_program").select(*cols))
