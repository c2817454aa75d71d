"""Queries joining community members (``people``), graduate programs and status codes.

A member points to a program by ``graduate_program`` (NULL matches nothing; some ids match no
program, and a program id may occur twice) and lists status codes in ``spark_status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.custom import lookup_array
from tessera.operators.joins import (array_membership_join, cartesian,
                                     join_as_pairs, join_on)
from tessera.session import unique_name
from tessera.sources.files import read_table

PERSON = ["person_id", "name", "graduate_program"]
PROGRAM = ["program_id", "degree", "department", "school"]


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graduate_programs")


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spark_statuses")


def _pairs(spark: SparkSession, tables_dir: str, how: str,
           programs_first: bool = False) -> DataFrame:
    if programs_first:
        joined = join_on(programs(spark, tables_dir), people(spark, tables_dir),
                         ["id"], ["graduate_program"], how)
        g, p = "l", "r"
    else:
        joined = join_on(people(spark, tables_dir), programs(spark, tables_dir),
                         ["graduate_program"], ["id"], how)
        p, g = "l", "r"
    person = [F.col(f"{p}.id").alias("person_id"), F.col(f"{p}.name"),
              F.col(f"{p}.graduate_program")]
    program = [F.col(f"{g}.id").alias("program_id"), F.col(f"{g}.degree"),
               F.col(f"{g}.department"), F.col(f"{g}.school")]
    return joined.select(*(program + person if programs_first else person + program))


PAIR_COLUMNS_SQL = ("p.id AS person_id, p.name, p.graduate_program, g.id AS program_id, "
                    "g.degree, g.department, g.school")


def people_programs_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "inner")


PEOPLE_PROGRAMS_INNER_SQL = f"""
SELECT {PAIR_COLUMNS_SQL} FROM people p JOIN graduate_programs g ON p.graduate_program = g.id
"""


def people_programs_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "full")


PEOPLE_PROGRAMS_FULL_OUTER_SQL = f"""
SELECT {PAIR_COLUMNS_SQL} FROM people p FULL OUTER JOIN graduate_programs g
ON p.graduate_program = g.id
"""


def programs_people_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "left", programs_first=True)


PROGRAMS_PEOPLE_LEFT_SQL = """
SELECT g.id AS program_id, g.degree, g.department, g.school, p.id AS person_id, p.name,
       p.graduate_program
FROM graduate_programs g LEFT JOIN people p ON p.graduate_program = g.id
"""


def people_programs_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "right")


PEOPLE_PROGRAMS_RIGHT_SQL = f"""
SELECT {PAIR_COLUMNS_SQL} FROM people p RIGHT JOIN graduate_programs g ON p.graduate_program = g.id
"""


def programs_with_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, p = programs(spark, tables_dir), people(spark, tables_dir)
    return g.join(p, g["id"] == p["graduate_program"], "left_semi")


PROGRAMS_WITH_PEOPLE_SQL = """
SELECT * FROM graduate_programs g
WHERE EXISTS (SELECT 1 FROM people p WHERE p.graduate_program = g.id)
"""


def programs_without_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, p = programs(spark, tables_dir), people(spark, tables_dir)
    return g.join(p, g["id"] == p["graduate_program"], "left_anti")


PROGRAMS_WITHOUT_PEOPLE_SQL = """
SELECT * FROM graduate_programs g
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.graduate_program = g.id)
"""


def programs_statuses_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, s = programs(spark, tables_dir), statuses(spark, tables_dir)
    return cartesian(g, s.withColumnRenamed("id", "status_id")).select(
        F.col("id").alias("program_id"), "degree", "department", "school", "status_id", "status")


PROGRAMS_STATUSES_CROSS_SQL = """
SELECT g.id AS program_id, g.degree, g.department, g.school, s.id AS status_id, s.status
FROM graduate_programs g CROSS JOIN spark_statuses s
"""


def people_statuses_array_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = statuses(spark, tables_dir).withColumnRenamed("id", "status_id")
    joined = array_membership_join(people(spark, tables_dir), "spark_status", s, "status_id")
    return joined.select(F.col("id").alias("person_id"), "name", "status_id", "status")


PEOPLE_STATUSES_ARRAY_JOIN_SQL = """
SELECT p.id AS person_id, p.name, s.id AS status_id, s.status
FROM people p JOIN spark_statuses s ON list_contains(p.spark_status, s.id)
"""


def using_key_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Members and programs renamed so that ``graduate_program`` is their only shared name."""
    p = people(spark, tables_dir).withColumnRenamed("id", "person_id").drop("spark_status")
    g = programs(spark, tables_dir).withColumnRenamed("id", "graduate_program")
    return p, g


USING_KEY_COLUMNS = ["graduate_program", "person_id", "name", "degree", "department", "school"]


def people_programs_using_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join on the shared name ``graduate_program``, keeping one copy of the key.  The natural
    join and the expression join with the copy dropped (``operators.joins.natural_join`` and
    ``join_dropping_copy``) give the same rows."""
    p, g = using_key_inputs(spark, tables_dir)
    return p.join(g, "graduate_program").select(*USING_KEY_COLUMNS)


PEOPLE_PROGRAMS_USING_KEY_SQL = """
SELECT g.id AS graduate_program, p.id AS person_id, p.name, g.degree, g.department, g.school
FROM people p JOIN graduate_programs g ON p.graduate_program = g.id
"""


def people_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status names of each member's codes from the small status dictionary, shipped whole
    to every task (no shuffle of the members)."""
    out = lookup_array(people(spark, tables_dir), "spark_status", statuses(spark, tables_dir),
                       "id", "status", name="status_names")
    return out.select(F.col("id").alias("person_id"), "name", "status_names")


PEOPLE_STATUS_LOOKUP_SQL = """
WITH e AS (SELECT p.id, unnest(p.spark_status) AS x, generate_subscripts(p.spark_status, 1) AS i
           FROM people p),
m AS (SELECT e.id, list(s.status ORDER BY e.i) AS names
      FROM e LEFT JOIN spark_statuses s ON s.id = e.x GROUP BY e.id)
SELECT p.id AS person_id, p.name,
       CASE WHEN p.spark_status IS NULL THEN NULL ELSE COALESCE(m.names, []) END AS status_names
FROM people p LEFT JOIN m ON m.id = p.id
"""


def people_programs_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_as_pairs(people(spark, tables_dir), programs(spark, tables_dir),
                         ("graduate_program", "id"), "person", "program")


PEOPLE_PROGRAMS_PAIRS_SQL = """
SELECT struct_pack(id := p.id, name := p.name, graduate_program := p.graduate_program,
                   spark_status := p.spark_status) AS person,
       struct_pack(id := g.id, degree := g.degree, department := g.department,
                   school := g.school) AS program
FROM people p JOIN graduate_programs g ON p.graduate_program = g.id
"""


def _views(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    pv, gv = unique_name("people"), unique_name("programs")
    people(spark, tables_dir).createOrReplaceTempView(pv)
    programs(spark, tables_dir).createOrReplaceTempView(gv)
    return pv, gv


def people_in_program_subquery(spark: SparkSession, tables_dir: str,
                               degree: str = "Ph.D.") -> DataFrame:
    """Members whose program id is in an uncorrelated subquery (planned as a semi join)."""
    pv, gv = _views(spark, tables_dir)
    return spark.sql(f"SELECT * FROM {pv} WHERE graduate_program IN "
                     f"(SELECT id FROM {gv} WHERE degree = :degree)", args={"degree": degree})


PEOPLE_IN_PROGRAM_SUBQUERY_SQL = """
SELECT * FROM people
WHERE graduate_program IN (SELECT id FROM graduate_programs WHERE degree = 'Ph.D.')
"""


def people_exists_subquery(spark: SparkSession, tables_dir: str,
                           department: str = "Statistics") -> DataFrame:
    """Members with a matching program row in ``department``, by a correlated EXISTS that
    Catalyst decorrelates into a semi join."""
    pv, gv = _views(spark, tables_dir)
    return spark.sql(f"SELECT * FROM {pv} p WHERE EXISTS (SELECT 1 FROM {gv} g "
                     f"WHERE g.id = p.graduate_program AND g.department = :dept)",
                     args={"dept": department})


PEOPLE_EXISTS_SUBQUERY_SQL = """
SELECT * FROM people p WHERE EXISTS (SELECT 1 FROM graduate_programs g
  WHERE g.id = p.graduate_program AND g.department = 'Statistics')
"""
