"""Joins between staff and departments, and the one-level manager self-join.

Inputs: ``employees(emp_id, name, superior_emp_id, year_joined, emp_dept_id, gender, salary)``
and ``departments(dept_name, dept_id)``.

An employee's department key is ``emp_dept_id`` without edge spaces, read as an integer;
NULL or non-integer text matches nothing.  The key is computed once as a typed column so the
join compares integers to integers.  ``departments`` is a small lookup, broadcast after a size
check for every join type (see :func:`join_departments`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import trimmed_int
from tessera.operators.hierarchy import branches
from tessera.operators.joins import fits_broadcast, parent_join
from tessera.sources.readers import read_source

EMPLOYEE_COLUMNS = (
    "emp_id", "name", "superior_emp_id", "year_joined", "emp_dept_id", "gender", "salary",
)


def _keyed(employees: DataFrame) -> DataFrame:
    return employees.withColumn("__dept_key", trimmed_int("emp_dept_id"))


def join_departments(
    employees: DataFrame, departments: DataFrame, how: str, max_lookup_rows: int = 100_000
) -> DataFrame:
    """Employees joined to departments on the typed key with join type ``how``.

    Inner and outer joins return the employee columns then ``dept_name, dept_id``; semi and
    anti joins return only the employee columns.

    When the department list is a small lookup (checked), every join type is built on a
    broadcast of it.  Right and full joins are then the inner (or left) join plus the
    departments that no employee key matches, found against the distinct employee keys, so
    no employee row is shuffled and a department holding most employees cannot overload a
    task.  A large department table falls back to Spark's shuffle joins.
    """
    dept = departments.select("dept_name", "dept_id")
    emp = _keyed(employees)
    if not fits_broadcast(dept, max_lookup_rows):
        joined = emp.join(dept, emp["__dept_key"] == dept["dept_id"], how)
        if how in ("left_semi", "left_anti"):
            return joined.select(*EMPLOYEE_COLUMNS)
        return joined.select(*EMPLOYEE_COLUMNS, "dept_name", "dept_id")
    small = F.broadcast(dept)
    if how in ("left_semi", "left_anti"):
        return emp.join(small, emp["__dept_key"] == small["dept_id"], how).select(*EMPLOYEE_COLUMNS)
    base = "left" if how in ("left", "full") else "inner"
    joined = emp.join(small, emp["__dept_key"] == small["dept_id"], base).select(
        *EMPLOYEE_COLUMNS, "dept_name", "dept_id"
    )
    if how in ("inner", "left"):
        return joined
    keys = emp.where(F.col("__dept_key").isNotNull()).select(
        F.col("__dept_key").alias("dept_id")
    ).distinct()
    unmatched = dept.join(keys, "dept_id", "left_anti").select(
        *[F.lit(None).cast(t).alias(c) for c, t in employees.select(*EMPLOYEE_COLUMNS).dtypes],
        "dept_name",
        "dept_id",
    )
    return joined.unionByName(unmatched)


def with_managers(employees: DataFrame) -> DataFrame:
    """Each employee beside the id and name of their direct manager (one level).

    Employees without a manager (-1 or NULL) or whose manager is absent drop out.
    """
    rows = employees.where(F.col("superior_emp_id") != -1)
    managers = employees.select("emp_id", "name")
    return parent_join(
        rows.select("emp_id", "name", "superior_emp_id"),
        "emp_id",
        "superior_emp_id",
        ["emp_id", "name", "superior_emp_id"],
        {"name": "superior_name"},
        parents=managers,
    )


def reporting_lines(employees: DataFrame) -> DataFrame:
    """Each employee's top manager, level below them and number of people further down.

    Repeated rows of an employee count once.  A manager of -1, or one who is not an employee, is none.
    Employees whose chain of managers runs into a circle have neither top nor level.
    """
    people = employees.groupBy("emp_id").agg(F.min(F.struct("name", "superior_emp_id")).alias("row")).select(
        "emp_id", "row.name", F.when(F.col("row.superior_emp_id") != -1, F.col("row.superior_emp_id")).alias("manager")
    )
    lines = branches(people, "emp_id", "manager").withColumnRenamed("node", "emp_id")
    return people.join(lines, "emp_id").select(
        "emp_id", "name", F.col("top").alias("top_emp_id"), "level", F.col("below").alias("n_below")
    )


# --- jobs over a folder of source tables -----------------------------------------------------


def _join_job(spark: SparkSession, source_dir: str, how: str) -> DataFrame:
    return join_departments(
        read_source(spark, source_dir, "employees"),
        read_source(spark, source_dir, "departments"),
        how,
    )


def staff_inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "inner")


def staff_left_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "left")


def staff_right_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "right")


def staff_full_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "full")


def staff_semi_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "left_semi")


def staff_anti_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _join_job(spark, source_dir, "left_anti")


def staff_manager_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_managers(read_source(spark, source_dir, "employees"))


def staff_reporting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting_lines(read_source(spark, source_dir, "employees"))


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_KEY = (
    "CASE WHEN regexp_full_match(trim(e.emp_dept_id, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(e.emp_dept_id, ' ') AS INTEGER) END"
)
_EMP = "e.emp_id, e.name, e.superior_emp_id, e.year_joined, e.emp_dept_id, e.gender, e.salary"


def _join_sql(how: str) -> str:
    return (
        f"SELECT {_EMP}, d.dept_name, d.dept_id FROM employees e "
        f"{how} JOIN departments d ON {_KEY} = d.dept_id"
    )


INNER_JOIN_SQL = _join_sql("INNER")
LEFT_JOIN_SQL = _join_sql("LEFT")
RIGHT_JOIN_SQL = _join_sql("RIGHT")
FULL_JOIN_SQL = _join_sql("FULL")
SEMI_JOIN_SQL = f"SELECT {_EMP} FROM employees e WHERE {_KEY} IN (SELECT dept_id FROM departments)"
ANTI_JOIN_SQL = (
    f"SELECT {_EMP} FROM employees e WHERE NOT EXISTS "
    f"(SELECT 1 FROM departments d WHERE d.dept_id = {_KEY})"
)
MANAGER_JOIN_SQL = (
    "SELECT e.emp_id, e.name, e.superior_emp_id, m.name AS superior_name "
    "FROM employees e JOIN employees m ON e.superior_emp_id = m.emp_id "
    "WHERE e.superior_emp_id <> -1"
)
REPORTING_LINES_SQL = """
WITH RECURSIVE people AS (
    SELECT emp_id, min(name) AS name, min(superior_emp_id) AS boss FROM employees GROUP BY emp_id
), links AS (
    SELECT p.emp_id, b.emp_id AS boss FROM people p JOIN people b ON p.boss = b.emp_id AND p.boss <> -1
), above AS (
    SELECT emp_id, boss FROM links
    UNION SELECT a.emp_id, l.boss FROM above a JOIN links l ON a.boss = l.emp_id
), endless AS (
    SELECT emp_id FROM above WHERE emp_id = boss
    UNION SELECT emp_id FROM above WHERE boss IN (SELECT emp_id FROM above WHERE emp_id = boss)
), tops AS (
    SELECT emp_id, boss AS top FROM above WHERE boss NOT IN (SELECT emp_id FROM links)
), levels AS (
    SELECT emp_id, count(*) AS level FROM above GROUP BY emp_id
), below AS (
    SELECT boss AS emp_id, count(*) AS n FROM above WHERE boss <> emp_id GROUP BY boss
)
SELECT p.emp_id, p.name, CASE WHEN e.emp_id IS NULL THEN coalesce(t.top, p.emp_id) END,
       CASE WHEN e.emp_id IS NULL THEN coalesce(l.level, 0) END, coalesce(b.n, 0)
FROM people p LEFT JOIN tops t USING (emp_id) LEFT JOIN levels l USING (emp_id)
LEFT JOIN below b USING (emp_id) LEFT JOIN endless e USING (emp_id)
"""
