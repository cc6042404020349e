import pytest

from tessera.plans import matches, staff
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_semi_plus_anti_is_all_employees(spark, tables):
    src = table_dir(tables)
    semi = staff.staff_semi_join(spark, src)
    anti = staff.staff_anti_join(spark, src)
    assert_same_bag(semi.union(anti), duck_rows(src, "SELECT * FROM employees"))


def test_join_edge_keys(spark):
    # Made-up staff rows: padded, unknown, non-numeric and NULL department texts.
    emps = spark.createDataFrame(
        [(1, "a", -1, "2000", " 10 ", "F", 1), (2, "b", 1, "2001", "130", "M", 2),
         (3, "c", 1, None, "x10", None, -1), (4, "d", 9, "2003", None, "M", 3),
         (4, "d", 9, "2003", None, "M", 3), (5, "e", None, "2004", "10", "F", 4)],
        "emp_id long, name string, superior_emp_id long, year_joined string, "
        "emp_dept_id string, gender string, salary int",
    )
    depts = spark.createDataFrame([("Eng", 10), ("Ops", 20)], "dept_name string, dept_id int")
    inner = staff.join_departments(emps, depts, "inner").collect()
    assert sorted(r.emp_id for r in inner) == [1, 5]
    assert staff.join_departments(emps, depts, "left").count() == 6
    assert staff.join_departments(emps, depts, "right").count() == 3
    assert staff.join_departments(emps, depts, "full").count() == 7
    assert sorted(r.emp_id for r in staff.join_departments(emps, depts, "left_anti").collect()) == [2, 3, 4, 4]
    managers = {(r.emp_id, r.superior_name) for r in staff.with_managers(emps).collect()}
    assert managers == {(2, "a"), (3, "a")}


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "left_semi", "left_anti"])
def test_broadcast_and_shuffle_forms_agree(spark, how):
    src = table_dir("odd")
    emps = spark.read.parquet(f"{src}/employees.parquet")
    depts = spark.read.parquet(f"{src}/departments.parquet")
    small = staff.join_departments(emps, depts, how)
    shuffled = staff.join_departments(emps, depts, how, max_lookup_rows=1)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert_same_bag(small, [tuple(r) for r in shuffled.collect()])
