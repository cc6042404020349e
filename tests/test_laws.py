"""Invariants that tie several results together."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import access_logs as al
from tessera.plans import calls as fc
from tessera.plans import census as cs
from tests.conftest import TABLE_SETS, duck_rows, table_dir


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_age_shares_add_to_100(spark, tables):
    rows = cs.census_age_shares(spark, table_dir(tables)).collect()
    for r in rows:
        shares = [r.BARAJAS_PERCENT, r.CENTRO_PERCENT, r.RETIRO_PERCENT]
        if None not in shares:
            assert abs(sum(shares) - 100) <= 0.02


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_join_back_keeps_every_census_row(spark, tables):
    src = table_dir(tables)
    assert cs.census_total_by_join(spark, src).count() == cs.clean_rows(spark, src).count()


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_status_and_method_counts_sum_to_valid_lines(spark, tables):
    src = table_dir(tables)
    valid = al._parsed(spark, src).where("is_valid").count()
    for job in (al.log_status_counts, al.log_method_counts, al.log_busiest_hours):
        assert job(spark, src).agg(F.sum("count")).first()[0] == valid


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_area_and_zip_counts_sum_to_all_calls(spark, tables):
    src = table_dir(tables)
    total = fc.calls_by_area_and_zip(spark, src).agg(F.sum("count")).first()[0]
    assert total == duck_rows(src, "SELECT count(*) FROM fire_calls")[0][0]
