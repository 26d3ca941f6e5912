"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillwise.plans import jobs, reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected, cols = duckdb_rows(sf001, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = str(data_root / "odd")
    df = getattr(jobs, name)(spark, odd)
    expected, _ = duckdb_rows(odd, reference_sql(name))
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)
