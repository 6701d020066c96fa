"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from barledger import jobs
from barledger.oracles import oracle_queries
from tests.compare import assert_same_rows, duckdb_result

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(data_dir, ORACLES[name])
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)
