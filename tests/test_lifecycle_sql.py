"""Lifecycle jobs with reference SQL return exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from promolake.operators import lifecycle_sql
from promolake.plans import runs
from tests.conftest import duck, rows_of, sql_rows

NAMES = sorted(lifecycle_sql.QUERIES)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, request, dataset, name):
    path = request.getfixturevalue(dataset)
    df = getattr(runs, name)(spark, path)
    cols, expected = sql_rows(duck(path), lifecycle_sql.QUERIES[name])
    assert df.columns == cols
    assert rows_of(df) == expected
