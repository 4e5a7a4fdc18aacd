"""Each query against its DuckDB statement, on the small copy of the tables
with nulls, repeated rows and repeated keys, and on sf0.001."""

import pytest

import pitchside.runners as run
from pitchside.plans.check_sql import BY_QUERY

from tests.compare import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    result = spark_rows(getattr(run, name)(spark, path))
    expected = duckdb_rows(path, BY_QUERY[name])
    assert diff(result, expected) is None
