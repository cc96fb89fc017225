"""Every query that has reference SQL gives the same rows in Spark and in DuckDB."""

import os

import pytest

from orderlens.operators import reference_sql
from orderlens.plans import jobs
from orderlens.testing import duckdb_connection, frames_match

NAMES = reference_sql.names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    want = duck.execute(reference_sql.load(name)).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    ok, msg = frames_match(got, want)
    assert ok, f"{name}: {msg}"


# These keep only large groups, so small folders give no rows to compare.
LARGE_GROUPS = [
    "retention_triangle", "retention_summary", "repeat_rate_by_state", "repeat_rate_by_first_category",
    "segment_delta", "segment_delta_by_category", "segment_delta_by_payment_type", "late_rate_by_state",
]
