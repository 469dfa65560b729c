"""Each job that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

from devpulse.plans import sql as refsql
from tests.compare import assert_same, duckdb_frame

PLAN_MODULES = [
    "devpulse.plans.usage",
    "devpulse.plans.statistics",
    "devpulse.plans.forecasting",
    "devpulse.plans.views",
    "devpulse.plans.ingestion",
]


def job(name):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", refsql.available())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    tables = request.getfixturevalue(which)
    expected = duckdb_frame(refsql.load(name), tables)
    assert_same(job(name)(spark, tables), expected, rel=1e-9)
