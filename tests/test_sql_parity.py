"""Every query that states its result as reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same, duck

MODULES = ("reports", "views", "lookups", "integrity", "maintenance", "sketches", "accounts", "jobs_board",
           "applications", "addresses", "appointments", "insights", "request_logs")


def _pairs():
    for m in MODULES:
        try:
            mod = importlib.import_module(f"carelake.plans.{m}")
        except ImportError:
            continue
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                runner = getattr(mod, f"run_{query}", None)
                if runner is not None:
                    yield pytest.param(runner, getattr(mod, name), id=query)


@pytest.mark.parametrize("runner,sql", list(_pairs()))
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, where, runner, sql):
    path = request.getfixturevalue(where)
    assert_same(runner(spark, path), duck(path), sql, tolerance=1e-4)
