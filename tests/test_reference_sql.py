"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL.

Run on the smallest table set and on the set of odd rows (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
import importlib
import inspect
import pkgutil

import stellenspark.plans


def _cases():
    """(job, sql) for every job of the plans package that has reference SQL beside it."""
    cases = []
    for info in pkgutil.iter_modules(stellenspark.plans.__path__):
        mod = importlib.import_module(f"stellenspark.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                cases.append((fn, sql))
    return cases


CASES = _cases()

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def table_set(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, table_set, job, sql):
    path, con = table_set
    assert_same(job(spark, path), con, sql)
