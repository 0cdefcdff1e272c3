"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from compare import duck, same_rows
from emporium import plans
from emporium.reference_sql import ORACLE_SQL


def _jobs():
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"emporium.plans.{info.name}")
        for name in ORACLE_SQL:
            fn = getattr(module, f"{name}_job", None)
            if fn is not None:
                jobs[name] = fn
    return jobs


JOBS = _jobs()
# Queries whose inputs are staged files or streams are checked with the staged inputs elsewhere.
CHECKED = sorted(n for n in ORACLE_SQL if n in JOBS)


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    result = JOBS[name](spark, root)
    expected = duck(root).execute(ORACLE_SQL[name])
    assert [c.lower() for c in result.columns] == [d[0].lower() for d in expected.description]
    ok, why = same_rows(result.collect(), expected.fetchall())
    assert ok, why
