"""Every job that has a DuckDB statement returns the same rows as it, on
the smallest tables and on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from quire.plans import catalog, changes, ledger, quality, records, sheets, subjects

from helpers import duck, rows_equal

PAIRS = {}
for module in (subjects, sheets, quality, catalog, ledger, changes, records):
    for name in dir(module):
        if name.endswith("_SQL"):
            job = name[:-4].lower()
            if hasattr(module, job):
                PAIRS[f"{module.__name__.rsplit('.', 1)[-1]}.{job}"] = (getattr(module, job), getattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("key", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, key):
    root = os.path.join(data_root, folder)
    job, sql = PAIRS[key]
    ok, msg = rows_equal(duck(root), sql, job(spark, root))
    assert ok, msg
