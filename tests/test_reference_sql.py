"""Every job with reference SQL returns what the SQL returns, on the smallest tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sandgrid.jobs import fx, market, refresh, rentals, sales, stores, streams

from helpers import assert_same

MODULES = (sales, rentals, fx, market, stores, streams, refresh)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.upper() == name:
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}")


PAIRS = list(_pairs())


def test_every_job_module_has_reference_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    source = os.path.join(data_root, folder)
    assert_same(job(spark, source), source, sql)
