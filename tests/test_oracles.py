"""Every job with a stated result matches its DuckDB SQL on two table sets."""

import pytest

from feedwatch.operators.sql import load_all
from feedwatch.plans import jobs
from tests.helpers import assert_same

STATED = {name: sql for name, sql in load_all().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_on_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, STATED[name])


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_on_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, STATED[name])


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_on_smallest_tables(spark, name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, STATED[name])
