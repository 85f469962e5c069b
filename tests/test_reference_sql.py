"""Every job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from paddock.cli import find_job
from paddock.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck

STATEMENTS = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, name, scale):
    con = duck(scale)
    expected = duck_rows(con, STATEMENTS[name])
    actual = spark_rows(find_job(name)(spark, data_dir(scale)))
    assert_same(actual, expected)
