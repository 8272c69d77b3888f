"""Each job with a DuckDB statement returns exactly the statement's rows on the small folders."""

import os

import pytest

from barworks.plans import queries
from barworks.plans.oracles import ORACLES
from tests.frames import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    df = getattr(queries, name)(spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), ORACLES[name], df.columns)
    assert got == want, diff(got, want)
