"""Each job with reference SQL returns exactly the rows the SQL returns.

Run on the sf0.01 tables and on a small copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from crawlmap import jobs
from crawlmap.reference_sql import reference_sql
from conftest import data_dir
from helpers import duckdb_rows, spark_rows

CASES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, scale, name):
    tables_dir = data_dir(scale)
    columns, expected = duckdb_rows(reference_sql()[name], tables_dir)
    got = spark_rows(getattr(jobs, name)(spark, tables_dir), columns)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (name, list(missing.items())[:5], list(extra.items())[:5])
