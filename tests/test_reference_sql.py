"""Every query that has reference SQL returns the rows the SQL states.

Run over the small table set with nulls, repeated rows and repeated keys.
"""

import pytest

from citespark.plans import jobs
from citespark.plans.reference_sql import reference_sql
from compare import assert_same, duckdb_result
from data_paths import data_root

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name):
    data_dir = f"{data_root()}/odd"
    expected = duckdb_result(data_dir, SQL[name])
    assert_same(getattr(jobs, name)(spark, data_dir), expected, name)
