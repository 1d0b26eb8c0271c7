"""Each query with a DuckDB statement gives the same multiset of rows as that statement."""

import os

import pytest
from compare import diff, duck, duck_rows, spark_rows

from flowsentinel.plans import queries, reports, timecols
from flowsentinel.plans.expected_sql import ORACLE_SQL

FUNCTIONS = {}
for module in (queries, reports, timecols):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            FUNCTIONS[name] = getattr(module, name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_dir, table_set, name):
    base = os.path.join(data_dir, table_set)
    cols, got = spark_rows(FUNCTIONS[name](spark, base))
    want = duck_rows(duck(base), ORACLE_SQL[name], cols)
    assert got == want, diff(got, want)
