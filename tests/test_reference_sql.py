"""Every query with a DuckDB statement returns the same rows in both engines."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from threadmill.plans import queries
from threadmill.plans.reference_sql import reference_statements

STATEMENTS = {n: s for n, s in reference_statements().items() if hasattr(queries, n)}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, compare_dir, name):
    df = getattr(queries, name)(spark, compare_dir)
    got = spark_rows(df)
    want = duck_rows(duck(compare_dir), STATEMENTS[name], df.columns)
    assert got == want, diff(got, want)
