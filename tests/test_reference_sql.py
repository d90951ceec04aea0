"""Every query with reference SQL returns the same rows in Spark and in DuckDB.

Runs on the 0.01 scale tables and on the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from plateflow.plans import queries
from plateflow.plans.reference_sql import ORACLE_SQL
from tests.conftest import duck_for, duck_rows, sf_folder, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = sf_folder(folder)
    df = getattr(queries, name)(spark, path)
    cols = df.columns
    expected = duck_rows(duck_for(path), ORACLE_SQL[name], cols)
    got = spark_rows(df, cols)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, reference {len(expected)}"
    assert got == expected
