"""Every report plan stays in the JVM and never pairs rows without a key."""

from __future__ import annotations

import inspect

import pytest

from plateflow.plans import queries
from tests.conftest import sf_folder

REPORTS = [
    name for name, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and not name.startswith("_")
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_pair_explosion_or_python(spark, name):
    df = getattr(queries, name)(spark, sf_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_reports_read_only_the_columns_they_need(spark):
    read = queries.first_stage_times(spark, sf_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema:")[1] for line in read.splitlines() if "ReadSchema:" in line]
    assert any("event_type" in s for s in schemas)
    assert not [s for s in schemas for c in ("session_id", "product_price", "quantity") if c in s]
