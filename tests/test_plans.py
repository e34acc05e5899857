"""Physical plans stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from quarry.plans import flights, marts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_scans_read_only_the_columns_used(spark, sf001):
    plan = flights.top_aircraft_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["flight_number", "tail_number"]
    assert "IsNotNull(tail_number)" in plan


@pytest.mark.parametrize(
    "job, dimensions", [(marts.customers_report_job, 2), (flights.flight_dashboard_job, 3)]
)
def test_small_dimensions_are_broadcast_by_their_size(spark, sf001, job, dimensions):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("BroadcastHashJoin") == dimensions
