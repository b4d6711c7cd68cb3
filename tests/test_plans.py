"""Physical plans: filters reach the scan, aggregation happens before joins, no Python in core plans."""

from __future__ import annotations

import pytest

from innkeep import queries

CORE = ["valid_bookings", "invalid_with_hotels", "count_by_country", "count_by_city", "latest_hotel_versions",
        "parse_hotels", "hotel_night_occupancy", "approx_stay_quantiles_by_country", "orphan_bookings"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_topic_filter_reaches_the_scan(spark, sf0001):
    text = _formatted(queries.parse_hotels(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,hotel-directory), IsNotNull(value)]" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = _formatted(queries.checkin_year(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,srch_ci:string>" in text


def test_counts_aggregate_per_hotel_before_joining(spark, sf0001):
    plan = _plan(queries.count_by_country(spark, sf0001))
    join_at = max(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"))
    assert join_at >= 0
    below_join = plan[join_at:]
    assert "partial_count" in below_join
