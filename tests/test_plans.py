"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tests.comparing import get_physical_plan
from tierlake.marts import jobs as marts
from tierlake.monitoring import jobs as monitoring
from tierlake.quality import jobs as quality
from tierlake.summaries import jobs as summaries

REPORT_JOBS = [
    marts.gold_dense_demand_series,
    marts.gold_weekly_profile,
    marts.gold_demand_surges,
    marts.gold_top_zones,
    marts.gold_revenue_rollup,
    marts.gold_route_stats,
    marts.gold_peak_concurrency,
    monitoring.duplicate_delivery_audit,
    monitoring.offset_gap_audit,
    monitoring.key_order_audit,
    monitoring.bronze_ingest_backlog,
    monitoring.ingest_delay_percentiles,
    monitoring.gold_restatement_report,
    quality.quality_rule_summary,
    quality.layer_reconciliation,
    quality.bronze_column_profile,
    quality.field_outage_alerts,
    quality.trip_id_collisions,
    summaries.approx_heavy_routes,
]


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_raw_json_reads(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search("ReadSchema:.*raw_json", plan)


def test_sampling_applies_window_group_limit_before_shuffle(spark, sample_dir):
    operators = parse_plan_operators(
        get_physical_plan(summaries.sample_trips_by_zone(spark, sample_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
