"""Physical-plan properties: no Python evaluation or cartesian products,
filters and column pruning reach the scan, top-k plans as top-k, the running
total windows over daily counts, and top-k per group limits before its shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakekit.plans import bugs, catalog, landing, telemetry

BATCH_JOBS = [bugs.bug_status_history, bugs.incomplete_bug_count, bugs.avg_bug_lifecycle, bugs.bug_current_status,
              bugs.bug_status_transitions, bugs.bug_time_in_status, bugs.history_integrity_report,
              bugs.bug_count_rollup, bugs.weekly_bugs_found_by_team, catalog.top_products_by_avg_price,
              catalog.product_name_variants, catalog.top_products_per_category, telemetry.pass_completion_by_player,
              telemetry.pass_detail_tag_frequency, telemetry.player_match_summary, landing.daily_purchase_revenue,
              landing.crash_rate_by_build, landing.late_record_report]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    p = plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    p = plan(bugs.problem_reports_null_priority(spark, sf001))
    assert "EqualTo(issuetype,PR - Problem Report)" in p and "EqualTo(priority,NULL)" in p
    assert "ReadSchema: struct<issuetype:string,priority:string>" in p
    assert "ReadSchema: struct<event_name:string>" in plan(telemetry.shot_to_score_ratio(spark, sf001))


def test_top_k_plans_as_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(catalog.top_products_by_avg_price(spark, sf001))
    assert "TakeOrderedAndProject" in plan(bugs.top_team_by_severity(spark, sf001))


def test_running_total_windows_over_daily_counts(spark, sf001):
    p = plan(bugs.running_total_bugs_found(spark, sf001))
    assert p.index("Window") < p.index("HashAggregate")  # the window sits above the aggregate


def test_top_k_per_category_limits_before_the_shuffle(spark, sf001):
    p = plan(catalog.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
