"""Physical plans: date filters reach the Parquet scan, scans read only the
columns used, and Python runs only in the model and text-model operators."""

from __future__ import annotations

import pytest

from adloom.plans import campaign_jobs, keyword_jobs, masking_jobs, report_jobs, spend_jobs, video_jobs

DATE_FILTERED = [
    (campaign_jobs.campaign_roas, "segments_date"), (campaign_jobs.campaign_scenarios, "segments_date"),
    (campaign_jobs.network_performance, "segments_date"), (campaign_jobs.hour_of_day_performance, "segments_date"),
    (campaign_jobs.weekly_conversion_extremes, "segments_date"), (spend_jobs.budget_spend_detail, "segments_date"),
    (spend_jobs.budget_vs_spend_daily, "segments_date"), (spend_jobs.ad_copy_metrics, "segments_date"),
    (spend_jobs.cross_device_assessment, "ingest_ts"), (keyword_jobs.weekly_action_conversions, "segments_date"),
    (masking_jobs.masked_campaign_stats, "segments_date"), (masking_jobs.unmapped_campaigns, "segments_date"),
]

PLAIN_JOBS = [campaign_jobs.campaign_roas_triage, campaign_jobs.budget_reallocation, spend_jobs.ad_copy_scorecard,
              keyword_jobs.keyword_experiment_split, keyword_jobs.audience_recommendations,
              masking_jobs.campaign_mapping_extension, masking_jobs.new_rows_only, report_jobs.report_table_freshness,
              report_jobs.top_videos_by_views, video_jobs.video_search_digest, video_jobs.video_comments_list]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,column", DATE_FILTERED, ids=[j.__name__ for j, _ in DATE_FILTERED])
def test_date_filter_is_pushed(spark, root, job, column):
    plan = plan_text(job(spark, root))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(column in line and ("GreaterThan" in line) for line in pushed), pushed


def test_scan_reads_only_used_columns(spark, root):
    plan = plan_text(campaign_jobs.campaign_roas(spark, root))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ad_group_base_ad_group" not in schema and "metrics_clicks" not in schema


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_python_in_plan(spark, root, job):
    plan = plan_text(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def _report_line_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "report_lines" in line)


def test_report_parse_scans_lines_once_in_the_query(spark, root):
    """Header rows come from a small checkpointed table, so the parse reads
    the landed lines once more in the query itself, not once per header use."""
    df = report_jobs.report_table_freshness(spark, root)
    df.collect()
    assert _report_line_scans(plan_text(df).split("== Initial Plan ==")[0]) == 1


def test_no_nested_loop_join_for_one_row_totals(spark, root):
    for job in (campaign_jobs.budget_reallocation, masking_jobs.campaign_mapping_extension):
        df = job(spark, root)
        df.collect()
        assert "BroadcastNestedLoopJoin" not in plan_text(df)
