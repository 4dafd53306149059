"""Every job that states its result in SQL matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from adloom.plans import campaign_jobs, dashboard_jobs, keyword_jobs, masking_jobs, model_jobs, rebuild_jobs, release_jobs, \
    report_jobs, spend_jobs, stats_jobs, text_jobs, video_jobs
from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = [campaign_jobs, spend_jobs, keyword_jobs, masking_jobs, report_jobs, video_jobs, model_jobs, text_jobs, stats_jobs,
           rebuild_jobs, dashboard_jobs, release_jobs]
ORDERED = {"seasonal_target_roas", "network_performance", "weekly_conversion_extremes", "budget_vs_spend_daily",
           "budget_vs_spend_monthly", "weekly_keyword_conversions", "weekly_action_conversions",
           "weekly_roas_trend", "channel_subscriber_trend"}


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(getattr(mod, job), getattr(mod, name), job in ORDERED, id=job)


@pytest.mark.parametrize("job,sql,ordered", list(_cases()))
def test_job_matches_sql(spark, root, job, sql, ordered):
    assert_same(job(spark, root), sql, root, ordered=ordered)


# Jobs compared again on sf0.1: windows the sf0.01 tables do not reach, and
# window edges only the larger tables have rows on (three years back from
# 2025-01-31 is 2022-02-01, across a leap day).
LARGER_TABLES = {"recently_active_videos", "top_videos_by_views", "channel_video_digest", "video_dimension_build",
                 "seasonal_target_roas", "report_refetch_list"}


@pytest.mark.parametrize("job,sql,ordered", [c for c in _cases() if c.id in LARGER_TABLES])
def test_jobs_match_sql_on_larger_tables(spark, job, sql, ordered):
    root = data_root("sf0.1")
    df = job(spark, root)
    assert df.count() > 0
    assert_same(df, sql, root, ordered=ordered)
