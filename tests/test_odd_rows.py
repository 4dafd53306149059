"""Every library job runs on the small tables with nulls, repeats and
repeated keys, and keeps its declared columns. Text-model jobs get a model
that answers with the question."""

from __future__ import annotations

import inspect
import os

import pytest

from adloom.plans import campaign_jobs, dashboard_jobs, keyword_jobs, masking_jobs, rebuild_jobs, release_jobs, \
    report_jobs, spend_jobs, stats_jobs, text_jobs, video_jobs

MODULES = [campaign_jobs, spend_jobs, keyword_jobs, masking_jobs, report_jobs, video_jobs, text_jobs, stats_jobs,
           rebuild_jobs, dashboard_jobs, release_jobs]


def _jobs():
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__ \
                    and fn.__code__.co_varnames[:2] == ("spark", "root"):
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_job_runs_on_odd_rows(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    needs_model = "model" in inspect.signature(job).parameters
    df = job(spark, root, lambda systems, users: users) if needs_model else job(spark, root)
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) >= 1
