"""Publish the results that dashboards read, as JSON records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.labels import result_to_json
from adloom.plans import campaign_jobs, keyword_jobs, spend_jobs
from adloom.session import scratch_path

Job = Callable[[SparkSession, str], DataFrame]

DASHBOARD_RESULTS: dict[str, Job] = {
    "bid_increase_keywords": keyword_jobs.bid_increase_keywords,
    "keyword_experiment_split": keyword_jobs.keyword_experiment_split,
    "negative_keyword_classes": keyword_jobs.negative_keyword_classes,
    "campaign_roas_triage": campaign_jobs.campaign_roas_triage,
    "campaign_roas": campaign_jobs.campaign_roas,
    "campaign_scenarios": campaign_jobs.campaign_scenarios,
    "budget_reallocation": campaign_jobs.budget_reallocation,
    "ad_copy_scorecard": spend_jobs.ad_copy_scorecard,
    "budget_vs_spend_daily": spend_jobs.budget_vs_spend_daily,
    "budget_vs_spend_monthly": spend_jobs.budget_vs_spend_monthly,
    "slot_device_performance": campaign_jobs.slot_device_performance,
    "hour_of_day_performance": campaign_jobs.hour_of_day_performance,
    "weekly_conversion_extremes": campaign_jobs.weekly_conversion_extremes,
    "network_performance": campaign_jobs.network_performance,
}
#: Results that hold -1 where a ratio is undefined.
WITH_UNDEFINED_RATIOS = {"slot_device_performance": -1.0}


def publish_results(results: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each result's rows as JSON lines below ``folder`` in place of earlier ones, and count what was written.

    Counts come from the written records, so no result is computed twice.
    """
    written = None
    for name, result in results.items():
        undefined = WITH_UNDEFINED_RATIOS.get(name)
        result_to_json(result, undefined).write.mode("overwrite").text(f"{folder}/{name}")
        values = F.map_values(F.from_json("value", "map<string,string>"))
        dashes = F.size(F.filter(values, lambda v: v == "-")) if undefined is not None else F.lit(0)
        counts = result.sparkSession.read.text(f"{folder}/{name}").agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.size(F.filter(values, lambda v: v.isNull()))), F.lit(0)).alias("null_values"),
            F.coalesce(F.sum(dashes), F.lit(0)).alias("dashes")).select(F.lit(name).alias("result"), "*")
        written = counts if written is None else written.unionByName(counts)
    return written


def dashboard_results_publish(spark: SparkSession, root: str) -> DataFrame:
    """Compute and publish all fourteen dashboard results."""
    return publish_results({name: job(spark, root) for name, job in DASHBOARD_RESULTS.items()},
                           scratch_path(spark, "dashboard"))


def _counts_sql(name: str, job: Job) -> str:
    module = next(m for m in (campaign_jobs, keyword_jobs, spend_jobs) if m.__name__ == job.__module__)
    sql = getattr(module, f"{name.upper()}_SQL")
    dashes = "x = '-1.0'" if name in WITH_UNDEFINED_RATIOS else "false"
    return f"""SELECT '{name}' AS result, COUNT(*) AS records,
  COALESCE(SUM(len(list_filter(json_extract(to_json(r), '$.*'), lambda x: json_type(x) = 'NULL'))), 0)::BIGINT AS null_values,
  COALESCE(SUM(len(list_filter(json_extract(to_json(r), '$.*'), lambda x: {dashes}))), 0)::BIGINT AS dashes
FROM ({sql}) r"""


DASHBOARD_RESULTS_PUBLISH_SQL = " UNION ALL ".join(_counts_sql(name, job) for name, job in DASHBOARD_RESULTS.items())
