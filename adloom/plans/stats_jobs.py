"""Jobs on the deliveries of ad stats over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import campaigns, cost_forecast, current_stats
from adloom.session import scratch_path
from adloom.sources.tables import table_scan, tasks_for


def _current(spark: SparkSession, root: str) -> DataFrame:
    stats = table_scan(spark, root, "ad_stats")
    return current_stats.current_ad_stats(stats, tasks_for(stats))


def ad_stats_current(spark: SparkSession, root: str) -> DataFrame:
    """Write the ad stats without repeats and outdated versions, and return the written table."""
    target = scratch_path(spark, "ad_stats_current")
    _current(spark, root).write.parquet(target)
    return spark.read.parquet(target)


AD_STATS_CURRENT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT * FROM ad_stats
  QUALIFY ingest_ts IS NOT DISTINCT FROM MAX(ingest_ts) OVER (PARTITION BY {", ".join(current_stats.VERSION_KEYS)}))
"""


def ad_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How complete ad stats are a number of days after the activity."""
    return current_stats.arrival_lag(table_scan(spark, root, "ad_stats", [
        "ingest_ts", "segments_date", "metrics_cost_micros"]))


AD_ARRIVAL_LAG_SQL = """
WITH g AS (SELECT date_diff('day', segments_date, CAST(ingest_ts AS DATE))::INT AS lag_days, COUNT(*) AS n,
                  SUM(metrics_cost_micros) AS micros FROM ad_stats GROUP BY 1)
SELECT lag_days, n AS rows, micros / 1e6 AS cost,
       SUM(n) OVER (ORDER BY lag_days) / SUM(n) OVER () AS row_share,
       SUM(micros) OVER (ORDER BY lag_days) / NULLIF(SUM(micros) OVER (), 0) AS cost_share
FROM g
"""


def campaign_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cost of every campaign in the next seven days, forecast from its past weeks."""
    return cost_forecast.campaign_cost_forecast(_current(spark, root))


def campaign_month_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write one monthly table per campaign that joins all five ad reports, and return it."""
    reports = {name: table_scan(spark, root, name) for name in campaigns.MONTHLY_SUMS}
    reports["ad_stats"] = _current(spark, root)
    target = scratch_path(spark, "campaign_months")
    campaigns.campaign_months(reports, table_scan(spark, root, "campaigns")).write.parquet(target)
    return spark.read.parquet(target)


def _monthly_sql(source: str, sums: dict[str, str]) -> str:
    return f"""SELECT campaign_id, date_trunc('month', segments_date)::DATE AS month, {", ".join(
        f'SUM(CASE WHEN NOT isnan("{c}"::DOUBLE) THEN "{c}" END) AS {out}' for out, c in sums.items())} FROM {source} GROUP BY 1, 2"""


CAMPAIGN_MONTH_MART_SQL = f"WITH cur AS ({AD_STATS_CURRENT_SQL}), m AS (" + " UNION ALL BY NAME ".join(
    _monthly_sql("cur" if name == "ad_stats" else name, sums) for name, sums in campaigns.MONTHLY_SUMS.items()) + """)
SELECT m.campaign_id, month, any_value(campaign_name) AS campaign_name, COALESCE(SUM(ad_clicks), 0)::BIGINT AS ad_clicks,
       COALESCE(SUM(ad_conversions), 0) AS ad_conversions, COALESCE(SUM(_micros), 0) / 1e6 AS cost,
       COALESCE(SUM(revenue), 0) AS revenue,
       COALESCE(SUM(revenue), 0) / NULLIF(COALESCE(SUM(_micros), 0) / 1e6, 0) AS "ROAS",
       COALESCE(SUM(keyword_clicks), 0)::BIGINT AS keyword_clicks,
       COALESCE(SUM(keyword_conversions), 0)::BIGINT AS keyword_conversions,
       COALESCE(SUM(action_conversions), 0) AS action_conversions,
       COALESCE(SUM(audience_clicks), 0)::BIGINT AS audience_clicks,
       COALESCE(SUM(audience_conversions), 0)::BIGINT AS audience_conversions,
       COALESCE(SUM(cross_device_conversions), 0) AS cross_device_conversions,
       COALESCE(SUM(phone_calls), 0)::BIGINT AS phone_calls
FROM m LEFT JOIN campaigns USING (campaign_id) GROUP BY 1, 2
"""
