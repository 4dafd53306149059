"""Campaign-level jobs over a folder of Parquet tables, with default parameters.

Each job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
folders, and returns a lazy DataFrame. Beside each job that has one, an SQL
constant states the same result over tables registered as views; the tests
evaluate it with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import campaigns as ops
from adloom.session import scratch_path
from adloom.sources.tables import table_scan

AD_COLUMNS_MONEY = ["campaign_id", "segments_date", "metrics_cost_micros",
                    "metrics_conversions_value"]


def campaign_roas(spark: SparkSession, root: str) -> DataFrame:
    """Return on ad spend per campaign over the trailing three weeks."""
    return ops.campaign_roas(table_scan(spark, root, "ad_stats"))


CAMPAIGN_ROAS_SQL = """
SELECT campaign_id, revenue, cost, revenue / NULLIF(cost, 0) AS "ROAS" FROM (
  SELECT campaign_id,
         COALESCE(SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL
                           ELSE metrics_conversions_value END), 0)::DOUBLE AS revenue,
         SUM(metrics_cost_micros)::DOUBLE / 1e6 AS cost
  FROM ad_stats WHERE segments_date >= DATE '2025-01-10'
  GROUP BY campaign_id)
"""


def campaign_roas_triage(spark: SparkSession, root: str) -> DataFrame:
    """Stop / optimise / continue buckets by three-week ROAS.

    The result is also written as JSON records to a fresh folder below the
    shared folder and returned from there with its exact schema.
    """
    df = ops.campaign_roas_triage(table_scan(spark, root, "ad_stats"),
                                  table_scan(spark, root, "campaigns"))
    out = scratch_path(spark, "campaign_roas_triage")
    df.write.mode("errorifexists").json(out)
    return spark.read.schema(df.schema).json(out)


CAMPAIGN_ROAS_TRIAGE_SQL = """
WITH r AS (""" + CAMPAIGN_ROAS_SQL + """),
b AS (
  SELECT *, CASE WHEN "ROAS" < 1 THEN 'stop' WHEN "ROAS" > 2 THEN 'continue'
                 WHEN "ROAS" BETWEEN 1 AND 2 THEN 'optimise'
                 WHEN cost = 0 AND revenue > 0 THEN 'continue' END AS action
  FROM r)
SELECT b.campaign_id, c.campaign_name, revenue, cost, "ROAS", action,
       CASE action WHEN 'stop' THEN 'Low ROAS. ROAS < 1. '
                   WHEN 'continue' THEN 'High ROAS. ROAS > 2. '
                   ELSE 'Moderate ROAS. 1 <= ROAS <= 2. ' END AS "Reasoning"
FROM b LEFT JOIN campaigns c ON b.campaign_id = c.campaign_id
WHERE action IS NOT NULL
"""


def campaign_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """One of six performance scenarios per campaign from three weeks of totals."""
    return ops.campaign_scenarios(table_scan(spark, root, "ad_stats"))


def _scenario_sql(default_label: str) -> str:
    return """
WITH t AS (
  SELECT campaign_id,
         SUM(metrics_clicks)::BIGINT AS clicks,
         SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END)::DOUBLE
           AS conversions,
         SUM(metrics_impressions)::BIGINT AS impressions,
         SUM(metrics_cost_micros)::DOUBLE / 1e8 AS cost,
         SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL
                  ELSE metrics_conversions_value END)::DOUBLE / 10 AS conversion_value
  FROM ad_stats WHERE segments_date > DATE '2025-01-10' GROUP BY campaign_id),
r AS (
  SELECT *, COALESCE(cost / NULLIF(conversions, 0), 0) AS "CPA",
            COALESCE(clicks::DOUBLE / NULLIF(impressions, 0), 0) AS "CTR",
            COALESCE(conversion_value / NULLIF(cost, 0), 0) AS "ROAS"
  FROM t)
SELECT *,
  CASE WHEN "ROAS" > 1.5 AND "CPA" < 300 AND "CTR" > 0.025 THEN 'High-Performance Scenario'
       WHEN "ROAS" BETWEEN 1 AND 1.5 AND "CPA" BETWEEN 300 AND 700 AND "CTR" BETWEEN 0.01 AND 0.025
         THEN 'Moderate-Performance Scenario'
       WHEN "CTR" > 0.025 AND "CPA" < 300 AND "ROAS" >= 1 THEN 'Optimization Opportunity Scenario'
       WHEN "CPA" < 300 AND "CTR" > 0.01 AND "ROAS" >= 1 THEN 'Cost-Effective Scenario'
       WHEN "ROAS" < 1 OR "CPA" > 700 OR "CTR" < 0.01 THEN 'Reassess Scenario'
       ELSE '""" + default_label + """' END AS scenario,
  CASE WHEN "ROAS" > 1.5 AND "CPA" < 300 AND "CTR" > 0.025 THEN 'ROAS > 1.5, CPA < 300, CTR > 0.025'
       WHEN "ROAS" BETWEEN 1 AND 1.5 AND "CPA" BETWEEN 300 AND 700 AND "CTR" BETWEEN 0.01 AND 0.025
         THEN '1 <= ROAS <= 1.5, 300 <= CPA <= 700, 0.01 <= CTR <= 0.025'
       WHEN "CTR" > 0.025 AND "CPA" < 300 AND "ROAS" >= 1 THEN 'CTR > 0.025, CPA < 300, ROAS >= 1'
       WHEN "CPA" < 300 AND "CTR" > 0.01 AND "ROAS" >= 1 THEN 'CPA < 300, CTR > 0.01, ROAS >= 1'
       WHEN "ROAS" < 1 OR "CPA" > 700 OR "CTR" < 0.01 THEN 'ROAS < 1, CPA > 700, CTR < 0.01'
       ELSE 'N/A' END AS reasoning
FROM r
"""


CAMPAIGN_SCENARIOS_SQL = _scenario_sql("Campaign is too new to assess the performance")


def budget_reallocation(spark: SparkSession, root: str) -> DataFrame:
    """Reassess campaigns' spend shared equally among the other campaigns."""
    return ops.budget_reallocation(table_scan(spark, root, "ad_stats"))


BUDGET_REALLOCATION_SQL = """
WITH s AS (""" + _scenario_sql("Campaign is too new to evaluate and reallocate") + """),
p AS (SELECT COALESCE(SUM(CASE WHEN scenario = 'Reassess Scenario' THEN cost END), 0) AS pool,
             COUNT(*) FILTER (WHERE scenario <> 'Reassess Scenario') AS n FROM s)
SELECT campaign_id, scenario, cost, "ROAS", pool / n AS share, cost + pool / n AS new_budget,
       "ROAS" * (cost + pool / n) AS new_revenue
FROM s, p WHERE scenario <> 'Reassess Scenario'
"""


def campaign_roi_all_time(spark: SparkSession, root: str) -> DataFrame:
    """All-time ROI per campaign with missing metrics coerced to zero."""
    return ops.campaign_roi(table_scan(spark, root, "ad_stats"))


CAMPAIGN_ROI_ALL_TIME_SQL = """
SELECT campaign_id, conversion_value, cost, conversion_value / NULLIF(cost, 0) AS "ROI" FROM (
  SELECT campaign_id,
         SUM(CASE WHEN metrics_conversions_value IS NULL OR isnan(metrics_conversions_value) THEN 0
                  ELSE metrics_conversions_value END)::DOUBLE AS conversion_value,
         SUM(COALESCE(metrics_cost_micros, 0))::DOUBLE / 1e6 AS cost
  FROM ad_stats GROUP BY campaign_id)
"""


def seasonal_target_roas(spark: SparkSession, root: str) -> DataFrame:
    """Target-ROAS mean and spread by start month and campaign, with verdicts."""
    return ops.seasonal_roas(table_scan(spark, root, "campaigns"))


SEASONAL_TARGET_ROAS_SQL = """
WITH g AS (
  SELECT year(campaign_start_date)::INT AS year, month(campaign_start_date)::INT AS month, campaign_id,
         AVG(CASE WHEN isnan(campaign_maximize_conversion_value_target_roas) THEN NULL
                  ELSE campaign_maximize_conversion_value_target_roas END) AS mean_roas,
         STDDEV_SAMP(CASE WHEN isnan(campaign_maximize_conversion_value_target_roas) THEN NULL
                  ELSE campaign_maximize_conversion_value_target_roas END) AS std_roas
  FROM campaigns
  WHERE campaign_start_date BETWEEN DATE '2025-01-31' - INTERVAL 1095 DAY AND DATE '2025-01-31'
  GROUP BY 1, 2, 3)
SELECT *, [CASE WHEN mean_roas > 0.8
                THEN 'The mean ROAS is higher than 0.8, indicating good performance.'
                ELSE 'The mean ROAS is lower than 0.8, indicating potential room for improvement.' END,
           CASE WHEN std_roas < 0.05
                THEN 'The standard deviation of ROAS is low, suggesting consistent performance.'
                ELSE 'The standard deviation of ROAS is high, suggesting variability in performance.' END]
       AS interpretation
FROM g ORDER BY year, month, campaign_id
"""


def network_performance(spark: SparkSession, root: str) -> DataFrame:
    """Four-week totals and CTR by ad network type."""
    return ops.network_performance(table_scan(spark, root, "ad_stats"))


NETWORK_PERFORMANCE_SQL = """
SELECT segments_ad_network_type AS "Ad_Network_Type",
       SUM(metrics_clicks)::BIGINT AS "Total_Clicks", SUM(metrics_impressions)::BIGINT AS "Total_Impressions",
       COALESCE(SUM(metrics_clicks)::DOUBLE / NULLIF(SUM(metrics_impressions), 0), 0) AS "CTR",
       SUM(metrics_cost_micros)::DOUBLE / 1e6 AS "Total_Cost",
       COALESCE(SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END), 0)::DOUBLE
         AS "Total_Conversions",
       COALESCE(SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL ELSE metrics_conversions_value END),
                0)::DOUBLE AS "Total_Conversion_Value"
FROM ad_stats WHERE segments_date >= DATE '2025-01-03'
GROUP BY 1 ORDER BY 1
"""


def slot_device_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time rates and money by slot and device, -1 for undefined ratios."""
    return ops.slot_device_performance(table_scan(spark, root, "ad_stats"))


SLOT_DEVICE_PERFORMANCE_SQL = """
WITH g AS (
  SELECT segments_slot, segments_device, SUM(metrics_clicks) AS c, SUM(metrics_impressions) AS i,
         SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END) AS v,
         SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL ELSE metrics_conversions_value END)::DOUBLE
           AS revenue_generated,
         SUM(metrics_cost_micros)::DOUBLE / 1e6 AS amount_spent
  FROM ad_stats GROUP BY 1, 2)
SELECT segments_slot, segments_device,
       CASE WHEN COALESCE(i, 0) = 0 THEN -1.0 ELSE c::DOUBLE / i END AS click_through_rate,
       CASE WHEN COALESCE(c, 0) = 0 THEN -1.0 ELSE v / c END AS conversion_rate,
       revenue_generated, amount_spent,
       CASE WHEN COALESCE(amount_spent, 0) = 0 THEN -1.0 ELSE revenue_generated / amount_spent END AS "RoAS"
FROM g
"""


def hour_of_day_performance(spark: SparkSession, root: str) -> DataFrame:
    """Three-week performance of mapped campaigns by device and hour."""
    return ops.hour_of_day_performance(table_scan(spark, root, "ad_stats"),
                                       table_scan(spark, root, "campaign_map"))


def _round2(expr: str) -> str:
    return f"(sign({expr}) * floor(abs({expr}) * 100.0 + 0.5) / 100.0)"


HOUR_OF_DAY_PERFORMANCE_SQL = """
WITH g AS (
  SELECT segments_device, segments_hour,
         COALESCE(SUM(metrics_impressions), 0)::BIGINT AS total_impressions,
         COALESCE(SUM(metrics_clicks), 0)::BIGINT AS total_clicks,
         COALESCE(SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END), 0)::DOUBLE
           AS total_conversions,
         COALESCE(SUM(metrics_cost_micros), 0)::DOUBLE AS micros
  FROM ad_stats
  WHERE segments_date >= DATE '2025-01-10'
    AND CAST(campaign_id AS VARCHAR) IN (SELECT campaign_id FROM campaign_map)
  GROUP BY 1, 2)
SELECT segments_device, segments_hour, total_impressions, total_clicks, total_conversions,
       COALESCE(""" + _round2("(total_clicks * 100)::DOUBLE / NULLIF(total_impressions, 0)") + """, 0)
         AS click_through_rate,
       """ + _round2("micros / 1e6") + """ AS spend,
       COALESCE(""" + _round2("total_conversions / NULLIF(total_clicks, 0)") + """, 0) AS conversions
FROM g
"""


def weekly_conversion_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest converting campaign per week of the last 4 and 6 weeks."""
    return ops.weekly_conversion_extremes(table_scan(spark, root, "ad_stats"))


WEEK_SQL = "CAST(floor((dayofyear({d}) + 7 - (dayofweek({d}) + 1)) / 7) AS INTEGER)"

WEEKLY_CONVERSION_EXTREMES_SQL = """
WITH p AS (SELECT 'Last 4 Weeks' AS period, DATE '2025-01-03' AS start
           UNION ALL SELECT 'Last 6 Weeks', DATE '2024-12-20'),
w AS (
  SELECT period, year(segments_date) AS y, """ + WEEK_SQL.format(d="segments_date") + """ AS wk,
         campaign_id,
         SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END)
           / NULLIF(SUM(metrics_clicks), 0) AS rate
  FROM ad_stats JOIN p ON segments_date >= p.start
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, row_number() OVER (PARTITION BY period, y, wk ORDER BY rate DESC, campaign_id) AS hi,
            row_number() OVER (PARTITION BY period, y, wk ORDER BY rate ASC, campaign_id) AS lo
  FROM w WHERE rate IS NOT NULL)
SELECT period, y || '-' || wk AS week_year,
       max(CASE WHEN hi = 1 THEN campaign_id END) AS highest_conversion_campaign,
       max(CASE WHEN hi = 1 THEN rate END) AS highest_conversion_rate,
       max(CASE WHEN lo = 1 THEN campaign_id END) AS lowest_conversion_campaign,
       max(CASE WHEN lo = 1 THEN rate END) AS lowest_conversion_rate
FROM r GROUP BY period, y, wk ORDER BY period, y, wk
"""


def weekly_roas_trend(spark: SparkSession, root: str) -> DataFrame:
    """Twelve weeks of weekly ROAS per campaign with the change since the
    campaign's previous active week: which campaigns are improving or
    slipping, week by week."""
    return ops.weekly_roas_trend(table_scan(spark, root, "ad_stats"))


WEEKLY_ROAS_TREND_SQL = """
WITH w AS (
  SELECT campaign_id, year(segments_date) AS y, """ + WEEK_SQL.format(d="segments_date") + """ AS wk,
         COALESCE(SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL
                           ELSE metrics_conversions_value END), 0)::DOUBLE AS revenue,
         SUM(metrics_cost_micros)::DOUBLE / 1e6 AS cost
  FROM ad_stats WHERE segments_date >= DATE '2024-11-08'
  GROUP BY 1, 2, 3),
r AS (SELECT *, y || '-' || wk AS week_year, revenue / NULLIF(cost, 0) AS roas FROM w)
SELECT campaign_id, week_year, revenue, cost, roas AS "ROAS",
       lag(week_year) OVER (PARTITION BY campaign_id ORDER BY y, wk) AS previous_week_year,
       roas - lag(roas) OVER (PARTITION BY campaign_id ORDER BY y, wk) AS roas_change
FROM r ORDER BY campaign_id, y, wk
"""
