"""Budget, ad-scorecard and cross-device jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.numeric import safe_ratio
from adloom.operators import ads, budgets, devices
from adloom.sources.tables import table_scan


def _stats_and_budgets(spark: SparkSession, root: str):
    return table_scan(spark, root, "ad_stats"), table_scan(spark, root, "budgets")


def budget_spend_detail(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of spend rows joined to their daily budgets."""
    return budgets.budget_spend_detail(*_stats_and_budgets(spark, root))


_JOIN_SQL = """
FROM ad_stats s JOIN budgets b
  ON s.campaign_budget_id = b.campaign_budget_id AND s.customer_id = b.customer_id
WHERE b.campaign_budget_period = 'DAILY' AND s.segments_date >= DATE '{start}'
"""

BUDGET_SPEND_DETAIL_SQL = """
SELECT s.campaign_id, s.campaign_budget_id, s.customer_id, s.segments_date, s.metrics_cost_micros,
       b.campaign_budget_amount_micros
""" + _JOIN_SQL.format(start="2025-01-03")


def budget_vs_spend_campaign_day(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded spend and budget per campaign, budget and day over four weeks."""
    return budgets.budget_vs_spend_campaign_day(*_stats_and_budgets(spark, root))


BUDGET_VS_SPEND_CAMPAIGN_DAY_SQL = """
SELECT s.campaign_id, s.campaign_budget_id, s.segments_date,
       SUM(s.metrics_cost_micros)::DOUBLE / 1e6 AS total_spend,
       SUM(b.campaign_budget_amount_micros)::DOUBLE / 1e6 AS total_budget
""" + _JOIN_SQL.format(start="2025-01-03") + " GROUP BY 1, 2, 3"


def budget_vs_spend_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Four-week budget and spend per campaign."""
    return budgets.budget_vs_spend_campaign(*_stats_and_budgets(spark, root))


BUDGET_VS_SPEND_CAMPAIGN_SQL = """
SELECT s.campaign_id, SUM(b.campaign_budget_amount_micros)::DOUBLE / 1e6 AS total_budget,
       SUM(s.metrics_cost_micros)::DOUBLE / 1e6 AS total_spend
""" + _JOIN_SQL.format(start="2025-01-03") + " GROUP BY 1"


def budget_vs_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rounded daily budget against daily cost for the last week."""
    return budgets.budget_vs_spend_daily(*_stats_and_budgets(spark, root))


def _units(expr: str) -> str:
    return f"(sign({expr}) * floor(abs({expr}) + 0.5))"


BUDGET_VS_SPEND_DAILY_SQL = """
SELECT s.segments_date AS date,
       SUM(""" + _units("b.campaign_budget_amount_micros::DOUBLE / 1e6") + """) AS total_daily_budget,
       SUM(""" + _units("s.metrics_cost_micros::DOUBLE / 1e6") + """) AS total_daily_cost
""" + _JOIN_SQL.format(start="2025-01-24") + " GROUP BY 1 ORDER BY 1"


def budget_vs_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Rounded budget against cost per calendar month over six months."""
    return budgets.budget_vs_spend_monthly(*_stats_and_budgets(spark, root))


BUDGET_VS_SPEND_MONTHLY_SQL = """
SELECT strftime(date_trunc('month', s.segments_date), '%B %Y') AS month,
       date_trunc('month', s.segments_date)::DATE AS month_start,
       SUM(""" + _units("b.campaign_budget_amount_micros::DOUBLE / 1e6") + """) AS total_monthly_budget,
       SUM(""" + _units("s.metrics_cost_micros::DOUBLE / 1e6") + """) AS total_monthly_cost
""" + _JOIN_SQL.format(start="2024-07-31") + " GROUP BY 1, 2 ORDER BY 2"


def ad_copy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Seven guarded ratios per ad over three weeks of search traffic."""
    return ads.ad_copy_metrics(table_scan(spark, root, "ad_stats"))


AD_COPY_METRICS_SQL = """
WITH t AS (
  SELECT ad_group_ad_ad_id, campaign_id, SUM(metrics_clicks) AS clicks, SUM(metrics_impressions) AS impr,
         SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END) AS conv,
         SUM(CASE WHEN isnan(metrics_conversions_value) THEN NULL ELSE metrics_conversions_value END) AS value,
         SUM(metrics_cost_micros)::DOUBLE / 1e6 AS cost, SUM(metrics_interactions) AS inter,
         SUM(metrics_view_through_conversions) AS vtc
  FROM ad_stats WHERE segments_date >= DATE '2025-01-10' AND segments_ad_network_type = 'SEARCH'
  GROUP BY 1, 2)
SELECT ad_group_ad_ad_id, campaign_id,
  CASE WHEN impr > 0 THEN (clicks * 10)::DOUBLE / impr ELSE 0 END AS "CTR",
  CASE WHEN clicks > 0 THEN (conv * 100)::DOUBLE / clicks ELSE 0 END AS conversion_rate,
  CASE WHEN conv > 0 THEN cost / conv ELSE 0 END AS cost_per_conversion,
  CASE WHEN cost > 0 THEN value / cost ELSE 0 END AS "ROAS",
  CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS "CPC",
  CASE WHEN impr > 0 THEN inter::DOUBLE / impr ELSE 0 END AS interaction_rate,
  CASE WHEN impr > 0 THEN vtc::DOUBLE / impr ELSE 0 END AS view_through_conversion_rate
FROM t
"""


def ad_copy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Seven-metric Good/Moderate/Poor scorecard per ad."""
    return ads.ad_copy_scorecard(table_scan(spark, root, "ad_stats"))


def _tier(metric: str, good: float, moderate: float, lower: bool = False) -> str:
    op = "<=" if lower else ">="
    return (f"CASE WHEN \"{metric}\" {op} {good} THEN 'Good' WHEN \"{metric}\" {op} {moderate} "
            f"THEN 'Moderate' ELSE 'Poor' END")


def _scorecard_sql(tiers: list[tuple[str, str]]) -> str:
    labels = ",\n  ".join(f"{expr} AS \"{label}\"" for label, expr in tiers)
    score = " + ".join(f"CASE WHEN \"{label}\" = 'Good' THEN 1 ELSE 0 END" for label, _ in tiers)
    names = ", ".join(f'"{label}"' for label, _ in tiers)
    return ("WITH m AS (" + AD_COPY_METRICS_SQL + "), l AS (SELECT ad_group_ad_ad_id, campaign_id,\n  "
            + labels + " FROM m), s AS (SELECT *, (" + score + ")::INT AS sc FROM l)\n"
            "SELECT ad_group_ad_ad_id, campaign_id, sc AS \"Overall_Score_out_of_5\",\n"
            "  CASE WHEN sc >= 4 THEN 'Good' WHEN sc = 3 THEN 'Moderate' ELSE 'Poor' END"
            " AS \"Overall_Performance_Label\", " + names + " FROM s")


AD_COPY_SCORECARD_SQL = _scorecard_sql([
    ("CTR_Label", _tier("CTR", 2.0, 1.0)),
    ("Conversion_Rate_Label", _tier("conversion_rate", 5.0, 3.0)),
    ("Cost_per_Conversion_Label", _tier("cost_per_conversion", 30, 50, True)),
    ("ROAS_Label", _tier("ROAS", 4.0, 3.0)),
    ("CPC_Label", _tier("CPC", 0.8, 1.2, True)),
    ("Interaction_Rate_Label", _tier("interaction_rate", 4.0, 2.0)),
    ("View_Through_Conversion_Rate_Label", _tier("view_through_conversion_rate", 1.0, 0.5)),
])


def ad_copy_scorecard_five(spark: SparkSession, root: str) -> DataFrame:
    """Five-metric scorecard with looser cost and ROAS bounds."""
    return ads.ad_copy_scorecard(table_scan(spark, root, "ad_stats"), card=ads.FIVE_METRICS)


AD_COPY_SCORECARD_FIVE_SQL = _scorecard_sql([
    ("CTR_Label", _tier("CTR", 2.0, 1.0)),
    ("Conversion_Rate_Label", _tier("conversion_rate", 5.0, 3.0)),
    ("Cost_per_Conversion_Label", _tier("cost_per_conversion", 300, 500, True)),
    ("ROAS_Label", _tier("ROAS", 1.5, 0.7)),
    ("CPC_Label", _tier("CPC", 0.8, 1.2, True)),
])


def cross_device_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Seven lower/higher verdicts per cross-device row ingested in 28 days."""
    return devices.cross_device_assessment(table_scan(spark, root, "device_stats"))


def _v(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 'lower' WHEN ({cond}) IS NULL THEN NULL ELSE 'higher' END"


CROSS_DEVICE_ASSESSMENT_SQL = f"""
SELECT campaign_id, customer_id, segments_date,
  {_v("metrics_cross_device_conversions < 100")} AS cross_device_conversions,
  {_v("metrics_engagement_rate <= 0.05")} AS engagement_rate,
  {_v("(metrics_phone_calls < 50 OR metrics_phone_through_rate < 2)")} AS phone_calls,
  {_v("(metrics_search_impression_share < 0.8 OR metrics_top_impression_percentage < 0.8)")}
    AS impression_share,
  {_v("metrics_percent_new_visitors < 0.2")} AS new_visitors_percentage,
  {_v("metrics_average_time_on_site < 60")} AS time_on_site,
  {_v("metrics_bounce_rate < 0.4")} AS bounce_rate
FROM device_stats WHERE ingest_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00'
"""


def campaign_budget_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Four-week spend as a share of the daily budget, each day's budget
    counted once, per campaign; NULL when the campaign has no budget amount."""
    return budgets.budget_utilisation(*_stats_and_budgets(spark, root))


_BUDGET_DAYS_SQL = """
  SELECT s.campaign_id, s.campaign_budget_id, s.customer_id, s.segments_date,
         SUM(s.metrics_cost_micros) AS cost, MAX(b.campaign_budget_amount_micros) AS budget
""" + _JOIN_SQL.format(start="2025-01-03") + """ GROUP BY 1, 2, 3, 4"""

CAMPAIGN_BUDGET_UTILISATION_SQL = """
SELECT campaign_id, SUM(budget)::DOUBLE / 1e6 AS total_budget, SUM(cost)::DOUBLE / 1e6 AS total_spend,
       SUM(cost)::DOUBLE / NULLIF(SUM(budget), 0) AS utilisation
FROM (""" + _BUDGET_DAYS_SQL + """) GROUP BY 1
"""


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of daily spend against the daily budgets, with an under /
    on / over label (band 0.8 to 1.2) for all campaigns of a budget together."""
    return budgets.budget_pacing(*_stats_and_budgets(spark, root))


BUDGET_PACING_SQL = """
WITH d AS (""" + _BUDGET_DAYS_SQL + """),
t AS (SELECT campaign_budget_id, customer_id, segments_date, SUM(cost) AS whole FROM d GROUP BY 1, 2, 3),
r AS (SELECT campaign_id, campaign_budget_id, customer_id, segments_date, cost::DOUBLE / 1e6 AS spend,
             budget::DOUBLE / 1e6 AS daily_budget, whole::DOUBLE / 1e6 AS budget_spend,
             CASE WHEN budget > 0 THEN whole::DOUBLE / budget END AS spend_share
      FROM d JOIN t USING (campaign_budget_id, customer_id, segments_date))
SELECT *, CASE WHEN spend_share IS NULL THEN 'unknown' WHEN spend_share < 0.8 THEN 'under'
               WHEN spend_share > 1.2 THEN 'over' ELSE 'on' END AS pacing
FROM r
"""
