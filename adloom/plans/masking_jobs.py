"""Masking jobs over a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators import masking
from adloom.sources.tables import table_scan

NEW_ROWS_CUTOFF = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
NEW_ROWS_OUTPUT = [
    "customer_id", "campaign_id", "ad_group_ad_ad_id", "segments_date", "segments_hour", "segments_device",
    "segments_slot", "segments_ad_network_type", "metrics_impressions", "metrics_clicks",
    "metrics_cost_micros", "metrics_conversions", "metrics_conversions_value"]


def unmapped_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Recently active campaign ids without a masking-map entry."""
    return masking.unmapped_campaigns(table_scan(spark, root, "ad_stats"), table_scan(spark, root, "campaign_map"))


UNMAPPED_CAMPAIGNS_SQL = """
SELECT DISTINCT campaign_id FROM ad_stats
WHERE segments_date >= DATE '2025-01-21'
  AND CAST(campaign_id AS VARCHAR) NOT IN (SELECT campaign_id FROM campaign_map)
"""


def campaign_mapping_extension(spark: SparkSession, root: str) -> DataFrame:
    """Next surrogate names and ids for unmapped recent campaigns."""
    stats, mapping = table_scan(spark, root, "ad_stats"), table_scan(spark, root, "campaign_map")
    return masking.extend_campaign_mapping(masking.unmapped_campaigns(stats, mapping), mapping)


CAMPAIGN_MAPPING_EXTENSION_SQL = """
WITH u AS (""" + UNMAPPED_CAMPAIGNS_SQL + r"""),
m AS (SELECT COALESCE(MAX(TRY_CAST(regexp_extract(campaign_name, '(\d+)', 1) AS BIGINT)), 1) AS m
      FROM campaign_map),
n AS (SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) AS k FROM u)
SELECT CAST(campaign_id AS VARCHAR) AS campaign_id, 'campaign_name_' || (m + k) AS campaign_name,
       'c_id_' || (m + k) AS new_campaign_id
FROM n, m
"""


def masked_campaign_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ten days of campaign stats with surrogate id and name."""
    return masking.mask_campaign_stats(table_scan(spark, root, "ad_stats"), table_scan(spark, root, "campaign_map"))


MASKED_CAMPAIGN_STATS_SQL = """
SELECT m.new_campaign_id AS campaign_id, m.campaign_name, s.segments_date, s.segments_device, s.segments_slot,
       s.segments_ad_network_type, s.metrics_clicks, s.metrics_impressions, s.metrics_cost_micros,
       s.metrics_interactions, s.metrics_view_through_conversions, s.metrics_conversions,
       s.metrics_conversions_value, s.metrics_interaction_event_types
FROM ad_stats s LEFT JOIN campaign_map m ON CAST(s.campaign_id AS VARCHAR) = m.campaign_id
WHERE s.segments_date >= DATE '2025-01-21'
"""


def masked_ad_stats(spark: SparkSession, root: str) -> DataFrame:
    """28 days of ad stats with only the campaign id replaced."""
    return masking.mask_ad_stats(table_scan(spark, root, "ad_stats"), table_scan(spark, root, "campaign_map"))


MASKED_AD_STATS_SQL = """
SELECT m.new_campaign_id AS campaign_id, s.customer_id, s.ad_group_id, s.ad_group_ad_ad_id,
       s.campaign_base_campaign, s.ad_group_base_ad_group, s.segments_date, s.segments_device, s.segments_slot,
       s.segments_ad_network_type, s.metrics_clicks, s.metrics_impressions, s.metrics_cost_micros,
       s.metrics_interactions, s.metrics_view_through_conversions, s.metrics_conversions,
       s.metrics_conversions_value
FROM ad_stats s LEFT JOIN campaign_map m ON CAST(s.campaign_id AS VARCHAR) = m.campaign_id
WHERE s.segments_date >= DATE '2025-01-03'
"""


def new_rows_only(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered since the cut-off that are new and not repeated.

    The stored part is every row ingested before the cut-off; the delivery
    is every row ingested at or after it. Rows are compared on all columns
    but the ingestion time; stored rows of days the delivery does not touch
    are dropped before the comparison, since they cannot match.
    """
    stats = table_scan(spark, root, "ad_stats")
    cutoff = F.lit(NEW_ROWS_CUTOFF).cast("timestamp")
    compare = [c for c in stats.columns if c != "ingest_ts"]
    new = masking.new_rows_only(stats.where(F.col("ingest_ts") >= cutoff).select(*compare),
                                stats.where(F.col("ingest_ts") < cutoff).select(*compare),
                                narrow_by=["segments_date"])
    return new.select(*NEW_ROWS_OUTPUT)


_ALL_BUT_INGEST = ("customer_id, campaign_id, campaign_budget_id, ad_group_id, ad_group_ad_ad_id, "
                   "campaign_base_campaign, ad_group_base_ad_group, segments_date, segments_hour, "
                   "segments_device, segments_slot, segments_ad_network_type, metrics_impressions, "
                   "metrics_clicks, metrics_interactions, metrics_view_through_conversions, "
                   "metrics_cost_micros, metrics_conversions, metrics_conversions_value, "
                   "metrics_interaction_event_types")

NEW_ROWS_ONLY_SQL = """
WITH t AS (
  SELECT """ + _ALL_BUT_INGEST + """,
         CASE WHEN ingest_ts >= TIMESTAMPTZ '2025-01-20 00:00:00+00' THEN 1 ELSE 0 END AS is_new
  FROM ad_stats),
g AS (SELECT """ + _ALL_BUT_INGEST + """, SUM(is_new) AS n_new, SUM(1 - is_new) AS n_old
      FROM t GROUP BY ALL)
SELECT """ + ", ".join(NEW_ROWS_OUTPUT) + """ FROM g WHERE n_new = 1 AND n_old = 0
"""
