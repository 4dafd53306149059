"""Cross-device and site verdicts per ingested row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import timestamp_days_before

DEFAULT_AS_OF = "2025-01-31"


def _verdict(cond: Column) -> Column:
    """``lower`` when the condition holds, ``higher`` when it is false, NULL
    when a NULL metric leaves it unknown (SQL three-valued logic)."""
    return F.when(cond, "lower").when(cond.isNull(), F.lit(None).cast("string")).otherwise("higher")


def cross_device_assessment(stats: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Seven lower/higher verdicts for each row ingested since ``as_of - days``.

    No aggregation: one output row per input row, repeats kept.
    """
    c = F.col
    recent = stats.where(c("ingest_ts") >= timestamp_days_before(as_of, days))
    return recent.select(
        "campaign_id", "customer_id", "segments_date",
        _verdict(c("metrics_cross_device_conversions") < 100).alias("cross_device_conversions"),
        _verdict(c("metrics_engagement_rate") <= 0.05).alias("engagement_rate"),
        _verdict((c("metrics_phone_calls") < 50) | (c("metrics_phone_through_rate") < 2))
        .alias("phone_calls"),
        _verdict((c("metrics_search_impression_share") < 0.8)
                 | (c("metrics_top_impression_percentage") < 0.8)).alias("impression_share"),
        _verdict(c("metrics_percent_new_visitors") < 0.2).alias("new_visitors_percentage"),
        _verdict(c("metrics_average_time_on_site") < 60).alias("time_on_site"),
        _verdict(c("metrics_bounce_rate") < 0.4).alias("bounce_rate"))
