"""Channel analytics over landed daily report files.

Report days are often delivered more than once. These operators count each
(date, channel) once, from its newest delivery (the rule the day reconcile
applies to stored tables), so re-deliveries never double a channel's
numbers.

All are plain aggregations: rows are reduced map-side per (channel, day),
(channel, week) or (channel, value) before any shuffle, so a channel holding
a large share of all rows is combined in every task rather than in one; the
only window (the weekly trend's ``lag``) runs over one row per channel-week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.dates import as_date, week_number
from adloom.operators.marks import latest_delivery
from adloom.sources import reports as rp


def delivered_rows(lines: DataFrame, report_type: str) -> DataFrame:
    """Typed good rows of one report type, each channel-day from its newest
    delivery only, with ``file_name`` and ``line_no``."""
    parsed = rp.parse_lines(lines, [report_type]).where(F.col("status") == "good")
    rows = rp.typed_rows(parsed, rp.columns_of(report_type), ["file_name", "line_no", "landed_at"])
    return latest_delivery(rows).drop("landed_at")


def _in_range(rows: DataFrame, start, end) -> DataFrame:
    """Rows dated from ``start`` to ``end`` inclusive; an open end is unbounded."""
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(as_date(end)))
    return rows


def channel_daily_activity(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per channel and day between ``start`` and ``end`` (inclusive, open by
    default): views, watch time, likes, comments, shares, subscribers gained
    and lost, the net subscriber change and the number of distinct videos
    with activity."""
    rows = _in_range(delivered_rows(lines, rp.USER_ACTIVITY), start, end)
    return rows.groupBy("channel_id", "date").agg(
        F.sum("views").alias("views"),
        F.sum("watch_time_minutes").alias("watch_time_minutes"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
        F.sum("shares").alias("shares"),
        F.sum("subscribers_gained").alias("subscribers_gained"),
        F.sum("subscribers_lost").alias("subscribers_lost"),
        (F.sum("subscribers_gained") - F.sum("subscribers_lost")).alias("net_subscribers"),
        F.countDistinct("video_id").alias("videos"))


def channel_subscriber_trend(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per channel and Sunday-start week (``<year>-<week>``): subscribers
    gained and lost, the net change, views, the channel's previous active
    week and the change in net subscribers since it (NULL for the first).

    Daily rows are reduced map-side to one row per (channel, week); the
    ``lag`` window then runs per channel over those weekly rows only.
    """
    rows = _in_range(delivered_rows(lines, rp.USER_ACTIVITY), start, end)
    weekly = rows.groupBy("channel_id", F.year("date").alias("year"), week_number("date").alias("week")).agg(
        F.sum("subscribers_gained").alias("subscribers_gained"),
        F.sum("subscribers_lost").alias("subscribers_lost"),
        F.sum("views").alias("views"))
    weekly = weekly.withColumn("net_subscribers", F.col("subscribers_gained") - F.col("subscribers_lost")) \
        .withColumn("week_year", F.concat_ws("-", F.col("year").cast("string"), F.col("week").cast("string")))
    order = Window.partitionBy("channel_id").orderBy("year", "week")
    return weekly.select(
        "channel_id", "week_year", "subscribers_gained", "subscribers_lost", "net_subscribers", "views",
        F.lag("week_year").over(order).alias("previous_week_year"),
        (F.col("net_subscribers") - F.lag("net_subscribers").over(order)).alias("net_change"),
        "year", "week").orderBy("channel_id", "year", "week").drop("year", "week")


def channel_breakdown(rows: DataFrame, dimension: str, measures: list[str], share_of: str,
                      share_name: str) -> DataFrame:
    """Per channel and value of ``dimension``: the sums of ``measures`` and
    the value's share of the channel's total ``share_of`` (NULL when that
    total is 0 or missing).

    Channel totals are a second aggregate of the (channel, value) totals,
    joined back on the channel: both sides hold one row per group, so a
    channel with most of the rows never meets its raw rows in a join.
    """
    per_value = rows.groupBy("channel_id", dimension).agg(*[F.sum(m).alias(m) for m in measures])
    per_channel = per_value.groupBy(F.col("channel_id").alias("_ch")).agg(F.sum(share_of).alias("_total"))
    joined = per_value.join(per_channel, F.col("channel_id").eqNullSafe(F.col("_ch")))
    share = F.when(F.col("_total") > 0, F.col(share_of) / F.col("_total"))
    return joined.select("channel_id", dimension, *measures, share.alias(share_name))


def device_view_share(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per channel and device type between ``start`` and ``end`` (inclusive,
    open by default): views, watch time and the device's share of the
    channel's views (NULL when the channel has no views)."""
    rows = _in_range(delivered_rows(lines, rp.DEVICE_OS), start, end)
    return channel_breakdown(rows, "device_type", ["views", "watch_time_minutes"], "views", "view_share")


def traffic_source_views(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per channel and traffic source type: views, watch time and the
    source's share of the channel's views, from the Traffic sources reports."""
    rows = _in_range(delivered_rows(lines, rp.TRAFFIC_SOURCE), start, end)
    return channel_breakdown(rows, "traffic_source_type", ["views", "watch_time_minutes"], "views", "view_share")


def sharing_service_shares(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per channel and sharing service: shares and the service's share of
    the channel's shares, from the Sharing service reports."""
    rows = _in_range(delivered_rows(lines, rp.SHARING_SERVICE), start, end)
    return channel_breakdown(rows, "sharing_service", ["shares"], "shares", "share_of_shares")


def views_crosscheck(rows: DataFrame) -> DataFrame:
    """A channel's views by day as three report types give them, and whether they agree.

    ``rows`` holds the typed rows of the three types; a type without rows for
    a day has no total.
    """
    types = {"activity_views": rp.USER_ACTIVITY, "device_views": rp.DEVICE_OS, "traffic_views": rp.TRAFFIC_SOURCE}
    totals = rows.groupBy("channel_id", "date").agg(*[
        F.sum(F.when(F.col("report_type") == t, F.coalesce("views", F.lit(0)))).alias(name) for name, t in types.items()])
    differ = F.greatest(*types) != F.least(*types)  # both skip missing totals
    missing = F.greatest(*[F.col(name).isNull() for name in types])
    return totals.withColumn("status", F.when(differ, "differs").when(missing, "incomplete").otherwise("agrees"))
