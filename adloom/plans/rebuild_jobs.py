"""Jobs on report tables that are rebuilt from all landed files, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import channel_reports as cr
from adloom.operators import video_coverage
from adloom.operators import videos as vd
from adloom.plans.report_jobs import all_good_days_sql, newest_delivery_sql
from adloom.plans.report_rebuild import ALL_TYPES, current_report_rows, day_deliveries, rebuild_report_tables
from adloom.plans.report_ingest import typed_report_rows
from adloom.plans.video_jobs import HASHTAGS_SQL, LISTED_REPORTS_CTE, VIDEOS_CTE, seconds_sql
from adloom.session import checkpointed, scratch_path
from adloom.sources import payloads as pl
from adloom.sources import reports as rp
from adloom.sources.tables import table_scan


def report_tables_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every report table and say which file each channel's day came from."""
    return rebuild_report_tables(table_scan(spark, root, "report_lines"), scratch_path(spark, "report-tables"))


REPORT_TABLES_REBUILD_SQL = all_good_days_sql() + """
SELECT report_type, date, channel_id, arg_max(file_name, (landed, file_name)) AS file_name,
       arg_max(n, (landed, file_name)) AS rows_stored, COUNT(*) AS deliveries,
       (SUM(n) - arg_max(n, (landed, file_name)))::BIGINT AS rows_replaced
FROM days GROUP BY 1, 2, 3
"""


def _performance(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    videos = pl.flatten_video_payloads(table_scan(spark, root, "api_payloads"))
    activity = current_report_rows(table_scan(spark, root, "report_lines"), [rp.USER_ACTIVITY])
    return videos, vd.video_performance(activity, videos)


def video_performance_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write one table of all videos with metadata and activity, and return it."""
    target = scratch_path(spark, "video_performance")
    _performance(spark, root)[1].write.parquet(target)
    return spark.read.parquet(target)


_PERFORMANCE_CTES = newest_delivery_sql(rp.USER_ACTIVITY) + ", " + VIDEOS_CTE + """,
ids AS (SELECT video_id FROM x WHERE channel_id IS NOT NULL AND video_id IS NOT NULL UNION SELECT video_id FROM videos),
perf AS (
  SELECT ids.video_id, v.title, v.published_at, """ + seconds_sql("v.duration") + """ AS seconds,
         COALESCE(SUM(views), 0)::BIGINT AS views, COALESCE(SUM(likes), 0)::BIGINT AS likes,
         COALESCE(SUM(comments), 0)::BIGINT AS comments, COALESCE(SUM(shares), 0)::BIGINT AS shares,
         COALESCE(SUM(watch_time_minutes), 0) AS watch_time_minutes,
         COALESCE(SUM(COALESCE(subscribers_gained, 0) - COALESCE(subscribers_lost, 0)), 0)::BIGINT AS net_subscribers,
         CASE WHEN v.published_at IS NOT NULL THEN COALESCE(SUM(views) FILTER (WHERE
           date BETWEEN v.published_at::DATE AND v.published_at::DATE + 6), 0)::BIGINT END AS first_week_views
  FROM ids LEFT JOIN videos v USING (video_id) LEFT JOIN (FROM x WHERE channel_id IS NOT NULL) x USING (video_id)
  GROUP BY ids.video_id, v.title, v.published_at, v.duration)"""

VIDEO_PERFORMANCE_MART_SQL = _PERFORMANCE_CTES + " SELECT * FROM perf"


def hashtag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Videos, views and minutes watched of every hashtag."""
    return vd.hashtag_performance(*_performance(spark, root))


HASHTAG_PERFORMANCE_SQL = _PERFORMANCE_CTES + """,
t AS (SELECT video_id, unnest(list_distinct(list_transform(""" + HASHTAGS_SQL + """, lambda t: lower(t)))) AS hashtag
      FROM videos)
SELECT hashtag, COUNT(*) AS videos, SUM(views)::BIGINT AS views, SUM(watch_time_minutes) AS watch_time_minutes,
       SUM(views) / COUNT(*) AS views_per_video
FROM t JOIN perf USING (video_id) WHERE hashtag <> '' GROUP BY 1
"""


def keyword_video_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which keywords the channels' videos cover, and what is spent on those without a video."""
    videos, performance = _performance(spark, root)
    # Stored, since words are counted before they are matched: payloads and reports are then parsed once.
    watched = checkpointed(videos.select("video_id", "title", "description").join(performance.select("video_id", "views"), "video_id"))
    return video_coverage.keyword_video_coverage(
        table_scan(spark, root, "keyword_stats", ["KeywordText", "Currency", "Clicks", "Conversion", "Cost"]), watched)


def _words_sql(text: str) -> str:
    return f"""list_sort(list_distinct(list_filter(regexp_split_to_array(lower(translate({text}, '[]"+#', '')),
               '[\\s\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+'), lambda x: x <> '')))"""


KEYWORD_VIDEO_COVERAGE_SQL = _PERFORMANCE_CTES + f""",
k AS (SELECT {_words_sql('"KeywordText"')} AS words, "Currency", SUM("Clicks")::BIGINT AS clicks,
             SUM("Conversion")::BIGINT AS conversions, COALESCE(SUM(CASE WHEN NOT isnan("Cost") THEN "Cost" END), 0) AS cost
      FROM keyword_stats GROUP BY 1, 2 HAVING len(words) > 0),
t AS (SELECT video_id, perf.views, {_words_sql("concat_ws(' ', videos.title, description)")} AS held
      FROM videos JOIN perf USING (video_id)),
m AS (SELECT words, COUNT(*) AS videos, arg_min(video_id, (-t.views, video_id)) AS best_video_id, MAX(t.views) AS best_video_views
      FROM (SELECT DISTINCT words FROM k) JOIN t ON list_has_all(held, words) GROUP BY 1)
SELECT array_to_string(words, ' ') AS keyword, "Currency", clicks, conversions, cost, COALESCE(videos, 0) AS videos,
       best_video_id, best_video_views
FROM k LEFT JOIN m USING (words)
"""


def report_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Listed reports whose channel and day were never loaded.

    Listed reports without a known job can't be placed; they are written to
    a table of their own.
    """
    lines = table_scan(spark, root, "report_lines")
    listed = vd.listed_reports(table_scan(spark, root, "api_payloads"))
    listed.where("report_type is null or channel_id is null").write.parquet(scratch_path(spark, "reports_without_job"))
    good, _ = typed_report_rows(lines, ALL_TYPES)
    return vd.refetch_list(listed, day_deliveries(good, lines))


REPORT_REFETCH_LIST_SQL = all_good_days_sql() + ", " + LISTED_REPORTS_CTE + """
SELECT report_type, channel_id, day, arg_max(id, (COALESCE(created, TIMESTAMPTZ '0001-01-01'), id)) AS id,
       arg_max(url, (COALESCE(created, TIMESTAMPTZ '0001-01-01'), id)) AS "downloadUrl",
       COUNT(DISTINCT id) AS listed_reports
FROM listed WHERE report_type IS NOT NULL AND channel_id IS NOT NULL AND day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM days WHERE days.report_type = listed.report_type
                  AND days.channel_id = listed.channel_id AND days.date = listed.day)
GROUP BY 1, 2, 3
"""


def report_views_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Channel days on which activity, device and traffic reports give different views."""
    return cr.views_crosscheck(current_report_rows(
        table_scan(spark, root, "report_lines"), [rp.USER_ACTIVITY, rp.DEVICE_OS, rp.TRAFFIC_SOURCE]))


REPORT_VIEWS_CROSSCHECK_SQL = "WITH " + ", ".join(
    f"""{alias} AS ({newest_delivery_sql(report_type)}
  SELECT channel_id, date, SUM(COALESCE(views, 0))::BIGINT AS {alias} FROM x WHERE channel_id IS NOT NULL GROUP BY 1, 2)"""
    for alias, report_type in (("activity_views", rp.USER_ACTIVITY), ("device_views", rp.DEVICE_OS),
                               ("traffic_views", rp.TRAFFIC_SOURCE))) + """
SELECT channel_id, date, activity_views, device_views, traffic_views,
       CASE WHEN greatest(activity_views, device_views, traffic_views) <> least(activity_views, device_views, traffic_views)
            THEN 'differs'
            WHEN activity_views IS NULL OR device_views IS NULL OR traffic_views IS NULL THEN 'incomplete'
            ELSE 'agrees' END AS status
FROM activity_views FULL JOIN device_views USING (channel_id, date) FULL JOIN traffic_views USING (channel_id, date)
"""
