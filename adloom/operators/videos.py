"""Video metadata from landed API payloads: durations, comments, digests,
the report download manifest and the video dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adloom.functions.dates import days_before, timestamp_days_before
from adloom.functions.numbering import top_k_per_group
from adloom.functions.text import extract_hashtags, iso_duration_seconds, seconds_to_hms
from adloom.sources import payloads as pl

DEFAULT_AS_OF = "2025-01-31"

VIDEO_DIMENSION_SCHEMA = StructType([
    StructField("video_id", StringType()), StructField("title", StringType()),
    StructField("duration", StringType()), StructField("publish_date", StringType())])


def video_duration_seconds(videos: DataFrame) -> DataFrame:
    """Each video's ISO duration and its seconds (days ignored; NULL stays NULL)."""
    return videos.select("video_id", "duration", iso_duration_seconds("duration").alias("seconds"))


def total_video_duration(videos: DataFrame, keys=("channel_id",)) -> DataFrame:
    """Per channel: video count, total seconds and ``h:m:s`` (a NULL duration counts 0)."""
    secs = F.coalesce(iso_duration_seconds("duration"), F.lit(0))
    g = videos.groupBy(*keys).agg(F.count(F.lit(1)).alias("video_count"), F.sum(secs).alias("total_seconds"))
    return g.select(*keys, "video_count", "total_seconds", seconds_to_hms("total_seconds").alias("hms"))


def first_comments(payloads: DataFrame, limit: int = 100, only: DataFrame | None = None) -> DataFrame:
    """Per video: its first ``limit`` top-level comments in payload order
    (fetch time, payload id, item position) and the count before the limit.

    A video with very many comments is handled by a salted two-stage top-k,
    so its comments are never sorted in one task. ``only`` (a frame with
    ``video_id``) restricts the work to those videos' comments up front.
    """
    items = pl.comment_items(payloads)
    if only is not None:
        items = items.join(only.select("video_id").distinct(), "video_id", "left_semi")
    counts = items.groupBy("video_id").agg(F.count(F.lit(1)).alias("comment_count"))
    order = ["fetched_at", "payload_id", "pos"]
    top = top_k_per_group(items, ["video_id"], order, limit, ["payload_id", "pos"])
    lists = top.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, "text"))).alias("_c"))
    lists = lists.select("video_id", F.transform("_c", lambda c: c["text"]).alias("comments"))
    return counts.join(lists, "video_id", "left")


def video_comments_list(videos: DataFrame, payloads: DataFrame, limit: int = 100) -> DataFrame:
    """Every video with the list of its first comments (``[]`` when none)."""
    c = first_comments(payloads, limit)
    return videos.select("video_id").join(c, "video_id", "left").select(
        "video_id", F.coalesce("comments", F.array().cast("array<string>")).alias("comments"),
        F.coalesce("comment_count", F.lit(0)).alias("comment_count"))


def channel_video_digest(videos: DataFrame, payloads: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7,
                         limit: int = 200) -> DataFrame:
    """Each channel's videos published since ``as_of - days`` with title,
    description, hashtags and first comments."""
    recent = videos.where(F.col("published_at") >= timestamp_days_before(as_of, days))
    c = first_comments(payloads, limit, only=recent).select("video_id", "comments")
    return recent.join(c, "video_id", "left").select(
        "channel_id", "video_id", "title", "description",
        extract_hashtags("description").alias("hashtags"),
        F.coalesce("comments", F.array().cast("array<string>")).alias("comments"))


def keyword_count(col: str, keyword: str):
    """Non-overlapping, case-insensitive occurrences of a literal keyword."""
    pattern = "(?iu)" + "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.coalesce(F.regexp_count(F.col(col), F.lit(pattern)), F.lit(0))


def video_search_digest(videos: DataFrame, payloads: DataFrame, keyword: str = "exam", k: int = 5,
                        comment_limit: int = 100) -> DataFrame:
    """Per channel, the ``k`` videos with most keyword matches in title plus
    description (score > 0; ties by id), with hashtags and comments."""
    scored = videos.withColumn("score", (keyword_count("title", keyword)
                                         + keyword_count("description", keyword)).cast("long")) \
        .where(F.col("score") > 0)
    top = top_k_per_group(scored, ["channel_id"], [F.desc("score"), "video_id"], k, ["video_id"])
    c = first_comments(payloads, comment_limit, only=top).select("video_id", "comments")
    return top.join(c, "video_id", "left").select(
        "channel_id", "video_id", "score", "title", extract_hashtags("description").alias("hashtags"),
        F.coalesce("comments", F.array().cast("array<string>")).alias("comments"))


def report_manifest(payloads: DataFrame, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Download manifest of reports created since ``as_of - days``: one row
    per report id (latest listing wins), its job's report type, and the
    derived ``<reportTypeId>_<id>.csv`` file name."""
    reports = pl.report_listings(payloads).withColumn(
        "creation_date", F.to_date(F.try_to_timestamp("createTime")))
    recent = reports.where(F.col("creation_date") >= days_before(as_of, days))
    latest = pl.latest_copy(recent, "id", ["jobId", "startTime", "createTime", "creation_date", "downloadUrl"])
    jobs = pl.reporting_jobs(payloads).select(F.col("job_id").alias("jobId"),
                                              F.col("reportTypeId").alias("report_type"))
    out = latest.join(jobs, "jobId", "left")
    return out.select(
        "id", "jobId", "report_type", F.try_to_timestamp("startTime").alias("startTime"),
        F.try_to_timestamp("createTime").alias("createTime"), "creation_date", "downloadUrl",
        F.when(F.col("report_type").isNotNull(),
               F.concat("report_type", F.lit("_"), "id", F.lit(".csv"))).alias("file_name"))


def video_dimension(active_ids: DataFrame, videos_with_text: DataFrame) -> DataFrame:
    """Title, ISO duration and publish text (all strings) for each active
    video id found in the payloads; ids without a match are dropped."""
    return active_ids.join(videos_with_text, "video_id", "inner").select(
        "video_id", "title", "duration", F.col("published_text").alias("publish_date"))


ACTIVITY = ["views", "likes", "comments", "shares", "watch_time_minutes"]


def video_performance(activity: DataFrame, videos: DataFrame, first_days: int = 7) -> DataFrame:
    """Metadata, lifetime activity and views of the first days of every video that either table has.

    Activity is summed by video and day before the one full join; the days
    after publication, which differ by video, are picked from these sums.
    """
    daily = activity.where("video_id is not null").groupBy("video_id", "date").agg(
        *[F.sum(c).alias(c) for c in ACTIVITY],
        (F.coalesce(F.sum("subscribers_gained"), F.lit(0)) - F.coalesce(F.sum("subscribers_lost"), F.lit(0)))
        .alias("net_subscribers"))
    about = videos.select("video_id", "title", "published_at", iso_duration_seconds("duration").alias("seconds"))
    published = F.to_date("published_at")
    early = F.col("date").between(published, F.date_add(published, first_days - 1))
    sums = daily.join(about, "video_id", "full").groupBy("video_id", "title", "published_at", "seconds").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*ACTIVITY, "net_subscribers"]],
        F.sum(F.when(early, F.col("views"))).alias("_early"))
    return sums.withColumn("first_week_views", F.when(F.col("published_at").isNotNull(), F.coalesce("_early", F.lit(0)))) \
        .drop("_early")


def hashtag_performance(videos: DataFrame, performance: DataFrame) -> DataFrame:
    """Videos, views and minutes watched of every hashtag in lower case; a video counts once for each of its own."""
    tags = F.array_distinct(F.transform(extract_hashtags("description"), F.lower))
    tagged = videos.select("video_id", F.explode(tags).alias("hashtag")).where("hashtag != ''")
    g = tagged.join(performance.select("video_id", "views", "watch_time_minutes"), "video_id").groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"),
        F.sum("watch_time_minutes").alias("watch_time_minutes"))
    return g.withColumn("views_per_video", F.col("views") / F.col("videos"))


def listed_reports(payloads: DataFrame) -> DataFrame:
    """Every listed report with its job's channel and report type (NULL where no payload lists the job)."""
    latest = pl.latest_copy(pl.report_listings(payloads), "id", ["jobId", "startTime", "createTime", "downloadUrl"])
    return latest.join(pl.job_channels(payloads).withColumnRenamed("job_id", "jobId"), "jobId", "left").select(
        "id", "jobId", "report_type", "channel_id", F.to_date(F.try_to_timestamp("startTime")).alias("day"),
        F.try_to_timestamp("createTime").alias("created"), "downloadUrl")


def refetch_list(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The newest report of every listed type, channel and day of which ``loaded`` has no row."""
    known = listed.where("report_type is not null and channel_id is not null and day is not null")
    days = loaded.select("report_type", "channel_id", F.col("date").alias("day"))
    newest = F.struct("created", "id", "downloadUrl")  # a missing time is the oldest
    return known.join(days, ["report_type", "channel_id", "day"], "left_anti").groupBy("report_type", "channel_id", "day") \
        .agg(F.max(newest).alias("_r"), F.countDistinct("id").alias("listed_reports")) \
        .select("report_type", "channel_id", "day", "_r.id", "_r.downloadUrl", "listed_reports")
