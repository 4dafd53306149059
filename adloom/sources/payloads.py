"""Landed API responses: ``(payload_id, endpoint, request_key, fetched_at, body)``.

Bodies are parsed with ``from_json`` against declared schemas; a body that
does not parse (truncated, an error object) yields no items. Where the same
entity arrives in several payloads, the copy from the latest ``fetched_at``
(ties: greater ``payload_id``, then the first position in its array) wins,
chosen with ``max_by`` aggregates, so no window sorts an entity's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


VIDEO_ITEM = StructType([
    StructField("id", StringType()),
    StructField("snippet", StructType(_s("title", "description", "publishedAt", "channelId"))),
    StructField("contentDetails", StructType(_s("duration"))),
])
VIDEOS_BODY = StructType([StructField("items", ArrayType(VIDEO_ITEM))])

COMMENT_ITEM = StructType([
    StructField("snippet", StructType([
        StructField("videoId", StringType()),
        StructField("topLevelComment", StructType([
            StructField("snippet", StructType(_s("textOriginal")))]))]))])
COMMENTS_BODY = StructType([StructField("items", ArrayType(COMMENT_ITEM))])

REPORTS_BODY = StructType([StructField("reports", ArrayType(StructType(
    _s("id", "jobId", "startTime", "endTime", "createTime", "downloadUrl"))))])
JOBS_BODY = StructType([StructField("jobs", ArrayType(StructType(_s("id", "name", "reportTypeId", "createTime"))))])

SEARCH_BODY = StructType([StructField("items", ArrayType(StructType([
    StructField("id", StructType(_s("videoId"))),
    StructField("snippet", StructType(_s("title", "description", "publishedAt", "channelId")))])))])


def _parsed(payloads: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    return payloads.where(F.col("endpoint") == endpoint).select(
        "payload_id", "fetched_at", F.from_json("body", schema, {"mode": "PERMISSIVE"}).alias("j"))


def latest_copy(df: DataFrame, key: str, value_cols: list[str], pos_col: str = "pos") -> DataFrame:
    """One row per ``key``: the values from the latest fetch (ties: greater
    payload id, then the earliest array position)."""
    order = F.struct(F.col("fetched_at"), F.col("payload_id"), (-F.col(pos_col)).alias("_neg_pos"))
    picked = df.groupBy(key).agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def video_items(payloads: DataFrame) -> DataFrame:
    """Every video item of every parseable ``videos`` body, with its position."""
    p = _parsed(payloads, "videos", VIDEOS_BODY)
    items = p.select("payload_id", "fetched_at", F.posexplode("j.items").alias("pos", "it"))
    return items.where(F.col("it.id").isNotNull()).select(
        "payload_id", "fetched_at", "pos",
        F.col("it.id").alias("video_id"),
        F.col("it.snippet.channelId").alias("channel_id"),
        F.col("it.snippet.title").alias("title"),
        F.col("it.snippet.description").alias("description"),
        F.col("it.snippet.publishedAt").alias("published_text"),
        F.col("it.contentDetails.duration").alias("duration"))


def flatten_video_payloads(payloads: DataFrame, keep_published_text: bool = False,
                           only: DataFrame | None = None) -> DataFrame:
    """One row per distinct video: id, channel, title, description (as
    given, multi-line kept), publish time (UTC timestamp) and ISO duration.
    ``only`` (a frame with ``video_id``) restricts the work to those videos
    before the latest copy of each is chosen."""
    items = video_items(payloads)
    if only is not None:
        items = items.join(only.select("video_id").distinct(), "video_id", "left_semi")
    cols = ["channel_id", "title", "description", "published_text", "duration"]
    latest = latest_copy(items, "video_id", cols)
    out = latest.select("video_id", "channel_id", "title", "description",
                        F.try_to_timestamp("published_text").alias("published_at"), "duration",
                        "published_text")
    return out if keep_published_text else out.drop("published_text")


def comment_items(payloads: DataFrame) -> DataFrame:
    """Every top-level comment of every parseable ``commentThreads`` body,
    with the payload order keys."""
    p = _parsed(payloads, "commentThreads", COMMENTS_BODY)
    items = p.select("payload_id", "fetched_at", F.posexplode("j.items").alias("pos", "it"))
    return items.select(
        F.col("it.snippet.videoId").alias("video_id"), "fetched_at", "payload_id", "pos",
        F.col("it.snippet.topLevelComment.snippet.textOriginal").alias("text")) \
        .where(F.col("video_id").isNotNull())


def report_listings(payloads: DataFrame) -> DataFrame:
    """Every report of every parseable ``reports`` body."""
    p = _parsed(payloads, "reports", REPORTS_BODY)
    r = p.select("payload_id", "fetched_at", F.posexplode("j.reports").alias("pos", "r"))
    return r.where(F.col("r.id").isNotNull()).select("payload_id", "fetched_at", "pos", "r.*")


def reporting_jobs(payloads: DataFrame) -> DataFrame:
    """One row per reporting job id: its latest name and report type."""
    p = _parsed(payloads, "reportingJobs", JOBS_BODY)
    j = p.select("payload_id", "fetched_at", F.posexplode("j.jobs").alias("pos", "r"))
    j = j.where(F.col("r.id").isNotNull()).select(
        "payload_id", "fetched_at", "pos", F.col("r.id").alias("job_id"),
        F.col("r.name").alias("name"), F.col("r.reportTypeId").alias("reportTypeId"))
    return latest_copy(j, "job_id", ["name", "reportTypeId"])


def job_channels(payloads: DataFrame) -> DataFrame:
    """One row per reporting job id: report type and channel of the latest payload that lists it."""
    p = payloads.where(F.col("endpoint") == "reportingJobs").select(
        "payload_id", "fetched_at", "request_key", F.from_json("body", JOBS_BODY, {"mode": "PERMISSIVE"}).alias("j"))
    j = p.select("payload_id", "fetched_at", F.col("request_key").alias("channel_id"),
                 F.posexplode("j.jobs").alias("pos", "r")).where(F.col("r.id").isNotNull())
    return latest_copy(j.select("*", F.col("r.id").alias("job_id"), F.col("r.reportTypeId").alias("report_type")),
                       "job_id", ["report_type", "channel_id"])
