"""Video, manifest and page jobs over the landed ``api_payloads`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import pages as pg
from adloom.operators import report_files as rf
from adloom.operators import videos as vd
from adloom.plans.report_jobs import good_rows_sql
from adloom.session import checkpointed, scratch_path
from adloom.sources import payloads as pl
from adloom.sources import reports as rp
from adloom.sources.files import write_list_csv
from adloom.sources.tables import table_create, table_scan


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return table_scan(spark, root, "api_payloads")


def video_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per video from the landed video responses."""
    return pl.flatten_video_payloads(_payloads(spark, root))


_VIDEO_JSON = ('{"items": [{"id": "VARCHAR", "snippet": {"title": "VARCHAR", "description": "VARCHAR", '
               '"publishedAt": "VARCHAR", "channelId": "VARCHAR"}, "contentDetails": {"duration": "VARCHAR"}}]}')
_COMMENT_JSON = ('{"items": [{"snippet": {"videoId": "VARCHAR", "topLevelComment": '
                 '{"snippet": {"textOriginal": "VARCHAR"}}}}]}')

VIDEOS_CTE = """
vp AS (SELECT payload_id, fetched_at, from_json(body, '""" + _VIDEO_JSON + """') AS j
       FROM api_payloads WHERE endpoint = 'videos' AND json_valid(body)),
vi AS (SELECT payload_id, fetched_at, unnest(j.items) AS it, generate_subscripts(j.items, 1) AS pos FROM vp),
v AS (SELECT it.id AS video_id, arg_max(it, (fetched_at, payload_id, -pos)) AS it
      FROM vi WHERE it.id IS NOT NULL GROUP BY 1),
videos AS (SELECT video_id, it.snippet.channelId AS channel_id, it.snippet.title AS title,
                  it.snippet.description AS description,
                  TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
                  it.contentDetails.duration AS duration, it.snippet.publishedAt AS published_text
           FROM v)"""

_COMMENTS_CTE = """
cp AS (SELECT payload_id, fetched_at, from_json(body, '""" + _COMMENT_JSON + """') AS j
       FROM api_payloads WHERE endpoint = 'commentThreads' AND json_valid(body)),
ci AS (SELECT payload_id, fetched_at, unnest(j.items) AS it, generate_subscripts(j.items, 1) AS pos FROM cp),
cl AS (SELECT it.snippet.videoId AS video_id, COUNT(*) AS comment_count,
              list(it.snippet.topLevelComment.snippet.textOriginal ORDER BY fetched_at, payload_id, pos) AS all_c
       FROM ci WHERE it.snippet.videoId IS NOT NULL GROUP BY 1)"""

VIDEO_PAYLOAD_FLATTEN_SQL = "WITH " + VIDEOS_CTE + """
SELECT video_id, channel_id, title, description, published_at, duration FROM videos
"""


def video_duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Each video's duration in seconds."""
    return vd.video_duration_seconds(pl.flatten_video_payloads(_payloads(spark, root)))


def seconds_sql(d: str) -> str:
    def part(letter: str) -> str:
        return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({d}, '(\\d+){letter}', 1), '') AS BIGINT), 0)"
    return f"CASE WHEN {d} IS NOT NULL THEN {part('H')} * 3600 + {part('M')} * 60 + {part('S')} END"


VIDEO_DURATION_SECONDS_SQL = "WITH " + VIDEOS_CTE + """
SELECT video_id, duration, """ + seconds_sql("duration") + """ AS seconds FROM videos
"""


def total_video_duration(spark: SparkSession, root: str) -> DataFrame:
    """Total running time per channel, in seconds and as h:m:s."""
    return vd.total_video_duration(pl.flatten_video_payloads(_payloads(spark, root)))


TOTAL_VIDEO_DURATION_SQL = "WITH " + VIDEOS_CTE + """,
t AS (SELECT channel_id, COUNT(*) AS video_count,
             SUM(COALESCE(""" + seconds_sql("duration") + """, 0))::BIGINT AS total_seconds
      FROM videos GROUP BY 1)
SELECT channel_id, video_count, total_seconds,
       (total_seconds // 3600) || ':' || ((total_seconds % 3600) // 60) || ':' || (total_seconds % 60) AS hms
FROM t
"""


def video_comments_list(spark: SparkSession, root: str) -> DataFrame:
    """Each video's first hundred top-level comments in payload order."""
    p = _payloads(spark, root)
    return vd.video_comments_list(pl.flatten_video_payloads(p), p)


VIDEO_COMMENTS_LIST_SQL = "WITH " + VIDEOS_CTE + "," + _COMMENTS_CTE + """
SELECT videos.video_id, COALESCE(cl.all_c[1:100], []::VARCHAR[]) AS comments,
       COALESCE(cl.comment_count, 0) AS comment_count
FROM videos LEFT JOIN cl USING (video_id)
"""

HASHTAGS_SQL = (r"list_transform(list_filter(regexp_split_to_array(COALESCE(description, ''), "
             r"'[\s\x{0B}\x{85}\p{Z}]+'), lambda t: starts_with(t, '#')), lambda t: trim(t, '#'))")


def channel_video_digest(spark: SparkSession, root: str) -> DataFrame:
    """Recent videos per channel with hashtags and comments, also exported as CSV.

    The CSV writes the list columns as JSON arrays and quotes multi-line text.
    """
    p = _payloads(spark, root)
    digest = checkpointed(vd.channel_video_digest(pl.flatten_video_payloads(p), p))
    write_list_csv(digest, scratch_path(spark, "channel_video_digest"))
    return digest


CHANNEL_VIDEO_DIGEST_SQL = "WITH " + VIDEOS_CTE + "," + _COMMENTS_CTE + """
SELECT channel_id, videos.video_id, title, description, """ + HASHTAGS_SQL + """ AS hashtags,
       COALESCE(cl.all_c[1:200], []::VARCHAR[]) AS comments
FROM videos LEFT JOIN cl USING (video_id)
WHERE published_at >= TIMESTAMPTZ '2025-01-24 00:00:00+00'
"""


def video_search_digest(spark: SparkSession, root: str) -> DataFrame:
    """Top five videos per channel for the keyword 'exam'."""
    p = _payloads(spark, root)
    return vd.video_search_digest(pl.flatten_video_payloads(p), p)


VIDEO_SEARCH_DIGEST_SQL = "WITH " + VIDEOS_CTE + "," + _COMMENTS_CTE + """,
s AS (SELECT *, (len(regexp_extract_all(lower(COALESCE(title, '')), 'exam'))
                 + len(regexp_extract_all(lower(COALESCE(description, '')), 'exam')))::BIGINT AS score
      FROM videos),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, video_id) AS rn
      FROM s WHERE score > 0)
SELECT channel_id, r.video_id, score, title, """ + HASHTAGS_SQL + """ AS hashtags,
       COALESCE(cl.all_c[1:100], []::VARCHAR[]) AS comments
FROM r LEFT JOIN cl USING (video_id) WHERE rn <= 5
"""


def report_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Download manifest of reports created in the last ten days."""
    return vd.report_manifest(_payloads(spark, root))


_REPORTS_JSON = ('{"reports": [{"id": "VARCHAR", "jobId": "VARCHAR", "startTime": "VARCHAR", '
                 '"createTime": "VARCHAR", "downloadUrl": "VARCHAR"}]}')
_JOBS_JSON = '{"jobs": [{"id": "VARCHAR", "reportTypeId": "VARCHAR"}]}'

LISTED_REPORTS_CTE = """
lp AS (SELECT payload_id, fetched_at, from_json(body, '""" + _REPORTS_JSON + """') AS j
       FROM api_payloads WHERE endpoint = 'reports' AND json_valid(body)),
li AS (SELECT payload_id, fetched_at, unnest(j.reports) AS r, generate_subscripts(j.reports, 1) AS pos FROM lp),
lr AS (SELECT r.id AS id, arg_max(r, (fetched_at, payload_id, -pos)) AS r FROM li WHERE r.id IS NOT NULL GROUP BY 1),
kp AS (SELECT payload_id, fetched_at, request_key, from_json(body, '""" + _JOBS_JSON + """') AS j
       FROM api_payloads WHERE endpoint = 'reportingJobs' AND json_valid(body)),
ki AS (SELECT payload_id, fetched_at, request_key, unnest(j.jobs) AS r, generate_subscripts(j.jobs, 1) AS pos FROM kp),
kl AS (SELECT r.id AS job_id, arg_max(struct_pack(t := r.reportTypeId, c := request_key),
                                      (fetched_at, payload_id, -pos)) AS job FROM ki WHERE r.id IS NOT NULL GROUP BY 1),
listed AS (SELECT id, job.t AS report_type, job.c AS channel_id, TRY_CAST(r.startTime AS TIMESTAMPTZ)::DATE AS day,
                  TRY_CAST(r.createTime AS TIMESTAMPTZ) AS created, r.downloadUrl AS url
           FROM lr LEFT JOIN kl ON r.jobId = job_id)"""

REPORT_MANIFEST_SQL = """
WITH rp AS (SELECT payload_id, fetched_at, from_json(body, '""" + _REPORTS_JSON + """') AS j
            FROM api_payloads WHERE endpoint = 'reports' AND json_valid(body)),
ri AS (SELECT payload_id, fetched_at, unnest(j.reports) AS r, generate_subscripts(j.reports, 1) AS pos FROM rp),
rr AS (SELECT *, CAST(TRY_CAST(r.createTime AS TIMESTAMPTZ) AS DATE) AS creation_date FROM ri
       WHERE r.id IS NOT NULL),
rl AS (SELECT r.id AS id, arg_max(r, (fetched_at, payload_id, -pos)) AS r,
              arg_max(creation_date, (fetched_at, payload_id, -pos)) AS creation_date
       FROM rr WHERE creation_date >= DATE '2025-01-21' GROUP BY 1),
jp AS (SELECT payload_id, fetched_at, from_json(body, '""" + _JOBS_JSON + """') AS j
       FROM api_payloads WHERE endpoint = 'reportingJobs' AND json_valid(body)),
ji AS (SELECT payload_id, fetched_at, unnest(j.jobs) AS r, generate_subscripts(j.jobs, 1) AS pos FROM jp),
jl AS (SELECT r.id AS job_id, arg_max(r.reportTypeId, (fetched_at, payload_id, -pos)) AS report_type
       FROM ji WHERE r.id IS NOT NULL GROUP BY 1)
SELECT id, r.jobId AS "jobId", jl.report_type, TRY_CAST(r.startTime AS TIMESTAMPTZ) AS "startTime",
       TRY_CAST(r.createTime AS TIMESTAMPTZ) AS "createTime", creation_date, r.downloadUrl AS "downloadUrl",
       CASE WHEN jl.report_type IS NOT NULL THEN jl.report_type || '_' || id || '.csv' END AS file_name
FROM rl LEFT JOIN jl ON r.jobId = jl.job_id
"""


def video_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """Create the video dimension table for recently active videos.

    The table is created under a declared four-string schema at a new path
    below the shared folder; creating it where it exists fails.
    """
    active = rf.recently_active_videos(table_scan(spark, root, "report_lines"))
    dim = vd.video_dimension(active, pl.flatten_video_payloads(_payloads(spark, root), keep_published_text=True,
                                                               only=active))
    path = scratch_path(spark, "video_dimension")
    table_create(dim, path, vd.VIDEO_DIMENSION_SCHEMA)
    return spark.read.schema(vd.VIDEO_DIMENSION_SCHEMA).parquet(path)


VIDEO_DIMENSION_BUILD_SQL = good_rows_sql(rp.USER_ACTIVITY) + """,
""" + VIDEOS_CTE + """,
a AS (SELECT DISTINCT video_id FROM g WHERE date >= DATE '2025-01-28' ORDER BY video_id LIMIT 50)
SELECT a.video_id, videos.title, videos.duration, videos.published_text AS publish_date
FROM a JOIN videos USING (video_id)
"""


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title of each page from its URL."""
    return pg.page_titles(table_scan(spark, root, "pages", ["page_id", "url"]))


PAGE_TITLES_SQL = """
SELECT page_id, url,
  replace(CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
               THEN regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', ''), '^([^?#]*)', 1)
               ELSE url END, '_', ' ') AS t0
FROM pages
"""


def _title_sql() -> str:
    return """
WITH t AS (""" + PAGE_TITLES_SQL + """)
SELECT page_id, url, CASE WHEN t0 IS NULL THEN NULL ELSE split_part(t0, '/', -1) END AS title FROM t
"""


PAGE_TITLES_SQL = _title_sql()

