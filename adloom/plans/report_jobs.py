"""Report-file jobs over the landed ``report_lines`` table.

Jobs that must leave files behind (combined CSVs, loaded tables, rejected
lines) write them to fresh folders below the session's shared folder and
return their audit as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators import channel_reports as cr
from adloom.operators import report_files as rf
from adloom.session import scratch_path
from adloom.sources import reports as rp
from adloom.sources.tables import table_scan


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table_scan(spark, root, "report_lines")


def report_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status of every landed report file."""
    return rf.validate_report_files(_lines(spark, root))


REPORT_FILE_VALIDATION_SQL = """
WITH h AS (SELECT file_name, line AS header FROM report_lines WHERE line_no = 1),
f AS (
  SELECT l.file_name, COUNT(l.line) AS n_lines, any_value(h.header) AS header,
         COUNT(*) FILTER (WHERE l.line_no > 1 AND l.line IS NOT NULL
                          AND NOT COALESCE(l.line = h.header, false)) AS data_rows
  FROM report_lines l LEFT JOIN h USING (file_name) GROUP BY l.file_name),
g AS (SELECT *, list_transform(string_split(COALESCE(header, ''), ','), lambda x: trim(x)) AS hf FROM f)
SELECT file_name,
  CASE WHEN n_lines = 0 THEN 'empty'
       WHEN header IS NULL OR NOT (list_contains(hf, 'date') AND list_contains(hf, 'channel_id'))
         THEN 'missing_column'
       WHEN data_rows = 0 THEN 'header_only' ELSE 'ok' END AS status,
  data_rows
FROM g
"""


def report_file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Target report table of every landed file by its name prefix."""
    return rp.route_files(_lines(spark, root))


_CATALOGUE_SQL = "(VALUES " + ", ".join(f"('{t}', '{p}')" for t, p in rp.CATALOGUE) + ") AS cat(report_type, prefix)"

REPORT_FILE_ROUTING_SQL = """
WITH f AS (SELECT DISTINCT file_name, trim(split_part(file_name, '_', 1)) AS prefix FROM report_lines)
SELECT f.file_name, f.prefix, cat.report_type AS target_table,
       CASE WHEN cat.report_type IS NULL THEN 'unrouted' ELSE 'routed' END AS status
FROM f LEFT JOIN """ + _CATALOGUE_SQL + """ ON lower(f.prefix) = lower(cat.prefix)
"""


def report_file_channel_tags(spark: SparkSession, root: str) -> DataFrame:
    """Channel and tagged file name of each report file, from its first data row."""
    return rf.tag_files_by_channel(_lines(spark, root))


REPORT_FILE_CHANNEL_TAGS_SQL = r"""
WITH h AS (
  SELECT file_name, line AS header,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS hf
  FROM report_lines WHERE line_no = 1),
hc AS (SELECT * FROM h WHERE list_contains(hf, 'channel_id')),
d AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',')[list_position(hc.hf, 'channel_id')] AS channel_id
  FROM report_lines l JOIN hc USING (file_name)
  WHERE l.line_no > 1 AND l.line IS NOT NULL AND l.line <> hc.header
    AND len(string_split(l.line, ',')) = len(hc.hf)),
firsts AS (SELECT file_name, arg_min(channel_id, line_no) AS channel_id FROM d GROUP BY file_name)
SELECT hc.file_name, firsts.channel_id,
       CASE WHEN firsts.channel_id IS NOT NULL
            THEN regexp_replace(hc.file_name, '\.[^.]*$', '') || '_' || firsts.channel_id || '.csv' END
         AS tagged_name,
       CASE WHEN firsts.channel_id IS NOT NULL THEN 'tagged' ELSE 'no_channel' END AS status
FROM hc LEFT JOIN firsts USING (file_name)
"""


def report_combine_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Combine each report type's files into one CSV and summarise them."""
    lines = _lines(spark, root)
    return rf.combine_summary(lines, rf.write_combined_csv(lines, scratch_path(spark, "combined_reports")))


_TYPED_LINES_SQL = """
lt AS (
  SELECT l.*, cat.report_type FROM report_lines l
  JOIN """ + _CATALOGUE_SQL + """ ON lower(trim(split_part(l.file_name, '_', 1))) = lower(cat.prefix))"""

REPORT_COMBINE_BY_TYPE_SQL = """
WITH """ + _TYPED_LINES_SQL + """,
th AS (SELECT report_type, arg_min(line, file_name) AS header FROM lt
       WHERE line_no = 1 AND line IS NOT NULL GROUP BY 1),
c AS (SELECT lt.report_type, lt.line FROM lt LEFT JOIN th USING (report_type)
      WHERE lt.line IS NOT NULL AND trim(lt.line) <> '' AND NOT COALESCE(trim(lt.line) = trim(th.header), false)),
s AS (SELECT report_type, COUNT(*) AS data_lines, COUNT(DISTINCT string_split(line, ',')[1]) AS distinct_dates
      FROM c GROUP BY 1),
fc AS (SELECT report_type, COUNT(DISTINCT file_name) AS files FROM lt GROUP BY 1)
SELECT fc.report_type, fc.files, COALESCE(s.data_lines, 0) AS data_lines,
       COALESCE(s.distinct_dates, 0) AS distinct_dates
FROM fc LEFT JOIN s USING (report_type)
"""


def report_tolerant_load(spark: SparkSession, root: str) -> DataFrame:
    """Per-file tolerant load of the Device and OS files with a bad-line budget.

    Good rows of accepted files and every rejected line (with file and line
    number) are written to their own folders; refused files write nothing.
    """
    audit, good, rejected = rf.tolerant_load(_lines(spark, root))
    good.write.mode("errorifexists").parquet(scratch_path(spark, "device_os_loaded"))
    rejected.write.mode("errorifexists").parquet(scratch_path(spark, "device_os_rejected"))
    return audit


_DOUBLE_RE = rp.DOUBLE_MEASURE
_COUNT_RE = rp.COUNT_MEASURE
_NUMBER_RE = rp.NUMBER


def _parsed_sql(type_filter: str) -> str:
    """DuckDB CTEs ``p``: parsed data lines of the typed files."""
    return """
WITH """ + _TYPED_LINES_SQL + """,
h AS (SELECT file_name, line AS header FROM report_lines WHERE line_no = 1),
p0 AS (
  SELECT lt.*, h.header, string_split(lt.line, ',') AS f,
         list_transform(string_split(h.header, ','), lambda x: trim(x)) AS hf
  FROM lt LEFT JOIN h USING (file_name)
  WHERE lt.line_no > 1 AND lt.line IS NOT NULL """ + type_filter + """),
p AS (
  SELECT *, COALESCE(trim(line) = trim(header), false) AS is_header,
         COALESCE(len(f) = len(hf), false) AS count_ok,
         COALESCE(list_bool_and(list_transform(generate_series(1, len(hf)), lambda i:
             NOT (regexp_matches(hf[i], '""" + _DOUBLE_RE + """') OR regexp_matches(hf[i], '""" + _COUNT_RE + """'))
             OR COALESCE(regexp_matches(f[i], '""" + _NUMBER_RE + """'), false))), false) AS measures_ok,
         CASE WHEN regexp_matches(trim(f[list_position(hf, 'date')]), '^\\d{8}$')
              THEN try_strptime(trim(f[list_position(hf, 'date')]), '%Y%m%d')::DATE END AS d
  FROM p0)"""


REPORT_TOLERANT_LOAD_SQL = _parsed_sql("AND lt.report_type = 'channel_device_os_a2'") + """,
c AS (SELECT file_name, COUNT(*) FILTER (WHERE count_ok AND measures_ok) AS good_rows,
             COUNT(*) FILTER (WHERE NOT (count_ok AND measures_ok)) AS bad_rows
      FROM p WHERE NOT is_header GROUP BY 1),
files AS (SELECT DISTINCT file_name FROM lt WHERE report_type = 'channel_device_os_a2')
SELECT files.file_name, COALESCE(bad_rows, 0) <= 100 AS loaded, COALESCE(good_rows, 0) AS good_rows,
       COALESCE(bad_rows, 0) AS bad_rows
FROM files LEFT JOIN c USING (file_name)
"""


def report_typed_strict_load(spark: SparkSession, root: str) -> DataFrame:
    """Strict positional load of each Device and OS file; any bad row fails it."""
    audit, rows = rf.strict_load(_lines(spark, root))
    rows.write.mode("errorifexists").parquet(scratch_path(spark, "device_os_strict"))
    return audit


def _strict_checks() -> str:
    checks = []
    for i, name in enumerate(rp.columns_of(rp.DEVICE_OS), start=1):
        t = rp.column_type(name)
        if t == "date":
            checks.append(f"(regexp_matches(trim(f[{i}]), '^\\d{{8}}$') AND "
                          f"try_strptime(trim(f[{i}]), '%Y%m%d') IS NOT NULL)")
        elif t == "double":
            checks.append(f"COALESCE(regexp_matches(f[{i}], '{rp.NUMBER}'), false)")
        elif t == "bigint":
            checks.append(f"COALESCE(regexp_matches(f[{i}], '{rp.INTEGER}'), false)")
    return " AND ".join(checks)


REPORT_TYPED_STRICT_LOAD_SQL = """
WITH """ + _TYPED_LINES_SQL + """,
d AS (SELECT file_name, string_split(line, ',') AS f FROM lt
      WHERE report_type = 'channel_device_os_a2' AND line_no > 1 AND line IS NOT NULL),
c AS (SELECT file_name, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT COALESCE(len(f) = """ + str(len(rp.columns_of(rp.DEVICE_OS))) + """ AND """ \
    + _strict_checks() + """, false)) AS bad
      FROM d GROUP BY 1),
files AS (SELECT DISTINCT file_name FROM lt WHERE report_type = 'channel_device_os_a2')
SELECT files.file_name, CASE WHEN COALESCE(bad, 0) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN COALESCE(bad, 0) > 0 THEN 0 ELSE COALESCE(n, 0) END::BIGINT AS rows_loaded
FROM files LEFT JOIN c USING (file_name)
"""


def text_report_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Convert .txt report files to CSV; returns the split fields per line."""
    fields = rf.text_to_csv_fields(_lines(spark, root))
    rf.write_text_as_csv(fields, scratch_path(spark, "text_reports_csv"))
    return fields


TEXT_REPORT_TO_CSV_SQL = r"""
SELECT file_name, line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS fields
FROM report_lines WHERE suffix(file_name, '.txt') AND line IS NOT NULL
"""


def report_metric_coercion(spark: SparkSession, root: str) -> DataFrame:
    """User activity rows typed by column name, bad or missing measures as 0."""
    return rf.coerce_report_metrics(_lines(spark, root))


def _coerced(name: str) -> str:
    v = f"f[list_position(hf, '{name}')]"
    return (f"COALESCE(CASE WHEN regexp_matches({v}, '{rp.NUMBER}') THEN TRY_CAST(trim({v}) AS DOUBLE) END, 0)"
            f"::DOUBLE AS {name}")


def _text(name: str) -> str:
    v = f"f[list_position(hf, '{name}')]"
    return f"CASE WHEN {v} = '' THEN '0' ELSE {v} END AS {name}"


REPORT_METRIC_COERCION_SQL = _parsed_sql("AND lt.report_type = 'channel_basic_a2'") + """
SELECT d AS date, """ + ", ".join([_text("channel_id"), _text("video_id"), _coerced("views"), _coerced("likes"),
                                   _coerced("watch_time_minutes"), _coerced("subscribers_gained")]) + """
FROM p WHERE NOT is_header AND count_ok
"""


def channel_name_load(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension from the channel list file."""
    return rf.load_channel_names(_lines(spark, root))


CHANNEL_NAME_LOAD_SQL = r"""
WITH lf AS (SELECT file_name FROM report_lines WHERE line_no = 1 AND trim(line) = 'Channel_Id,Channel_Name'),
b AS (SELECT l.* FROM report_lines l JOIN lf USING (file_name)
      WHERE l.line_no > 1 AND l.line IS NOT NULL AND trim(l.line) <> 'Channel_Id,Channel_Name'),
p AS (SELECT trim(split_part(line, ',', 1)) AS channel_id,
             CASE WHEN contains(line, ',') THEN regexp_replace(regexp_extract(line, '^[^,]*,(.*)$', 1), '\s+$', '')
             END AS channel_name, landed_at, line_no FROM b)
SELECT channel_id, arg_max(channel_name, (landed_at, line_no)) AS channel_name FROM p GROUP BY 1
"""


def report_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest loaded date and row count of each of the eighteen report tables."""
    return rf.report_freshness(_lines(spark, root))


REPORT_TABLE_FRESHNESS_SQL = _parsed_sql("") + """,
g AS (SELECT report_type, max(d) AS max_date, COUNT(*) AS n FROM p
      WHERE NOT is_header AND header IS NOT NULL AND count_ok AND d IS NOT NULL AND measures_ok GROUP BY 1)
SELECT cat.report_type, g.max_date, COALESCE(g.n, 0) AS rows
FROM """ + _CATALOGUE_SQL + """ LEFT JOIN g USING (report_type)
"""


def _good_activity_sql() -> str:
    return good_rows_sql(rp.USER_ACTIVITY)


def good_rows_sql(report_type: str, keep: str = "") -> str:
    """DuckDB CTE ``g``: typed good rows of one report type."""
    cols = rp.columns_of(report_type)

    def typed(name: str) -> str:
        v = f"f[list_position(hf, '{name}')]"
        t = rp.column_type(name)
        if t == "double":
            return f"CASE WHEN regexp_matches({v}, '{rp.NUMBER}') THEN TRY_CAST(trim({v}) AS DOUBLE) END AS {name}"
        if t == "bigint":
            return (f"CASE WHEN regexp_matches({v}, '{rp.NUMBER}') THEN "
                    f"TRY_CAST(TRY_CAST(trim({v}) AS DOUBLE) AS BIGINT) END AS {name}")
        return f"{v} AS {name}"

    return _parsed_sql(f"AND lt.report_type = '{report_type}'") + """,
g AS (SELECT """ + keep + """d AS date, """ + ", ".join(typed(c) for c in cols if c != "date") + """
      FROM p WHERE NOT is_header AND header IS NOT NULL AND count_ok AND d IS NOT NULL AND measures_ok)"""


def recently_active_videos(spark: SparkSession, root: str) -> DataFrame:
    """Up to fifty videos with activity in the last three days."""
    return rf.recently_active_videos(_lines(spark, root))


RECENTLY_ACTIVE_VIDEOS_SQL = _good_activity_sql() + """
SELECT DISTINCT video_id FROM g WHERE date >= DATE '2025-01-28' ORDER BY video_id LIMIT 50
"""


def top_videos_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Top videos by views over January 2025."""
    return rf.top_videos_by_views(_lines(spark, root))


TOP_VIDEOS_BY_VIEWS_SQL = _good_activity_sql() + """
SELECT video_id, SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(comments)::BIGINT AS comments,
       SUM(shares)::BIGINT AS shares, SUM(watch_time_minutes) AS watch_time_minutes
FROM g WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY 1 ORDER BY views DESC, video_id LIMIT 200
"""



def report_bad_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected report lines per report type, file and reason (field count,
    date, number or a missing header), with the first rejected line number:
    where deliveries go wrong and how often."""
    parsed = rp.parse_lines(_lines(spark, root)).where(F.col("status") == "bad")
    return parsed.groupBy("report_type", "file_name", F.col("bad_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no"))


REPORT_BAD_LINE_SUMMARY_SQL = _parsed_sql("") + """,
b AS (SELECT report_type, file_name, line_no,
             CASE WHEN header IS NULL THEN 'no header' WHEN NOT count_ok THEN 'field count'
                  WHEN d IS NULL THEN 'date' WHEN NOT measures_ok THEN 'number' END AS reason
      FROM p WHERE NOT is_header)
SELECT report_type, file_name, reason, COUNT(*) AS bad_lines, MIN(line_no) AS first_line_no
FROM b WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""


def all_good_days_sql() -> str:
    """DuckDB CTE ``days``: good rows of every type by day, channel and file."""
    return _parsed_sql("") + """,
days AS (SELECT report_type, d AS date, f[list_position(hf, 'channel_id')] AS channel_id, file_name,
                MAX(landed_at) AS landed, COUNT(*) AS n
         FROM p WHERE NOT is_header AND header IS NOT NULL AND count_ok AND d IS NOT NULL AND measures_ok
           AND list_contains(hf, 'channel_id') GROUP BY 1, 2, 3, 4)"""


def newest_delivery_sql(report_type: str) -> str:
    """DuckDB CTE ``x``: good rows of the newest file of each channel-day."""
    return good_rows_sql(report_type, keep="file_name, landed_at, ") + """,
pf AS (SELECT date, channel_id, file_name, max(landed_at) AS landed FROM g GROUP BY 1, 2, 3),
nw AS (SELECT date, channel_id, file_name FROM (
         SELECT *, row_number() OVER (PARTITION BY date, channel_id ORDER BY landed DESC, file_name DESC) AS rn
         FROM pf) WHERE rn = 1),
x AS (SELECT g.* FROM g JOIN nw ON g.date = nw.date AND g.channel_id IS NOT DISTINCT FROM nw.channel_id
                               AND g.file_name = nw.file_name)"""


def channel_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per channel over all reported days, each channel-day
    counted once from its newest delivery: what each channel's audience did,
    day by day, without re-deliveries doubling it."""
    return cr.channel_daily_activity(_lines(spark, root))


CHANNEL_DAILY_ACTIVITY_SQL = newest_delivery_sql(rp.USER_ACTIVITY) + """
SELECT channel_id, date, SUM(views)::BIGINT AS views, SUM(watch_time_minutes) AS watch_time_minutes,
       SUM(likes)::BIGINT AS likes, SUM(comments)::BIGINT AS comments, SUM(shares)::BIGINT AS shares,
       SUM(subscribers_gained)::BIGINT AS subscribers_gained, SUM(subscribers_lost)::BIGINT AS subscribers_lost,
       (SUM(subscribers_gained) - SUM(subscribers_lost))::BIGINT AS net_subscribers,
       COUNT(DISTINCT video_id) AS videos
FROM x GROUP BY 1, 2
"""


def device_view_share(spark: SparkSession, root: str) -> DataFrame:
    """Views and watch time per channel and device type over all reported
    days, with each device's share of the channel's views (newest
    deliveries)."""
    return cr.device_view_share(_lines(spark, root))


def _breakdown_sql(report_type: str, dimension: str, measures: list[str], share_of: str, share_name: str) -> str:
    def total(m: str) -> str:
        return f"SUM({m})::BIGINT AS {m}" if rp.column_type(m) == "bigint" else f"SUM({m}) AS {m}"
    return newest_delivery_sql(report_type) + f""",
pv AS (SELECT channel_id, {dimension}, {", ".join(total(m) for m in measures)} FROM x GROUP BY 1, 2),
pc AS (SELECT channel_id, SUM({share_of}) AS total FROM pv GROUP BY 1)
SELECT pv.*, CASE WHEN pc.total > 0 THEN pv.{share_of} / pc.total END AS {share_name}
FROM pv JOIN pc ON pv.channel_id IS NOT DISTINCT FROM pc.channel_id
"""


DEVICE_VIEW_SHARE_SQL = _breakdown_sql(rp.DEVICE_OS, "device_type", ["views", "watch_time_minutes"], "views",
                                       "view_share")


def traffic_source_views(spark: SparkSession, root: str) -> DataFrame:
    """Views and watch time per channel and traffic source type over all
    reported days, with each source's share of the channel's views: where a
    channel's audience comes from (newest deliveries)."""
    return cr.traffic_source_views(_lines(spark, root))


TRAFFIC_SOURCE_VIEWS_SQL = _breakdown_sql(rp.TRAFFIC_SOURCE, "traffic_source_type", ["views", "watch_time_minutes"],
                                          "views", "view_share")


def sharing_service_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares per channel and sharing service over all reported days, with
    each service's part of the channel's shares (newest deliveries)."""
    return cr.sharing_service_shares(_lines(spark, root))


SHARING_SERVICE_SHARES_SQL = _breakdown_sql(rp.SHARING_SERVICE, "sharing_service", ["shares"], "shares",
                                            "share_of_shares")


def channel_subscriber_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly subscriber change per channel with the change since the
    channel's previous active week (newest deliveries): which channels are
    gaining or losing their audience, week by week."""
    return cr.channel_subscriber_trend(_lines(spark, root))


_WEEK_SQL = "CAST(floor((dayofyear(date) + 7 - (dayofweek(date) + 1)) / 7) AS INTEGER)"

CHANNEL_SUBSCRIBER_TREND_SQL = newest_delivery_sql(rp.USER_ACTIVITY) + """,
w AS (SELECT channel_id, year(date) AS y, """ + _WEEK_SQL + """ AS wk,
             SUM(subscribers_gained)::BIGINT AS subscribers_gained, SUM(subscribers_lost)::BIGINT AS subscribers_lost,
             SUM(views)::BIGINT AS views
      FROM x GROUP BY 1, 2, 3),
r AS (SELECT *, y || '-' || wk AS week_year, subscribers_gained - subscribers_lost AS net_subscribers FROM w)
SELECT channel_id, week_year, subscribers_gained, subscribers_lost, net_subscribers, views,
       lag(week_year) OVER (PARTITION BY channel_id ORDER BY y, wk) AS previous_week_year,
       net_subscribers - lag(net_subscribers) OVER (PARTITION BY channel_id ORDER BY y, wk) AS net_change
FROM r ORDER BY channel_id, y, wk
"""
