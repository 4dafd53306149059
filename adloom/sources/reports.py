"""Landed channel report files, held as one row per physical line.

Input rows are ``(file_name, landed_at, line_no, line)``; line 1 is the
header and an empty file is one row with ``line_no`` 0 and a NULL line.
Parsing is one plan for every report type: each data line is joined to its
file's header key (a narrow table of one row per file, which adaptive
execution broadcasts while it is small) and through it to the facts of its
header text (one row per distinct header), split on commas, and checked
field by field against the header with array expressions. Columns are recognised by name,
so a new report type needs no new code path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.dates import compact_date
from adloom.session import checkpointed

# The report catalogue: type id and the file-name prefix that selects it.
CATALOGUE = [
    ("channel_annotations_a1", "Annotations"),
    ("channel_basic_a2", "User activity"),
    ("channel_cards_a1", "Cards"),
    ("channel_combined_a2", "Combined"),
    ("channel_demographics_a1", "Demographics"),
    ("channel_device_os_a2", "Device and OS"),
    ("channel_end_screens_a1", "End screens"),
    ("channel_playback_location_a2", "Playback locations"),
    ("channel_province_a2", "Province"),
    ("channel_sharing_service_a1", "Sharing service"),
    ("channel_subtitles_a2", "Subtitles"),
    ("channel_traffic_source_a2", "Traffic sources"),
    ("playlist_basic_a1", "Playlist user activity"),
    ("playlist_combined_a1", "Playlist combined"),
    ("playlist_device_os_a1", "Playlist device and OS"),
    ("playlist_playback_location_a1", "Playlist playback locations"),
    ("playlist_province_a1", "Playlist province"),
    ("playlist_traffic_source_a1", "Playlist traffic sources"),
]
TYPE_OF_PREFIX = {prefix.lower(): type_id for type_id, prefix in CATALOGUE}
DEVICE_OS = "channel_device_os_a2"
USER_ACTIVITY = "channel_basic_a2"
TRAFFIC_SOURCE = "channel_traffic_source_a2"
SHARING_SERVICE = "channel_sharing_service_a1"

KEY_COLUMNS = ["date", "channel_id", "video_id", "live_or_on_demand", "subscribed_status", "country_code"]
# Declared columns of the report types that are delivered.
REPORT_COLUMNS = {
    "channel_device_os_a2": KEY_COLUMNS + [
        "device_type", "operating_system", "views", "watch_time_minutes", "average_view_duration_seconds",
        "average_view_duration_percentage", "red_views", "red_watch_time_minutes"],
    "channel_sharing_service_a1": KEY_COLUMNS + ["sharing_service", "shares"],
    "channel_basic_a2": KEY_COLUMNS + [
        "views", "comments", "likes", "dislikes", "shares", "watch_time_minutes",
        "average_view_duration_seconds", "average_view_duration_percentage", "subscribers_gained",
        "subscribers_lost"],
    "channel_traffic_source_a2": KEY_COLUMNS + [
        "traffic_source_type", "traffic_source_detail", "views", "watch_time_minutes",
        "average_view_duration_seconds", "average_view_duration_percentage"],
    "playlist_basic_a1": ["date", "channel_id", "playlist_id", "video_id", "live_or_on_demand",
                          "subscribed_status", "country_code", "views", "watch_time_minutes",
                          "average_view_duration_seconds", "playlist_starts", "playlist_saves_added",
                          "playlist_saves_removed"],
    "channel_annotations_a1": KEY_COLUMNS + [
        "annotation_type", "annotation_id", "annotation_impressions", "annotation_clickable_impressions",
        "annotation_clicks", "annotation_click_through_rate", "annotation_closable_impressions",
        "annotation_closes", "annotation_close_rate"],
}

# Column-name rules: measures that are fractional, and measures that are counts.
DOUBLE_MEASURE = r"^(.*_minutes|.*_seconds|.*_percentage|.*_rate)$"
COUNT_MEASURE = (r"^(views|comments|likes|dislikes|shares|subscribers_gained|subscribers_lost|red_views|"
                 r".*_impressions|.*_clicks|.*_closes|playlist_starts|playlist_saves_added|"
                 r"playlist_saves_removed)$")
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER = r"^\s*[+-]?\d+\s*$"


# Report types that the loads store; files of other types are left unrouted.
DECLARED_TYPES = list(REPORT_COLUMNS)


def columns_of(report_type: str) -> list[str]:
    return REPORT_COLUMNS.get(report_type, KEY_COLUMNS)


def column_type(name: str) -> str:
    if name == "date":
        return "date"
    if re.match(DOUBLE_MEASURE, name):
        return "double"
    if re.match(COUNT_MEASURE, name):
        return "bigint"
    return "string"


def wide_columns() -> list[str]:
    """Union of all declared columns, in first-seen order."""
    seen: list[str] = []
    for type_id, _ in CATALOGUE:
        for c in columns_of(type_id):
            if c not in seen:
                seen.append(c)
    return seen


def catalogue_frame(spark: SparkSession) -> DataFrame:
    """The 18-row catalogue (type id, prefix, lower-case match key), built
    from literals on the JVM side."""
    rows = F.array(*[F.struct(F.lit(t).alias("report_type"), F.lit(p).alias("catalogue_prefix"))
                     for t, p in CATALOGUE])
    return spark.range(1).select(F.inline(rows)).withColumn("_prefix_key", F.lower("catalogue_prefix"))


def file_prefix(col) -> Column:
    """Text before the first underscore of a file name, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.substring_index(c, "_", 1))


def route_files(lines: DataFrame) -> DataFrame:
    """One row per distinct file: prefix, matched type id (case-insensitive)
    and ``routed`` / ``unrouted``. The catalogue has a fixed 18 rows, so it
    is broadcast."""
    spark = lines.sparkSession
    files = lines.select("file_name").distinct().withColumn("prefix", file_prefix("file_name"))
    cat = catalogue_frame(spark).select("_prefix_key", "report_type")
    routed = files.join(F.broadcast(cat), F.lower(files["prefix"]) == cat["_prefix_key"], "left")
    return routed.select("file_name", "prefix", F.col("report_type").alias("target_table"),
                         F.when(F.col("report_type").isNotNull(), "routed").otherwise("unrouted")
                         .alias("status"))


def with_report_type(lines: DataFrame) -> DataFrame:
    """Add ``report_type`` (NULL for unrouted files) to every line."""
    cat = catalogue_frame(lines.sparkSession).select("_prefix_key", "report_type")
    return lines.join(F.broadcast(cat), F.lower(file_prefix("file_name")) == cat["_prefix_key"], "left") \
        .drop("_prefix_key")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: its header text."""
    return lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))


def split_fields(col) -> Column:
    """Every comma splits, quotes or not; trailing empty fields are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ",", -1)


def field(name: str) -> Column:
    """The value of header column ``name`` in a parsed line (NULL if the
    header has no such column)."""
    pos = F.array_position(F.col("header_fields"), F.lit(name))
    return F.get(F.col("fields"), (pos - 1).cast("int"))


def file_header_rows(lines: DataFrame) -> DataFrame:
    """Per file with a line 1: ``file_name``, ``header`` and ``_hkey`` (the
    md5 of the header text), materialised once.

    Both the per-file key table and the per-header facts come from this one
    small copy (one row per file), so the landed lines are read once for
    headers; without it each of the two would scan all lines again.
    """
    return checkpointed(file_headers(lines).select("file_name", "header", F.md5("header").alias("_hkey")))


def header_info(header_rows: DataFrame) -> DataFrame:
    """Per distinct header text of ``header_rows`` (``file_header_rows``),
    keyed by ``_hkey``: the header, its trimmed fields and field count,
    which fields are measures, the position of every declared column (0 if
    absent), and name and position of the columns that no type declares.

    Computing these once per header text keeps the per-line work to
    splitting the line and checking number syntax; report types share a
    handful of header texts, so this table stays small.
    """
    hf = F.transform(split_fields("header"), lambda h: F.trim(h))
    info = header_rows.select("_hkey", "header").distinct().withColumn("header_fields", hf)
    undeclared = F.array_except("header_fields", F.array(*[F.lit(c) for c in wide_columns()]))
    return info.select(
        "_hkey", "header", "header_fields",
        F.transform(undeclared, lambda c: F.struct(
            c.alias("name"), F.array_position(F.col("header_fields"), c).cast("int").alias("pos"))).alias("undeclared"),
        F.size("header_fields").alias("header_size"),
        F.transform("header_fields", lambda h: h.rlike(DOUBLE_MEASURE) | h.rlike(COUNT_MEASURE))
        .alias("measure_mask"),
        *[F.array_position("header_fields", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in wide_columns()])


def positioned_field(name: str) -> Column:
    """Value of declared column ``name`` in a line parsed by ``parse_lines``."""
    return F.get(F.col("fields"), F.col(f"_pos_{name}") - 1)


def parse_lines(lines: DataFrame, report_types: Sequence[str] | None = None,
                typed_only: bool = True) -> DataFrame:
    """Parse data lines (``line_no > 1``, non-NULL) against their file's header.

    Adds ``report_type``, ``header``, ``fields``, ``header_fields`` (trimmed),
    ``is_header`` (the line repeats the header, after trimming), ``date`` and
    ``status``: ``header`` for repeated headers, ``bad`` when the field count
    differs, the date is not ``yyyyMMdd`` or a measure does not parse as a
    number, else ``good``. ``bad_reason`` says which test failed first.
    """
    typed = with_report_type(lines)
    if report_types is not None:
        typed = typed.where(F.col("report_type").isin(list(report_types)))
    elif typed_only:
        typed = typed.where(F.col("report_type").isNotNull())
    data = typed.where((F.col("line_no") > 1) & F.col("line").isNotNull())
    header_rows = file_header_rows(lines)
    parsed = data.join(header_rows.select("file_name", "_hkey"), "file_name", "left") \
        .join(header_info(header_rows), "_hkey", "left").drop("_hkey") \
        .withColumn("fields", split_fields("line"))
    count_ok = F.size("fields") == F.col("header_size")
    measures_ok = F.forall(F.zip_with("measure_mask", "fields", lambda m, v: F.struct(m.alias("m"), v.alias("v"))),
                           lambda p: ~p["m"] | F.coalesce(p["v"].rlike(NUMBER), F.lit(False)))
    parsed = parsed.withColumn("date", compact_date(positioned_field("date")))
    is_header = F.coalesce(F.trim("line") == F.trim("header"), F.lit(False))
    reason = (F.when(is_header, F.lit(None))
              .when(F.col("header").isNull(), "no header")
              .when(~count_ok, "field count")
              .when(F.col("date").isNull(), "date")
              .when(~measures_ok, "number"))
    parsed = parsed.withColumn("count_ok", F.coalesce(count_ok, F.lit(False))) \
        .withColumn("measures_ok", F.coalesce(measures_ok, F.lit(False)))
    return parsed.withColumn("is_header", is_header).withColumn("bad_reason", reason) \
        .withColumn("status", F.when(is_header, "header")
                    .when(F.col("bad_reason").isNotNull(), "bad").otherwise("good"))


def typed_value(name: str, zero_for_bad: bool = False) -> Column:
    """Column ``name`` of a parsed line cast to its declared type. Counts keep
    every digit; one that is not a whole number is NULL."""
    t = column_type(name)
    raw = positioned_field(name)
    if t == "date":
        return compact_date(raw).alias(name)
    if t in ("double", "bigint"):
        v = F.when(raw.rlike(NUMBER), F.trim(raw).try_cast("double"))
        if t == "bigint":
            v = F.when(raw.rlike(INTEGER), F.trim(raw).try_cast(t)).when(v == F.floor(v), v.try_cast(t))
        return (F.coalesce(v, F.lit(0).cast(t)) if zero_for_bad else v).alias(name)
    return raw.alias(name)


def undeclared_values() -> Column:
    """Values of a parsed line by column name, for the columns of its file
    that no report type declares (NULL if there are none)."""
    entries = F.transform("undeclared", lambda c: F.struct(c["name"], F.get(F.col("fields"), c["pos"] - 1)))
    return F.when(F.size("undeclared") > 0, F.map_from_entries(entries)).alias("other_columns")


def typed_rows(parsed: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``columns`` of parsed lines by header name, with declared types."""
    return parsed.select(*keep, *[typed_value(c) for c in columns])


def good_rows(lines: DataFrame, report_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed good rows of one report type."""
    parsed = parse_lines(lines, [report_type]).where(F.col("status") == "good")
    return typed_rows(parsed, columns_of(report_type), keep)
