"""Operators over landed report files: validation, channel tags, combining,
tolerant and strict loads, text-to-CSV, metric coercion, channel names,
freshness and video activity.

All of them group by file or by report type; none collects a file's lines
to the driver or into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import as_date, compact_date, days_before
from adloom.functions.numbering import with_global_position
from adloom.session import checkpointed
from adloom.sources import reports as rp

DEFAULT_AS_OF = "2025-01-31"
CHANNEL_LIST_HEADER = "Channel_Id,Channel_Name"


def validate_report_files(lines: DataFrame) -> DataFrame:
    """Status per distinct file, first match: ``empty`` (no non-NULL line),
    ``missing_column`` (line 1 lacks ``date`` or ``channel_id``),
    ``header_only`` (no later line differs from line 1), else ``ok``;
    ``data_rows`` counts later lines that differ from line 1."""
    with_header = lines.join(rp.file_headers(lines), "file_name", "left")
    differs = (F.col("line_no") > 1) & F.col("line").isNotNull() \
        & ~F.coalesce(F.col("line") == F.col("header"), F.lit(False))
    per_file = with_header.groupBy("file_name").agg(
        F.count("line").alias("_lines"),
        F.max("header").alias("header"),
        F.count_if(differs).alias("data_rows"))
    hf = F.transform(rp.split_fields(F.coalesce("header", F.lit(""))), lambda h: F.trim(h))
    has_cols = F.array_contains(hf, "date") & F.array_contains(hf, "channel_id")
    status = F.when(F.col("_lines") == 0, "empty") \
        .when(F.col("header").isNull() | ~has_cols, "missing_column") \
        .when(F.col("data_rows") == 0, "header_only").otherwise("ok")
    return per_file.select("file_name", status.alias("status"), "data_rows")


def tag_files_by_channel(lines: DataFrame) -> DataFrame:
    """Per file whose header has a ``channel_id`` field: the channel of the
    first later line that differs from the header and has its field count,
    and the derived ``<stem>_<channel>.csv`` name. Files are not renamed."""
    headers = rp.file_header_rows(lines).select("file_name", "header") \
        .withColumn("header_fields", F.transform(rp.split_fields("header"), lambda h: F.trim(h))) \
        .where(F.array_contains("header_fields", "channel_id"))
    data = lines.where((F.col("line_no") > 1) & F.col("line").isNotNull()).join(headers, "file_name") \
        .withColumn("fields", rp.split_fields("line"))
    usable = (F.col("line") != F.col("header")) & (F.size("fields") == F.size("header_fields"))
    firsts = data.where(usable).groupBy("file_name").agg(
        F.min_by(rp.field("channel_id"), F.col("line_no")).alias("channel_id"))
    out = headers.select("file_name").join(firsts, "file_name", "left")
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    return out.select(
        "file_name", "channel_id",
        F.when(F.col("channel_id").isNotNull(), F.concat(stem, F.lit("_"), F.col("channel_id"), F.lit(".csv")))
        .alias("tagged_name"),
        F.when(F.col("channel_id").isNotNull(), "tagged").otherwise("no_channel").alias("status"))


def combine_report_files(lines: DataFrame) -> DataFrame:
    """Stack each report type's files under the header of its first file
    (by name) that has one; drop lines equal to that header after trimming.

    Returns the combined data lines: ``report_type``, ``file_name``,
    ``line_no``, ``line`` and ``fields``. Duplicate lines stay.
    """
    typed = rp.with_report_type(lines).where(F.col("report_type").isNotNull())
    type_header = typed.where((F.col("line_no") == 1) & F.col("line").isNotNull()).groupBy("report_type") \
        .agg(F.min_by("line", "file_name").alias("header"))
    joined = typed.where(F.col("line").isNotNull() & (F.trim("line") != "")) \
        .join(F.broadcast(type_header), "report_type", "left")
    keep = ~F.coalesce(F.trim("line") == F.trim("header"), F.lit(False))
    return joined.where(keep).select("report_type", "file_name", "line_no", "line", "header",
                                     rp.split_fields("line").alias("fields"))


def combine_summary(lines: DataFrame, combined: DataFrame) -> DataFrame:
    """Per report type: typed files (empty ones included), ``combined`` data
    lines and distinct first-field values among them."""
    typed = rp.with_report_type(lines).where(F.col("report_type").isNotNull())
    files = typed.groupBy("report_type").agg(F.countDistinct("file_name").alias("files"))
    data = combined.groupBy("report_type").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.countDistinct(F.get(rp.split_fields("line"), 0)).alias("distinct_dates"))
    return files.join(data, "report_type", "left").select(
        "report_type", "files", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("distinct_dates", F.lit(0)).alias("distinct_dates"))


def write_combined_csv(lines: DataFrame, path: str, lines_per_part: int = 5_000_000) -> DataFrame:
    """Write each report type's combined lines as CSV text below
    ``report_type=<id>/``: its parts (``part=<n>``), read in order of name,
    are one CSV with one header line, whatever their number.

    Lines keep their order (file name, then line number). Each part holds at
    most ``lines_per_part`` lines and is written by its own task, so a type
    with most of the lines is written in parallel. The parts are numbered
    with a distributed global position. Returns the lines as they were
    written, from a stored copy.
    """
    combined = combine_report_files(lines).drop("fields")
    numbered = with_global_position(combined, ["report_type", "file_name", "line_no"], "_pos")
    starts = numbered.groupBy("report_type").agg(F.min("_pos").alias("_start"))
    body = numbered.join(F.broadcast(starts), "report_type") \
        .select("report_type", F.format_string("%06d", F.floor((F.col("_pos") - F.col("_start")) / F.lit(lines_per_part))).alias("part"),
                F.col("_pos").alias("_order"), "line", "header")
    header_rows = body.where(F.col("part") == "000000").groupBy("report_type", "part").agg(F.max("header").alias("line")) \
        .select("report_type", "part", F.lit(-1).cast("long").alias("_order"), "line")
    header_rows.unionByName(body.drop("header")).repartition("report_type", "part") \
        .sortWithinPartitions("report_type", "part", "_order") \
        .select("report_type", "part", "line").write.mode("errorifexists").partitionBy("report_type", "part").text(path)
    return numbered


def tolerant_load(lines: DataFrame, report_type: str = rp.DEVICE_OS, max_bad: int = 100):
    """Load one report type file by file, setting aside malformed lines.

    Repeated headers are dropped first and are not bad. A line is bad when
    its field count differs from the header or a measure does not parse.
    A file with at most ``max_bad`` bad lines loads its good lines; above the
    budget it loads nothing. Returns ``(audit, good, rejected)``: per-file
    counts (stored, so that the rows do not count them again), typed rows of
    accepted files, and every bad line with its file and line number.
    """
    parsed = rp.parse_lines(lines, [report_type]).where(~F.col("is_header"))
    is_bad = ~(F.col("count_ok") & F.col("measures_ok"))
    bad = parsed.where(is_bad)
    counts = parsed.groupBy("file_name").agg(F.count_if(~is_bad).alias("good_rows"),
                                             F.count_if(is_bad).alias("bad_rows"))
    files = rp.with_report_type(lines).where(F.col("report_type") == report_type) \
        .select("file_name").distinct()
    audit = checkpointed(files.join(counts, "file_name", "left").select(
        "file_name",
        (F.coalesce("bad_rows", F.lit(0)) <= max_bad).alias("loaded"),
        F.coalesce("good_rows", F.lit(0)).alias("good_rows"),
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows")))
    ok_files = audit.where("loaded").select("file_name")
    good = parsed.where(~is_bad).join(ok_files, "file_name", "left_semi")
    good = rp.typed_rows(good, rp.columns_of(report_type), ["file_name", "line_no"])
    rejected = bad.select("file_name", "line_no", "line", "bad_reason")
    return audit, good, rejected


def strict_load(lines: DataFrame, report_type: str = rp.DEVICE_OS):
    """Load each file of a type under the declared schema, binding fields by
    position after skipping line 1; any bad line fails the whole file.

    A line is bad when its field count differs from the schema or a value
    does not parse as its declared type; a repeated header line is bad too.
    Returns ``(audit, rows)`` with ``status`` ``loaded`` / ``failed``; the
    audit is stored, so that loading the rows does not check them again.
    """
    columns = rp.columns_of(report_type)
    typed = rp.with_report_type(lines).where(F.col("report_type") == report_type)
    data = typed.where((F.col("line_no") > 1) & F.col("line").isNotNull()) \
        .withColumn("fields", rp.split_fields("line"))
    checks = [F.size("fields") == len(columns)]
    for i, name in enumerate(columns):
        v = F.get("fields", i)
        t = rp.column_type(name)
        if t == "date":
            checks.append(compact_date(v).isNotNull())
        elif t == "double":
            checks.append(F.coalesce(v.rlike(rp.NUMBER), F.lit(False)))
        elif t == "bigint":
            checks.append(F.coalesce(v.rlike(rp.INTEGER), F.lit(False)))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    data = data.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    per_file = data.groupBy("file_name").agg(F.count_if(~F.col("_ok")).alias("_bad"),
                                             F.count(F.lit(1)).alias("_rows"))
    files = typed.select("file_name").distinct().join(per_file, "file_name", "left")
    failed = F.coalesce(F.col("_bad"), F.lit(0)) > 0
    audit = checkpointed(files.select(
        "file_name", F.when(failed, "failed").otherwise("loaded").alias("status"),
        F.when(failed, F.lit(0)).otherwise(F.coalesce("_rows", F.lit(0))).cast("long").alias("rows_loaded")))

    def cast(i: int, name: str):
        v = F.trim(F.get("fields", i))
        t = rp.column_type(name)
        if t == "date":
            return compact_date(v).alias(name)
        if t == "string":
            return F.get("fields", i).alias(name)
        return v.try_cast(t).alias(name)

    good_files = audit.where(F.col("status") == "loaded").select("file_name")
    rows = data.join(good_files, "file_name", "left_semi") \
        .select("file_name", "line_no", *[cast(i, n) for i, n in enumerate(columns)])
    return audit, rows


def text_to_csv_fields(lines: DataFrame) -> DataFrame:
    """For ``.txt`` files: each non-NULL line stripped of white space and split
    on every comma, regardless of quotes."""
    txt = lines.where(F.col("file_name").endswith(".txt") & F.col("line").isNotNull())
    stripped = F.regexp_replace("line", r"^\s+|\s+$", "")
    return txt.select("file_name", "line_no", rp.split_fields(stripped).alias("fields"))


def write_text_as_csv(fields: DataFrame, path: str) -> None:
    """Write one CSV per source file (folder ``csv_name=<name>.csv``), lines
    in order; fields with commas, quotes or line breaks are quoted."""
    def quote(v):
        needs = v.rlike(r'[",\r\n]')
        return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(v)
    out = fields.select(
        F.regexp_replace("file_name", r"\.txt$", ".csv").alias("csv_name"), "line_no",
        F.array_join(F.transform("fields", quote), ",").alias("value"))
    out.repartition("csv_name").sortWithinPartitions("csv_name", "line_no") \
        .select("csv_name", "value").write.mode("errorifexists").partitionBy("csv_name").text(path)


# Measures coerced to numbers by name.
COERCED_METRICS = ("views", "comments", "likes", "dislikes", "shares", "watch_time_minutes",
                   "average_view_duration_seconds", "average_view_duration_percentage",
                   "subscribers_gained", "subscribers_lost")


def coerce_report_metrics(lines: DataFrame, report_type: str = rp.USER_ACTIVITY,
                          columns: Sequence[str] = ("date", "channel_id", "video_id", "views", "likes",
                                                    "watch_time_minutes", "subscribers_gained")) -> DataFrame:
    """Type a report's columns by name: measures to double with empty or
    unparseable values as 0, ``date`` parsed (NULL if not ``yyyyMMdd``),
    other text kept with empty text as ``'0'``. Lines with the header's field
    count only; repeated headers dropped."""
    parsed = rp.parse_lines(lines, [report_type]) \
        .where(~F.col("is_header") & (F.size("fields") == F.size("header_fields")))
    out = []
    for name in columns:
        raw = rp.positioned_field(name) if name in rp.wide_columns() else rp.field(name)
        if name == "date":
            out.append(compact_date(raw).alias(name))
        elif name in COERCED_METRICS:
            out.append(F.coalesce(F.when(raw.rlike(rp.NUMBER), F.trim(raw).try_cast("double")),
                                  F.lit(0.0)).alias(name))
        else:
            out.append(F.when(raw == "", F.lit("0")).otherwise(raw).alias(name))
    return parsed.select(*out)


def load_channel_names(lines: DataFrame, header: str = CHANNEL_LIST_HEADER) -> DataFrame:
    """Channel dimension from channel-list files: id before the first comma
    (trimmed), name after it kept whole with trailing white space removed.
    For a repeated id the line of the latest landed file, then the highest
    line number, wins."""
    list_files = rp.file_headers(lines).where(F.trim("header") == header).select("file_name")
    body = lines.join(list_files, "file_name", "left_semi") \
        .where((F.col("line_no") > 1) & F.col("line").isNotNull() & (F.trim("line") != header))
    parsed = body.select(
        F.trim(F.substring_index("line", ",", 1)).alias("channel_id"),
        F.when(F.col("line").contains(","),
               F.regexp_replace(F.regexp_extract("line", r"^[^,]*,(.*)$", 1), r"(?U)\s+$", ""))
        .alias("channel_name"),
        "landed_at", "line_no")
    latest = parsed.groupBy("channel_id").agg(
        F.max_by("channel_name", F.struct("landed_at", "line_no")).alias("channel_name"))
    return latest


def report_freshness(lines: DataFrame, channel: str | None = None,
                     report_types: Sequence[str] | None = None) -> DataFrame:
    """Latest date and row count of every report type's good rows (NULL and
    0 for a type with no rows, or none for the channel)."""
    spark = lines.sparkSession
    parsed = rp.parse_lines(lines).where(F.col("status") == "good")
    if channel is not None:
        parsed = parsed.where(rp.positioned_field("channel_id") == channel)
    stats = parsed.groupBy("report_type").agg(F.max("date").alias("max_date"),
                                              F.count(F.lit(1)).alias("rows"))
    types = [t for t, _ in rp.CATALOGUE] if report_types is None else list(report_types)
    all_types = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in types])).alias("report_type"))
    return all_types.join(stats, "report_type", "left").select(
        "report_type", "max_date", F.coalesce("rows", F.lit(0)).alias("rows"))


def recently_active_videos(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 3,
                           limit: int = 50) -> DataFrame:
    """Up to ``limit`` distinct video ids (ascending) with good activity rows
    dated on or after ``as_of - days``."""
    rows = rp.good_rows(lines, rp.USER_ACTIVITY)
    return rows.where(F.col("date") >= days_before(as_of, days)).select("video_id").distinct() \
        .orderBy("video_id").limit(limit)


def top_videos_by_views(lines: DataFrame, start="2025-01-01", end="2025-01-31", k: int = 200) -> DataFrame:
    """Per-video activity totals between ``start`` and ``end`` (inclusive),
    the first ``k`` by views descending, ties by video id."""
    rows = rp.good_rows(lines, rp.USER_ACTIVITY)
    s, e = as_date(start), as_date(end)
    g = rows.where(F.col("date").between(F.lit(s), F.lit(e))).groupBy("video_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("comments").alias("comments"),
        F.sum("shares").alias("shares"), F.sum("watch_time_minutes").alias("watch_time_minutes"))
    return g.orderBy(F.desc("views"), "video_id").limit(k)
