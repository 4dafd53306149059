"""All report tables anew from every landed file, each channel's day from its newest delivery.

A rebuild writes to a folder of its own and is recorded in ``builds`` when it
is complete, so readers change from one whole set of tables to the next. The
landed lines are parsed once; everything else reads the typed copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.report_files import validate_report_files
from adloom.plans.report_ingest import read_report_tables, typed_report_rows
from adloom.sources import reports as rp

ALL_TYPES = [type_id for type_id, _ in rp.CATALOGUE]
DAY = ["report_type", "date", "channel_id"]


def day_deliveries(good: DataFrame, lines: DataFrame) -> DataFrame:
    """Per type, day and channel: its newest file, that file's rows, the number of files and the older ones' rows.

    Rows of files without a ``channel_id`` column have none and are left out.
    Rows are counted by file before they meet, so a channel with very many
    rows is combined in every task.
    """
    landed = lines.groupBy("file_name").agg(F.max("landed_at").alias("_landed"))
    files = good.where("channel_id is not null").groupBy(*DAY, "file_name").agg(F.count(F.lit(1)).alias("_rows")) \
        .join(landed, "file_name")
    newest = files.groupBy(*DAY).agg(
        F.max(F.struct("_landed", "file_name", "_rows")).alias("_newest"),
        F.count(F.lit(1)).alias("deliveries"), F.sum("_rows").alias("_all"))
    return newest.select(*DAY, "_newest.file_name", F.col("_newest._rows").alias("rows_stored"), "deliveries",
                         (F.col("_all") - F.col("_newest._rows")).alias("rows_replaced"))


def newest_rows(good: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of each channel-day's newest file, repeats within it included."""
    return good.join(deliveries.select(*DAY, "file_name"), [*DAY, "file_name"], "left_semi").select(*good.columns)


def current_report_rows(lines: DataFrame, report_types: Sequence[str]) -> DataFrame:
    """What a rebuild stores for ``report_types``."""
    good, _ = typed_report_rows(lines, report_types)
    return newest_rows(good, day_deliveries(good, lines))


def left_out_files(lines: DataFrame) -> DataFrame:
    """Files that give no rows, with the reason."""
    unrouted = rp.route_files(lines).where("status = 'unrouted'").select("file_name", "status")
    return validate_report_files(lines).where("status != 'ok'").select("file_name", "status").unionByName(unrouted)


def rebuild_report_tables(lines: DataFrame, root: str) -> DataFrame:
    """Write every report table below ``root`` and return the deliveries of each day.

    Beside the tables lie ``bad_lines`` (with file, line number and reason)
    and ``left_out`` (files without rows). The same files give the same
    tables whatever their order.
    """
    spark = lines.sparkSession
    build = f"{root}/build-{uuid.uuid4().hex[:12]}"
    good, bad = typed_report_rows(lines, ALL_TYPES)
    day_deliveries(good, lines).write.parquet(f"{build}/deliveries")
    deliveries = spark.read.parquet(f"{build}/deliveries")
    newest_rows(good, deliveries).write.partitionBy("report_type").parquet(f"{build}/tables")
    bad.write.parquet(f"{build}/bad_lines")
    left_out_files(lines).write.parquet(f"{build}/left_out")
    spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("built_at")) \
        .write.mode("append").parquet(f"{root}/builds")
    return deliveries


def rebuilt_table(spark: SparkSession, root: str, report_type: str) -> DataFrame:
    """One type's table of the last complete rebuild, with the columns of its reports."""
    build = spark.read.parquet(f"{root}/builds").agg(F.max_by("build", "built_at")).first()[0]
    rows = read_report_tables(spark, f"{build}/tables").where(F.col("report_type") == report_type)
    return rows.select("file_name", "line_no", *rp.columns_of(report_type), "other_columns")
