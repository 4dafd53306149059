"""Rebuilt report tables and what is read from them, on made-up report files."""

from __future__ import annotations

import random
from datetime import date, datetime

from adloom.operators.channel_reports import views_crosscheck
from adloom.operators.videos import refetch_list, video_performance
from adloom.plans.report_rebuild import current_report_rows, rebuild_report_tables, rebuilt_table
from adloom.sources import reports as rp

HEADER = "date,channel_id,video_id,views,likes,subscribers_gained,subscribers_lost,mood"
LINES = "file_name string, landed_at timestamp, line_no int, line string"


def landed(name, day, *lines):
    return [(name, datetime(2025, 1, day), i, line) for i, line in enumerate(lines, 1)]


FILES = [
    *landed("User activity_1.csv", 2, HEADER, "20250101,A,v1,5,1,2,1,ok", "20250101,A,v1,5,1,2,1,ok", HEADER, "20250102,A,v2,1,0,0,0,"),
    *landed("User activity_2.csv", 3, HEADER, "20250101,A,v1,9,1,0,1,late", "broken line"),
    *landed("user activity_3.csv", 3, HEADER, "20250101,B,V1,4,0,0,0,"),
    *landed("User activity_4.csv", 4, HEADER),
    *landed("User activity_5.csv", 4, "date,video_id,views", "20250101,v9,7"),
    *landed("Device and OS_1.csv", 4, HEADER, "20250101,A,v1,8,0,0,0,"),
    *landed("Unknown_1.csv", 4, HEADER, "20250101,A,v1,8,0,0,0,"),
    ("User activity_6.csv", datetime(2025, 1, 4), 0, None)]


def test_each_day_comes_from_its_newest_file_whatever_the_order(spark, tmp_path):
    seen = []
    for seed in (1, 2):
        rows = random.Random(seed).sample(FILES, len(FILES))
        lines = spark.createDataFrame(rows, LINES).repartition(4)
        days = rebuild_report_tables(lines, str(tmp_path)).collect()
        table = rebuilt_table(spark, str(tmp_path), rp.USER_ACTIVITY)
        seen.append((sorted(map(tuple, days)), sorted(map(str, table.collect()))))
    assert seen[0] == seen[1]
    d = date(2025, 1, 1)
    assert seen[0][0] == [
        (rp.USER_ACTIVITY, d, "A", "User activity_2.csv", 1, 2, 2), (rp.USER_ACTIVITY, d, "B", "user activity_3.csv", 1, 1, 0),
        (rp.USER_ACTIVITY, date(2025, 1, 2), "A", "User activity_1.csv", 1, 1, 0),
        (rp.DEVICE_OS, d, "A", "Device and OS_1.csv", 1, 1, 0)]
    assert {r.other_columns["mood"] for r in table.collect()} == {"late", ""}
    build = spark.read.parquet(f"{tmp_path}/builds").first()["build"]
    assert [(r.file_name, r.line_no, r.bad_reason) for r in spark.read.parquet(f"{build}/bad_lines").collect()] \
        == [("User activity_2.csv", 3, "field count")]
    left_out = {(r.file_name, r.status) for r in spark.read.parquet(f"{build}/left_out").collect()}
    assert left_out == {("User activity_4.csv", "header_only"), ("User activity_5.csv", "missing_column"),
                        ("User activity_6.csv", "empty"), ("Unknown_1.csv", "unrouted")}


def test_videos_with_only_activity_or_only_metadata_appear(spark):
    activity = current_report_rows(spark.createDataFrame(FILES, LINES), [rp.USER_ACTIVITY])
    videos = spark.createDataFrame(
        [("v1", "One", datetime(2024, 12, 26, 23), "PT1M"), ("v3", "Three", None, None), ("v2", None, datetime(2024, 1, 1), None)],
        "video_id string, title string, published_at timestamp, duration string")
    got = {r.video_id: (r.title, r.seconds, r.views, r.net_subscribers, r.first_week_views)
           for r in video_performance(activity, videos).collect()}
    assert got == {"v1": ("One", 60, 9, -1, 9), "v2": (None, None, 1, 0, 0), "v3": ("Three", None, 0, 0, None),
                   "V1": (None, None, 4, 0, None)}


def test_refetch_list_takes_the_newest_listing_of_days_without_rows(spark):
    day, d2 = date(2025, 1, 1), date(2025, 1, 2)
    listed = spark.createDataFrame(
        [("r1", "t", "A", day, datetime(2025, 1, 3), "u1"), ("r2", "t", "A", day, None, "u2"), ("r3", "t", "A", day, datetime(2025, 1, 3), "u3"),
         ("r4", "t", "A", d2, None, "u4"), ("r5", None, "A", day, None, "u5"), ("r6", "t", "a", day, None, None)],
        "id string, report_type string, channel_id string, day date, created timestamp, downloadUrl string")
    loaded = spark.createDataFrame([("t", "A", d2)], "report_type string, channel_id string, date date")
    assert sorted(map(tuple, refetch_list(listed, loaded).collect())) == [("t", "A", day, "r3", "u3", 3), ("t", "a", day, "r6", None, 1)]


def test_crosscheck_names_days_that_differ_or_lack_a_type(spark):
    rows = [(rp.USER_ACTIVITY, "A", 1, 5), (rp.DEVICE_OS, "A", 1, 2), (rp.DEVICE_OS, "A", 1, 3), (rp.TRAFFIC_SOURCE, "A", 1, 5),
            (rp.USER_ACTIVITY, "A", 2, 5), (rp.DEVICE_OS, "A", 2, 4), (rp.USER_ACTIVITY, "A", 3, None), (rp.DEVICE_OS, "A", 3, 0)]
    df = spark.createDataFrame(rows, "report_type string, channel_id string, date int, views long")
    assert {r.date: r.status for r in views_crosscheck(df).collect()} == {1: "agrees", 2: "differs", 3: "incomplete"}
