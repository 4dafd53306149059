"""Channel analytics over small made-up report files, including a day
delivered twice, a repeated header, a bad line and an empty file."""

from __future__ import annotations

import datetime as dt

from adloom.operators.channel_reports import channel_daily_activity, device_view_share

ACTIVITY_HEADER = ("date,channel_id,video_id,live_or_on_demand,subscribed_status,country_code,views,comments,"
                   "likes,dislikes,shares,watch_time_minutes,average_view_duration_seconds,"
                   "average_view_duration_percentage,subscribers_gained,subscribers_lost")
DEVICE_HEADER = ("date,channel_id,video_id,live_or_on_demand,subscribed_status,country_code,device_type,"
                 "operating_system,views,watch_time_minutes,average_view_duration_seconds,"
                 "average_view_duration_percentage,red_views,red_watch_time_minutes")


def _activity(day, ch, video, views, gained, lost):
    return f"{day},{ch},{video},on_demand,subscribed,GB,{views},1,2,0,3,1.5,10,20,{gained},{lost}"


def _lines(spark, files):
    rows = []
    for name, landed, lines in files:
        if not lines:
            rows.append((name, landed, 0, None))
        rows += [(name, landed, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")


def test_daily_activity_counts_each_day_from_its_newest_delivery(spark):
    t1, t2 = dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 3, 8)
    lines = _lines(spark, [
        ("User activity_1.csv", t1, [ACTIVITY_HEADER, _activity("20250101", "c1", "v1", 10, 5, 1),
                                     _activity("20250101", "c1", "v2", 20, 0, 2),
                                     _activity("20250101", "c2", "v9", 7, 1, 0)]),
        # The later delivery restates c1's day: only it counts for c1.
        ("User activity_2.csv", t2, [ACTIVITY_HEADER, _activity("20250101", "c1", "v1", 100, 4, 0),
                                     ACTIVITY_HEADER, "20250101,c1,broken"]),
        ("User activity_3.csv", t2, []),
    ])
    got = {(r.channel_id, str(r.date)): r for r in channel_daily_activity(lines).collect()}
    assert set(got) == {("c1", "2025-01-01"), ("c2", "2025-01-01")}
    c1 = got[("c1", "2025-01-01")]
    assert (c1.views, c1.subscribers_gained, c1.subscribers_lost, c1.net_subscribers, c1.videos) == (100, 4, 0, 4, 1)
    c2 = got[("c2", "2025-01-01")]
    assert (c2.views, c2.net_subscribers, c2.videos) == (7, 1, 1)
    assert channel_daily_activity(lines, start="2025-01-02").count() == 0


def test_device_share_sums_to_one_per_channel(spark):
    t = dt.datetime(2025, 1, 2, 8)

    def dev(ch, device, views):
        return f"20250101,{ch},v1,on_demand,subscribed,GB,{device},ANDROID,{views},2.5,10,20,0,0.0"

    lines = _lines(spark, [("Device and OS_1.csv", t, [DEVICE_HEADER, dev("c1", "MOBILE", 30), dev("c1", "TV", 10),
                                                        dev("c1", "MOBILE", 20), dev("c2", "TV", 0)])])
    got = {(r.channel_id, r.device_type): (r.views, r.view_share) for r in device_view_share(lines).collect()}
    assert got == {("c1", "MOBILE"): (50, 50 / 60), ("c1", "TV"): (10, 10 / 60), ("c2", "TV"): (0, None)}


def test_subscriber_trend_skips_missing_weeks_and_counts_newest_delivery(spark):
    from adloom.operators.channel_reports import channel_subscriber_trend
    t1, t2 = dt.datetime(2025, 1, 20, 8), dt.datetime(2025, 1, 21, 8)
    lines = _lines(spark, [
        # 2025-01-05 is week 2025-1, 2025-01-20 week 2025-3 (2025-2 has no rows).
        ("User activity_1.csv", t1, [ACTIVITY_HEADER, _activity("20250105", "c1", "v1", 5, 10, 4),
                                     _activity("20250120", "c1", "v1", 5, 1, 1)]),
        # Later delivery of c1's 2025-01-20: replaces that day's rows.
        ("User activity_2.csv", t2, [ACTIVITY_HEADER, _activity("20250120", "c1", "v2", 9, 7, 2)]),
    ])
    got = [tuple(r) for r in channel_subscriber_trend(lines).collect()]
    assert got == [("c1", "2025-1", 10, 4, 6, 5, None, None),
                   ("c1", "2025-3", 7, 2, 5, 9, "2025-1", -1)]
