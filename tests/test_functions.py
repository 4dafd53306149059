"""Edge cases of the Column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adloom.functions import (
    compact_date, contains_any, extract_hashtags, iso_duration_seconds, parse_key_value_lines,
    replace_keywords, round_half_away, safe_ratio, seconds_to_hms, url_page_title, week_label,
)
from adloom.functions import dates, numeric
from adloom.functions.labels import performance_tier


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_week_label_sunday_weeks(spark):
    # 2025-01-01 is a Wednesday: before the first Sunday, so week 0.
    assert one(spark, week_label("v"), dt.date(2025, 1, 1), "v date") == "2025-0"
    assert one(spark, week_label("v"), dt.date(2025, 1, 5), "v date") == "2025-1"
    assert one(spark, week_label("v"), dt.date(2024, 12, 31), "v date") == "2024-52"


def test_compact_date(spark):
    assert one(spark, compact_date("v"), "20240229") == dt.date(2024, 2, 29)
    assert one(spark, compact_date("v"), "20230229") is None
    assert one(spark, compact_date("v"), "date") is None
    assert one(spark, compact_date("v"), None) is None


def test_iso_duration(spark):
    assert one(spark, iso_duration_seconds("v"), "PT1H2M3S") == 3723
    assert one(spark, iso_duration_seconds("v"), "P1DT2H") == 7200
    assert one(spark, iso_duration_seconds("v"), "P0D") == 0
    assert one(spark, iso_duration_seconds("v"), "PT45S") == 45
    assert one(spark, iso_duration_seconds("v"), None) is None
    assert one(spark, seconds_to_hms("v"), 3723, "v long") == "1:2:3"
    assert one(spark, seconds_to_hms("v"), 90061, "v long") == "25:1:1"


def test_hashtags(spark):
    text = "intro #Exam2025 ##Exam2025# more\r\n#tea #\tend #nbsp"
    assert one(spark, extract_hashtags("v"), text) == ["Exam2025", "Exam2025", "tea", "", "nbsp"]
    assert one(spark, extract_hashtags("v"), None) == []


def test_contains_any(spark):
    assert one(spark, contains_any("v", ["old"]), "Cold brew") is True
    assert one(spark, contains_any("v", ["Old"]), "cold") is False
    assert one(spark, contains_any("v", ["Old"], ignore_case=True), "cold") is True
    assert one(spark, contains_any("v", ["x"]), None) is False


def test_replacements_cascade(spark):
    pairs = [("a", "b"), ("b", "c"), ("", "z")]
    assert one(spark, replace_keywords("v", pairs), "ab") == "cc"
    assert one(spark, replace_keywords("v", [("cheap", "affordable"), ("affordable", "value")]),
               "cheap cheap") == "value value"
    assert one(spark, replace_keywords("v", pairs), None) is None


def test_parse_answers(spark):
    # A made-up model answer with bullets, quotes and a repeated key.
    answer = '- "cheap shoes": "budget footwear",\nno colon here\nsale: deal\ncheap shoes: discount footwear\n: x'
    got = one(spark, parse_key_value_lines("v"), answer)
    assert [(r["key"], r["value"]) for r in got] == [("cheap shoes", "discount footwear"), ("sale", "deal")]


def test_url_title(spark):
    assert one(spark, url_page_title("v"), "https://x.example.org/wiki/Alan_Turing?x=1") == "Alan Turing"
    assert one(spark, url_page_title("v"), "https://x.example.org/en/12/") == ""
    assert one(spark, url_page_title("v"), "Bare_Title") == "Bare Title"
    assert one(spark, url_page_title("v"), "https://x.example.org/a%20b") == "a%20b"
    assert one(spark, url_page_title("v"), None) is None


def test_ratios_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.145, 1.0), (-2.5, 1.0), (None, 2.0)], "n double, d double")
    rows = df.select(safe_ratio("n", "d").alias("r"), safe_ratio("n", "d", -1).alias("dflt"),
                     round_half_away(F.col("n"), 0).alias("r0")).collect()
    assert [r["r"] for r in rows] == [None, 0.145, -2.5, None]
    assert [r["dflt"] for r in rows] == [-1.0, 0.145, -2.5, -1.0]
    assert rows[2]["r0"] == -3.0


def test_tiers(spark):
    df = spark.createDataFrame([(2.0,), (1.0,), (0.5,), (None,)], "v double")
    assert [r[0] for r in df.select(performance_tier("v", 2.0, 1.0)).collect()] == \
        ["Good", "Moderate", "Poor", "Poor"]
    assert [r[0] for r in df.select(performance_tier("v", 0.5, 1.0, lower_is_better=True)).collect()] == \
        ["Poor", "Moderate", "Good", "Poor"]


def test_week_number_equals_sunday_week_convention(spark):
    """Brute force over five years of days against Python's ``%U``."""
    start = dt.date(2022, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(5 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", week_label("d").alias("w")).collect()}
    for d in days:
        assert got[d] == f"{d.year}-{int(d.strftime('%U'))}"


def test_coerce_numeric_fill_and_cast_by_prefix(spark):
    from adloom.operators.coercion import cast_by_prefix, coerce_numeric_fill
    rows = [("1.5", None, float("nan"), None, "2025-01-02"),
            (" 7 ", 3, 2.0, "x", "not a date"),
            ("abc", None, None, None, None),
            ("", 4, None, "", " 2025-02-03 ")]
    df = spark.createDataFrame(
        rows, "metrics_a string, metrics_b long, metrics_c double, dim string, segments_date string")
    filled = coerce_numeric_fill(df, ["metrics_a"]).collect()
    assert [r.metrics_a for r in filled] == [1.5, 7.0, 0.0, 0.0]
    assert [r.metrics_b for r in filled] == [0, 3, 0, 4]
    assert [r.metrics_c for r in filled] == [0.0, 2.0, 0.0, 0.0]
    assert [r.dim for r in filled] == ["0", "x", "0", ""]
    typed = cast_by_prefix(df)
    assert [f.dataType.typeName() for f in typed.schema.fields] == ["double", "double", "double", "string", "date"]
    got = typed.collect()
    assert [r.metrics_a for r in got] == [1.5, 7.0, None, None]
    assert [str(r.segments_date) for r in got] == ["2025-01-02", "None", "None", "2025-02-03"]


def test_exact_halves_round_away_from_zero(spark):
    row = spark.range(1).select(
        numeric.round_half_away(F.lit(100.0) * F.lit(29.0) / F.lit(20000.0), 2).alias("rate"),
        numeric.micros_to_units(F.lit(1_005_000), 2).alias("units"),
        numeric.round_half_away(F.lit(-0.145), 2).alias("negative")).first()
    assert tuple(row) == (0.15, 1.01, -0.15)


def test_cut_offs_are_utc_in_any_process_zone(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        text = spark.range(1).select(dates.timestamp_days_before("2025-01-31", 1).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-01-30 00:00:00"
