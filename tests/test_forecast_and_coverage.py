"""Cost forecasts against simpler guesses, and keywords covered by videos, on made-up rows where they are needed."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from adloom.operators import video_coverage
from adloom.operators.cost_forecast import campaign_cost_forecast
from adloom.operators.video_coverage import keyword_video_coverage
from adloom.sources.tables import table_scan

STATS = "campaign_id long, segments_date date, metrics_cost_micros long"
KEYWORDS = "KeywordText string, Currency string, Clicks long, Conversion long, Cost double"
VIDEOS = "video_id string, title string, description string, views long"


def test_forecast_knows_nothing_of_later_days(spark, root):
    stats = table_scan(spark, root, "ad_stats")
    changed = stats.withColumn("metrics_cost_micros", F.when(F.col("segments_date") < "2025-01-25", F.col("metrics_cost_micros"))
                               .otherwise(F.lit(10 ** 9)))
    found = [{r.campaign_id: r.forecast_cost for r in campaign_cost_forecast(s).collect()} for s in (stats, changed)]
    assert found[0] == pytest.approx(found[1])


def test_steady_campaigns_go_on_and_new_ones_are_left_out(spark):
    start = date(2025, 1, 25)
    rows = [(c, start + timedelta(days=d), c * 1_000_000) for c in (1, 2) for d in range(-300, 7)]
    rows += [(3, start, 5), (4, start - timedelta(days=900), 10 ** 9), (5, start - timedelta(days=1), None)]
    found = {r.campaign_id: tuple(r)[1:] for r in campaign_cost_forecast(spark.createDataFrame(rows, STATS)).collect()}
    assert found == {1: pytest.approx((7, 7, 7)), 2: pytest.approx((14, 14, 14)), 4: (0, 0, 0), 5: (0, 0, 0)}
    assert campaign_cost_forecast(spark.createDataFrame([], STATS)).count() == 0


def test_one_week_of_history_is_enough(spark):
    rows = [(1, date(2025, 1, 20), 8_000_000)]
    assert campaign_cost_forecast(spark.createDataFrame(rows, STATS)).first().forecast_cost > 0


def test_keywords_meet_videos_that_hold_all_their_words(spark):
    kw = [("[Red  Shoes]", "EUR", 1, 0, 2.0), ("shoes +red red", "EUR", 2, 1, float("nan")), ("red shoes", "USD", 4, 0, 1.0),
          ("#red", "EUR", 8, 0, 1.0), ("shoe", "EUR", 1, 0, 1.0), ("red unheard", "EUR", 1, 0, 1.0), (' "" ', "EUR", 9, 9, 9.0)]
    videos = [("b", "Red things", "new #shoes", 5), ("a", "SHOES in red", None, 5), ("c", None, "red", 7), ("d", None, None, 9)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in keyword_video_coverage(
        spark.createDataFrame(kw, KEYWORDS), spark.createDataFrame(videos, VIDEOS)).collect()}
    assert found == {
        ("red shoes", "EUR"): (3, 1, 2.0, 2, "a", 5), ("red shoes", "USD"): (4, 0, 1.0, 2, "a", 5),
        ("red", "EUR"): (8, 0, 1.0, 3, "c", 7), ("shoe", "EUR"): (1, 0, 1.0, 0, None, None),
        ("red unheard", "EUR"): (1, 0, 1.0, 0, None, None)}


def test_coverage_is_the_same_in_many_small_groups(spark, monkeypatch):
    monkeypatch.setattr(video_coverage, "KEYWORDS_PER_GROUP", 7)
    monkeypatch.setattr(video_coverage, "VIDEOS_PER_GROUP", 9)
    rng = random.Random(5)
    texts = [" ".join(rng.sample("abcdefgh", rng.randint(1, 4))) for _ in range(40)]
    videos = [(f"v{i}", " ".join(rng.sample("abcdefg", rng.randint(0, 5))), rng.choice([None, "a b"]), i % 4) for i in range(50)]
    found = {r.keyword: (r.videos, r.best_video_id, r.best_video_views) for r in video_coverage.covering_videos(
        spark.createDataFrame([(" ".join(sorted(text.split())),) for text in texts], "keyword string"),
        spark.createDataFrame(videos, VIDEOS)).collect()}
    wanted = {}
    for keyword in {" ".join(sorted(text.split())) for text in texts}:
        covering = [(-views, name) for name, title, more, views in videos
                    if set(keyword.split()) <= set(f"{title} {more or ''}".split())]
        if covering:
            wanted[keyword] = (len(covering), min(covering)[1], -min(covering)[0])
    assert found == wanted
