"""Best and worst audience segments, on made-up rows with ties, NULL and NaN."""

from __future__ import annotations

from adloom.operators import audience
from adloom.sources.tables import table_scan

SCHEMA = ("row_id long, Age string, Gender string, Season string, AdText string, Clicks long, Conversions long, "
          "CTR double, Conversion_Rate double")


def test_recommendations_name_the_best_and_worst(spark, root):
    stats = table_scan(spark, root, "audience_stats")
    found = {(r.area, r.advice): r.subject for r in audience.audience_recommendations(stats).collect()}
    expected = {}
    for area, ends, subject in (("demographic", audience.best_worst_demographic(stats), "concat(Age, ' / ', Gender)"),
                                ("ad_text", audience.best_worst_ad_text(stats), "AdText"),
                                ("season", audience.best_worst_season(stats), "Season")):
        for rank, name in ends.selectExpr("rank", subject).collect():
            expected[area, "favour" if rank == "best" else "avoid"] = name
    assert found == expected and len(found) == 6


def test_ties_go_to_the_smaller_row_and_missing_rates_do_not_count(spark):
    rows = [(4, "18", "f", "x", "d", 1, 1, 0.5, 0.1), (2, "18", "f", "x", "b", 1, 1, 0.5, 0.1), (3, None, "f", None, "c", 1, 1, 0.0, 0.9),
            (1, "30", "m", "y", "a", 1, 1, None, None), (5, "30", "m", "y", "e", 1, 1, 0.0, 0.3)]
    stats = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in audience.best_worst_ad_text(stats).collect()] == [("best", 2, "b", 0.5), ("worst", 3, "c", 0.0)]
    found = {(r.area, r.advice): r.subject for r in audience.audience_recommendations(stats).collect()}
    assert found == {("demographic", "favour"): "30 / m", ("demographic", "avoid"): "18 / f", ("ad_text", "favour"): "b",
                     ("ad_text", "avoid"): "c", ("season", "favour"): None, ("season", "avoid"): "x"}
    nan = spark.createDataFrame([*rows, (9, "30", "m", "y", "n", 1, 1, float("nan"), 0.3)], SCHEMA)
    assert audience.best_worst_ad_text(nan).first().AdText == "n"
    assert audience.best_worst_ad_text(stats.limit(0)).count() == audience.audience_recommendations(stats.limit(0)).count() == 0


def test_ad_texts_are_read_once(spark, root):
    plan = audience.best_worst_ad_text(table_scan(spark, root, "audience_stats"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
