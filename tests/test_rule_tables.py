"""Labels and reasons worked out by hand, with a row on each side of every boundary. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from adloom.operators.ads import FIVE_METRICS, ad_copy_scorecard
from adloom.operators.campaigns import campaign_scenarios
from adloom.operators.devices import cross_device_assessment
from adloom.operators.keywords import negative_keyword_reasons

NEW = "Campaign is too new to assess the performance"
SCENARIOS = [
    # ROAS, cost of a conversion, CTR in thousandths
    (2, 299, 26, "High-Performance Scenario"), (1.5, 299, 26, "Optimization Opportunity Scenario"),
    (1, 299, 26, "Optimization Opportunity Scenario"), (2, 300, 26, NEW), (1, 300, 10, "Moderate-Performance Scenario"),
    (1.5, 700, 25, "Moderate-Performance Scenario"), (1.75, 700, 25, NEW), (1, 299, 25, "Cost-Effective Scenario"),
    (2, 299, 11, "Cost-Effective Scenario"), (2, 299, 10, NEW), (0.75, 299, 26, "Reassess Scenario"),
    (2, 701, 26, "Reassess Scenario"), (2, 299, 9, "Reassess Scenario")]


def test_campaign_scenarios(spark):
    first_day = date(2025, 1, 11)
    rows = [(i, first_day, clicks, 2.0, 1000, 2 * cpa * 10 ** 8, roas * 2 * cpa * 10.0)
            for i, (roas, cpa, clicks, _) in enumerate(SCENARIOS)]
    rows += [(98, first_day, 0, None, 0, 0, float("nan")), (99, date(2025, 1, 10), 26, 2.0, 1000, 10 ** 8, 90.0)]
    found = {r.campaign_id: r for r in campaign_scenarios(spark.createDataFrame(
        rows, "campaign_id long, segments_date date, metrics_clicks long, metrics_conversions double, metrics_impressions long, "
              "metrics_cost_micros long, metrics_conversions_value double")).collect()}
    assert {i: r.scenario for i, r in found.items()} == \
        {i: case[-1] for i, case in enumerate(SCENARIOS)} | {98: "Reassess Scenario"}
    assert found[0].reasoning == "ROAS > 1.5, CPA < 300, CTR > 0.025" and found[3].reasoning == "N/A"
    assert found[98].reasoning == "ROAS < 1, CPA > 700, CTR < 0.01"


DEVICE_METRICS = ["cross_device_conversions", "engagement_rate", "phone_calls", "phone_through_rate", "search_impression_share",
                  "top_impression_percentage", "percent_new_visitors", "average_time_on_site", "bounce_rate"]


@pytest.mark.parametrize("metrics,verdicts", [
    ((100, 0.051, 50, 2, 0.8, 0.8, 0.2, 60, 0.4), ["higher"] * 7),
    ((99, 0.05, 49, 2, 0.79, 0.8, 0.19, 59, 0.39), ["lower"] * 7),
    ((100, 0.051, 50, 1.9, 0.8, 0.79, 0.2, 60, 0.4), ["higher", "higher", "lower", "lower", "higher", "higher", "higher"]),
    ((None, None, None, 1, 0.7, None, None, None, None), [None, None, "lower", "lower", None, None, None]),
    ((None, None, None, 2, 0.9, None, None, None, None), [None] * 7)])
def test_cross_device_verdicts(spark, metrics, verdicts):
    values = tuple(None if m is None else float(m) for m in metrics)
    rows = [(1, 2, date(2025, 1, 1), when, *values) for when in (datetime(2025, 1, 3), datetime(2025, 1, 2, 23, 59, 59))]
    schema = "campaign_id long, customer_id long, segments_date date, ingest_ts timestamp, " + \
        ", ".join(f"metrics_{m} double" for m in DEVICE_METRICS)
    found = cross_device_assessment(spark.createDataFrame(rows, schema)).collect()
    assert [list(r)[3:] for r in found] == [verdicts]


def test_reasons_of_weak_keywords(spark):
    cases = [  # clicks, conversions, impressions, text, reasons
        (49, 4, 1000, "tea", "Low Clicks. Low Conversions. "), (49, 5, 1000, "tea", None), (50, 4, 1000, "tea", None),
        (50, 1, 10000, "tea", None), (50, 1, 10001, "tea", "Low Conversions. Low CTR (< 0.5%). "),
        (51, 1, 100, "tea", "Low Conversions. Low Conversion Rate. "), (100, 50, 1000, "Synthetic tea", None),
        (100, 50, 1000, "unsynthetic tea", "Undesired Term. "), (0, 0, 0, "tea", "Low Clicks. Low Conversions. "),
        (1, 0, 1000, "chemical", "Low Clicks. Low Conversions. Low CTR (< 0.5%). Low Conversion Rate. Undesired Term. ")]
    rows = [(str(i), text, date(2025, 1, 1), clicks, conversions, shown)
            for i, (clicks, conversions, shown, text, _) in enumerate(cases)]
    found = {int(r.KeywordID): r.Reasons for r in negative_keyword_reasons(spark.createDataFrame(
        rows, "KeywordID string, KeywordText string, segments_date date, Clicks long, Conversion long, Impressions long")).collect()}
    assert found == {i: case[-1] for i, case in enumerate(cases) if case[-1]}


G, M, P = "Good", "Moderate", "Poor"
ADS = [
    # clicks, impressions, conversions, value, cost, interactions, view-through conversions; score, overall label, seven labels
    ((100, 500, 5, 320, 80, 2000, 500), (7, G, G, G, G, G, G, G, G)),
    ((100, 1000, 3, 360, 120, 2000, 500), (0, P, M, M, M, M, M, M, M)),
    ((99, 1000, 2, 300, 121, 1999, 499), (0, P, P, P, P, P, P, P, P)),
    ((100, 1000, 4, 0, 120, 0, 0), (1, P, M, M, G, P, M, P, P)),
    ((100, 1000, 3, 0, 150, 0, 0), (0, P, M, M, M, P, P, P, P)),
    ((0, 0, 0, 0, 0, 0, 0), (2, P, P, P, G, P, G, P, P)),
    ((0, 1, 0, 0, 0, 0, 1), (3, M, P, P, G, P, G, P, G)),
    ((0, 1, 0, 0, 0, 4, 1), (4, G, P, P, G, P, G, G, G))]
AD_SCHEMA = ("ad_group_ad_ad_id long, campaign_id long, segments_date date, segments_ad_network_type string, metrics_clicks long, "
             "metrics_impressions long, metrics_conversions double, metrics_conversions_value double, metrics_cost_micros long, "
             "metrics_interactions long, metrics_view_through_conversions long")


def ad(number, clicks, shown, conversions, value, cost, interactions, viewed, day=10, network="SEARCH"):
    return (number, 1, date(2025, 1, day), network, clicks, shown, float(conversions), float(value), cost * 10 ** 6, interactions, viewed)


def test_ad_scorecard(spark):
    rows = [ad(i, *metrics) for i, (metrics, _) in enumerate(ADS)]
    rows += [ad(98, *ADS[0][0], day=9), ad(99, *ADS[0][0], network="CONTENT")]
    found = {r[0]: tuple(r)[2:] for r in ad_copy_scorecard(spark.createDataFrame(rows, AD_SCHEMA)).collect()}
    assert found == {i: labels for i, (_, labels) in enumerate(ADS)}


def test_scorecard_of_five_metrics(spark):
    rows = [ad(1, 100, 500, 1, 450, 300, 0, 0), ad(2, 100, 500, 1, 350, 500, 0, 0), ad(3, 100, 500, 1, 350, 501, 0, 0)]
    found = {r[0]: tuple(r)[2:] for r in ad_copy_scorecard(spark.createDataFrame(rows, AD_SCHEMA), card=FIVE_METRICS).collect()}
    assert found == {1: (3, M, G, P, G, G, P), 2: (1, P, G, P, M, M, P), 3: (1, P, G, P, P, P, P)}
