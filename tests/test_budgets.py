"""Budget pacing and utilisation on hand-worked rows (made up for the test):
hourly stats count a day's budget once, and a shared budget is judged whole."""

from __future__ import annotations

import datetime as dt

from adloom.operators import budgets as bg

DAY1, DAY2 = dt.date(2025, 1, 30), dt.date(2025, 1, 31)


def _tables(spark):
    # Campaigns 1 and 2 share budget 7 (10 units a day); campaign 3 has budget 8 without an amount.
    stats = spark.createDataFrame(
        [(1, 7, 100, DAY1, 4_000_000), (1, 7, 100, DAY1, 3_000_000), (2, 7, 100, DAY1, 6_000_000),
         (1, 7, 100, DAY2, 5_000_000), (3, 8, 100, DAY2, 1_000_000)],
        "campaign_id long, campaign_budget_id long, customer_id long, segments_date date, metrics_cost_micros long")
    budgets = spark.createDataFrame(
        [(7, 100, "DAILY", 10_000_000), (8, 100, "DAILY", None)],
        "campaign_budget_id long, customer_id long, campaign_budget_period string, campaign_budget_amount_micros long")
    return stats, budgets


def test_a_shared_budget_is_judged_on_all_its_campaigns(spark):
    found = {(r.campaign_id, r.segments_date): (r.spend, r.budget_spend, r.spend_share, r.pacing)
             for r in bg.budget_pacing(*_tables(spark)).collect()}
    assert found == {(1, DAY1): (7.0, 13.0, 1.3, "over"), (2, DAY1): (6.0, 13.0, 1.3, "over"),
                     (1, DAY2): (5.0, 5.0, 0.5, "under"), (3, DAY2): (1.0, 1.0, None, "unknown")}


def test_a_day_of_hourly_rows_counts_its_budget_once(spark):
    found = {r.campaign_id: (r.total_budget, r.total_spend, r.utilisation)
             for r in bg.budget_utilisation(*_tables(spark)).collect()}
    assert found == {1: (20.0, 12.0, 0.6), 2: (10.0, 6.0, 0.6), 3: (None, 1.0, None)}
