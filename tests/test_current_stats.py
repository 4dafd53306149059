"""Deliveries of ad stats: latest versions and budget alerts, on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from adloom.operators.campaigns import MONTHLY_SUMS, campaign_months
from adloom.sources.tables import table_scan
from adloom.streaming.budget_alerts import overspent_days, raised_alerts, start_budget_alerts

SCHEMA = ("customer_id long, campaign_id long, campaign_budget_id long, ad_group_id long, ad_group_ad_ad_id long, "
          "campaign_base_campaign string, ad_group_base_ad_group string, segments_date date, segments_hour int, "
          "segments_device string, segments_slot string, segments_ad_network_type string, metrics_cost_micros long, "
          "metrics_conversions double, ingest_ts timestamp")
BUDGETS = "campaign_budget_id long, customer_id long, campaign_budget_period string, campaign_budget_amount_micros long"
NOON = datetime(2025, 1, 2, 12)


def row(cost, hours, ad=1, conversions=1.0, budget=7, day=1):
    return (1, 10 + ad % 2, budget, 3, ad, "c", "g", date(2025, 1, day), 5, "MOBILE", "TOP", "SEARCH", cost, conversions,
            NOON + timedelta(hours=hours))


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_whole_stats_are_shuffled_once_for_budgets(spark, root):
    """Later shuffles carry sums by budget, day and moment."""
    found = overspent_days(table_scan(spark, root, "ad_stats"), table_scan(spark, root, "budgets"))
    assert sum("segments_slot" in line for line in shuffles(found)) == 1


def spend_by_replay(rows, amount):
    """First moment above ``amount`` and final spend of one budget day, replayed moment by moment."""
    crossed, spent = None, 0
    for now in sorted({r[-1] for r in rows}):
        groups = {}
        for r in set(rows):
            if r[-1] <= now:
                groups.setdefault(r[:12], {}).setdefault(r[-1], []).append(r[12])
        spent = sum(sum(versions[max(versions)]) for versions in groups.values())
        if crossed is None and spent > amount:
            crossed = now
    return crossed, spent / 1e6


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_arrival(spark, tmp_path, seed):
    """Restated and late rows in any order, with a stop after each file."""
    draw = random.Random(3)
    rows = [row(draw.randint(0, 9), draw.randint(0, 6), ad=draw.randint(1, 4), budget=draw.randint(7, 9),
                day=draw.randint(1, 2)) for _ in range(120)]
    rows += [row(100, 0, ad=9, budget=7), row(0, 3, ad=9, budget=7)]  # above the amount for three hours only
    expected = {}
    for budget in (7, 8, 9):
        for day in (1, 2):
            own = [r for r in rows if r[2] == budget and r[7].day == day]
            crossed, spent = spend_by_replay(own, 30)
            if crossed and budget != 9:  # the third budget isn't daily
                expected[budget, day] = (crossed, spent)
    budgets = spark.createDataFrame([(7, 1, "DAILY", 30), (8, 1, "DAILY", 30), (9, 1, "CUSTOM_PERIOD", 30),
                                     (7, 2, "DAILY", 1)], BUDGETS)
    random.Random(seed).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        landed = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/landed")
        start_budget_alerts(landed, budgets, f"{tmp_path}/state", f"{tmp_path}/alerts",
                            f"{tmp_path}/checkpoint").awaitTermination()
    found = {(r.campaign_budget_id, r.segments_date.day): (r.crossed_at, r.spend)
             for r in raised_alerts(spark, f"{tmp_path}/alerts").collect()}
    assert found == expected
    assert overspent_days(spark.createDataFrame([], SCHEMA), budgets).count() == 0


def test_monthly_sums_add_up_to_each_report(spark, root):
    reports = {name: table_scan(spark, root, name) for name in MONTHLY_SUMS}
    months = campaign_months(reports, table_scan(spark, root, "campaigns")).cache()
    assert months.count() == months.select("campaign_id", "month").distinct().count()
    for name, sums in MONTHLY_SUMS.items():
        for out, column in sums.items():
            if out != "_micros":
                total = reports[name].selectExpr(f"sum(nanvl({column}, null))").first()[0]
                assert months.selectExpr(f"sum({out})").first()[0] == pytest.approx(total)
