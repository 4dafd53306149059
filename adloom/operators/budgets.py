"""Budget against spend: daily budgets joined to spend rows.

The join key is ``(campaign_budget_id, customer_id)`` and only DAILY budgets
take part. Every stat row that matches counts its budget once, so shared and
repeated keys multiply budget exactly as a row-level join would. The
summaries reduce the stats to one row per (campaign, budget, customer, day)
with a row count *before* joining, and scale the budget by that count: the
join then sees days × campaigns rows instead of every hourly stat row, and a
hot budget key is no longer a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.dates import month_label, month_start, trailing_window
from adloom.functions.numeric import round_half_away, safe_ratio

DEFAULT_AS_OF = "2025-01-31"
BUDGET_KEYS = ["campaign_budget_id", "customer_id"]


def _daily_budgets(budgets: DataFrame) -> DataFrame:
    return budgets.where(F.col("campaign_budget_period") == "DAILY") \
        .select(*BUDGET_KEYS, "campaign_budget_amount_micros")


def budget_spend_detail(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF,
                        days: int = 28) -> DataFrame:
    """Every stat row of the window joined to its daily budget (inner join)."""
    window = trailing_window(stats, "segments_date", as_of, days) \
        .select("campaign_id", *BUDGET_KEYS, "segments_date", "metrics_cost_micros")
    return window.join(_daily_budgets(budgets), BUDGET_KEYS, "inner") \
        .select("campaign_id", "campaign_budget_id", "customer_id", "segments_date",
                "metrics_cost_micros", "campaign_budget_amount_micros")


def _joined_day_totals(stats: DataFrame, budgets: DataFrame, as_of, days: int | None,
                       months: int | None = None, rounded: bool = False) -> DataFrame:
    """Per (campaign, budget, customer, day): summed cost, row count, budget.

    With ``rounded`` each row's cost is rounded to whole units before summing.
    """
    if months is not None:
        window = trailing_window(stats, "segments_date", as_of, months, unit="months")
    else:
        window = trailing_window(stats, "segments_date", as_of, days)
    cost = F.col("metrics_cost_micros")
    cost_sum = F.sum(round_half_away(cost.cast("double") / F.lit(1e6))) if rounded else F.sum(cost)
    pre = window.groupBy("campaign_id", *BUDGET_KEYS, "segments_date").agg(
        cost_sum.alias("_cost"), F.count(F.lit(1)).alias("_rows"))
    return pre.join(_daily_budgets(budgets), BUDGET_KEYS, "inner")


def budget_vs_spend_campaign_day(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF,
                                 days: int = 28) -> DataFrame:
    """Unrounded spend and budget per (campaign, budget, day) over the joined rows."""
    j = _joined_day_totals(stats, budgets, as_of, days)
    return j.groupBy("campaign_id", "campaign_budget_id", "segments_date").agg(
        (F.sum("_cost").cast("double") / F.lit(1e6)).alias("total_spend"),
        (F.sum(F.col("campaign_budget_amount_micros") * F.col("_rows")).cast("double") / F.lit(1e6))
        .alias("total_budget"))


def budget_vs_spend_campaign(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF,
                             days: int = 28) -> DataFrame:
    """Four-week budget and spend per campaign (the day summary rolled up)."""
    j = _joined_day_totals(stats, budgets, as_of, days)
    return j.groupBy("campaign_id").agg(
        (F.sum(F.col("campaign_budget_amount_micros") * F.col("_rows")).cast("double") / F.lit(1e6))
        .alias("total_budget"),
        (F.sum("_cost").cast("double") / F.lit(1e6)).alias("total_spend"))


def budget_vs_spend_daily(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF,
                          days: int = 7) -> DataFrame:
    """Per day ascending: budget and cost, each joined row rounded to whole units first."""
    j = _joined_day_totals(stats, budgets, as_of, days, rounded=True)
    budget_units = round_half_away(F.col("campaign_budget_amount_micros").cast("double") / F.lit(1e6))
    return j.groupBy(F.col("segments_date").alias("date")).agg(
        F.sum(budget_units * F.col("_rows")).alias("total_daily_budget"),
        F.sum("_cost").cast("double").alias("total_daily_cost")).orderBy("date")


def budget_vs_spend_monthly(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF,
                            months: int = 6) -> DataFrame:
    """Per calendar month in date order: rounded budget and cost totals.
    The first month may be partial (the window starts at ``as_of - months``)."""
    j = _joined_day_totals(stats, budgets, as_of, None, months=months, rounded=True)
    budget_units = round_half_away(F.col("campaign_budget_amount_micros").cast("double") / F.lit(1e6))
    g = j.groupBy(month_start("segments_date").alias("month_start")).agg(
        F.sum(budget_units * F.col("_rows")).alias("total_monthly_budget"),
        F.sum("_cost").cast("double").alias("total_monthly_cost"))
    return g.select(month_label("month_start").alias("month"), "month_start",
                    "total_monthly_budget", "total_monthly_cost").orderBy("month_start")


def budget_pacing(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28,
                  band: tuple[float, float] = (0.8, 1.2)) -> DataFrame:
    """Per (campaign, budget, day) since ``as_of - days``: the campaign's
    spend, the day's budget, what all campaigns of that budget spent
    together (``budget_spend``), that sum as a share of the budget, and
    ``pacing``: ``under`` below ``band[0]``, ``over`` above ``band[1]``,
    ``on`` in between, ``unknown`` without a positive budget.

    The stats are reduced to one row per (campaign, budget key, day) before
    anything is joined; a budget's campaigns are then added up per day.
    """
    j = _joined_day_totals(stats, budgets, as_of, days)
    whole = Window.partitionBy(*BUDGET_KEYS, "segments_date")
    spend, budget = F.col("_cost").cast("double") / F.lit(1e6), F.col("campaign_budget_amount_micros").cast("double") / F.lit(1e6)
    g = j.select("campaign_id", *BUDGET_KEYS, "segments_date", spend.alias("spend"), budget.alias("daily_budget"),
                 (F.sum("_cost").over(whole).cast("double") / F.lit(1e6)).alias("budget_spend"))
    share = F.when(F.col("daily_budget") > 0, F.col("budget_spend") / F.col("daily_budget"))
    low, high = band
    pacing = F.when(share.isNull(), "unknown").when(share < low, "under").when(share > high, "over").otherwise("on")
    return g.select("campaign_id", *BUDGET_KEYS, "segments_date", "spend", "daily_budget", "budget_spend",
                    share.alias("spend_share"), pacing.alias("pacing"))


def budget_utilisation(stats: DataFrame, budgets: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Per campaign since ``as_of - days``: spend, the budget of the days on
    which it has stats (each day once) and spend as a share of that; NULL
    without a budget amount."""
    j = _joined_day_totals(stats, budgets, as_of, days)
    return j.groupBy("campaign_id").agg(
        (F.sum("campaign_budget_amount_micros").cast("double") / F.lit(1e6)).alias("total_budget"),
        (F.sum("_cost").cast("double") / F.lit(1e6)).alias("total_spend")) \
        .withColumn("utilisation", safe_ratio("total_spend", "total_budget"))
