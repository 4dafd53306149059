"""Campaign-level return, triage, scenarios and reallocation over ad stats.

Every operator here is one lazy plan: a pruned, date-filtered scan, a partial
aggregate per campaign (map-side combine, so a campaign holding a tenth of
all rows never sends its rows through one task), the final aggregate, and
``CASE`` rules as native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.dates import days_before, trailing_window, week_number
from adloom.functions.numeric import nan_to_null, round_half_away, safe_ratio
from adloom.operators.coercion import coerce_numeric_fill

DEFAULT_AS_OF = "2025-01-31"

TRIAGE_REASONS = {
    "stop": "Low ROAS. ROAS < 1. ",
    "continue": "High ROAS. ROAS > 2. ",
    "optimise": "Moderate ROAS. 1 <= ROAS <= 2. ",
}


def campaign_roas(stats: DataFrame, as_of=DEFAULT_AS_OF, days: int = 21) -> DataFrame:
    """Revenue, cost and ROAS per campaign over ``segments_date >= as_of - days``.

    Revenue is the sum of conversion value (NaN treated as NULL, 0 if none),
    cost the sum of cost micros in units; ROAS is NULL when cost is 0.
    """
    window = trailing_window(stats, "segments_date", as_of, days)
    totals = window.groupBy("campaign_id").agg(
        F.coalesce(F.sum(nan_to_null("metrics_conversions_value")), F.lit(0.0)).alias("revenue"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("cost"))
    return totals.withColumn("ROAS", safe_ratio("revenue", "cost"))


def campaign_roas_triage(stats: DataFrame, campaigns: DataFrame, as_of=DEFAULT_AS_OF,
                         days: int = 21) -> DataFrame:
    """Bucket campaigns into ``stop`` (ROAS < 1), ``optimise`` (1 to 2) or
    ``continue`` (ROAS > 2, or revenue without cost), with a fixed reason.

    A campaign with neither cost nor revenue is in no bucket and gives no row.
    The name lookup joins the per-campaign totals, not the raw rows.
    """
    roas = campaign_roas(stats, as_of, days)
    action = (F.when(F.col("ROAS") < 1, "stop")
              .when(F.col("ROAS") > 2, "continue")
              .when(F.col("ROAS").between(1, 2), "optimise")
              .when((F.col("cost") == 0) & (F.col("revenue") > 0), "continue"))
    reason = F.when(action == "stop", TRIAGE_REASONS["stop"]) \
        .when(action == "continue", TRIAGE_REASONS["continue"]) \
        .when(action == "optimise", TRIAGE_REASONS["optimise"])
    names = campaigns.select("campaign_id", "campaign_name")
    return (roas.withColumn("action", action).where(F.col("action").isNotNull())
            .withColumn("Reasoning", reason)
            .join(names, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "revenue", "cost", "ROAS", "action", "Reasoning"))


@dataclass(frozen=True)
class ScenarioRules:
    """Unit scaling and the default label of the scenario rules."""
    cost_divisor: float = 1e8
    value_divisor: float = 10.0
    default_label: str = "Campaign is too new to assess the performance"


REASSESS = "Reassess Scenario"
SCENARIO_REASONS = [
    ("High-Performance Scenario", "ROAS > 1.5, CPA < 300, CTR > 0.025"),
    ("Moderate-Performance Scenario", "1 <= ROAS <= 1.5, 300 <= CPA <= 700, 0.01 <= CTR <= 0.025"),
    ("Optimization Opportunity Scenario", "CTR > 0.025, CPA < 300, ROAS >= 1"),
    ("Cost-Effective Scenario", "CPA < 300, CTR > 0.01, ROAS >= 1"),
    (REASSESS, "ROAS < 1, CPA > 700, CTR < 0.01"),
]


def campaign_scenarios(stats: DataFrame, as_of=DEFAULT_AS_OF, days: int = 21,
                       rules: ScenarioRules = ScenarioRules()) -> DataFrame:
    """Classify each campaign into one of six scenarios from its totals over
    the strict window ``segments_date > as_of - days``; first match wins."""
    window = trailing_window(stats, "segments_date", as_of, days, strict=True)
    t = window.groupBy("campaign_id").agg(
        F.sum("metrics_clicks").alias("clicks"),
        F.sum(nan_to_null("metrics_conversions")).alias("conversions"),
        F.sum("metrics_impressions").alias("impressions"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(rules.cost_divisor)).alias("cost"),
        (F.sum(nan_to_null("metrics_conversions_value")) / F.lit(rules.value_divisor))
        .alias("conversion_value"))
    t = t.select("*",
                 safe_ratio("cost", "conversions", 0.0).alias("CPA"),
                 safe_ratio("clicks", "impressions", 0.0).alias("CTR"),
                 safe_ratio("conversion_value", "cost", 0.0).alias("ROAS"))
    roas, cpa, ctr = F.col("ROAS"), F.col("CPA"), F.col("CTR")
    conds = [
        (roas > 1.5) & (cpa < 300) & (ctr > 0.025),
        roas.between(1, 1.5) & cpa.between(300, 700) & ctr.between(0.01, 0.025),
        (ctr > 0.025) & (cpa < 300) & (roas >= 1),
        (cpa < 300) & (ctr > 0.01) & (roas >= 1),
        (roas < 1) | (cpa > 700) | (ctr < 0.01),
    ]
    scenario = reasoning = None
    for cond, (label, why) in zip(conds, SCENARIO_REASONS):
        scenario = (F.when(cond, label) if scenario is None else scenario.when(cond, label))
        reasoning = (F.when(cond, why) if reasoning is None else reasoning.when(cond, why))
    return t.withColumn("scenario", scenario.otherwise(rules.default_label)) \
        .withColumn("reasoning", reasoning.otherwise("N/A"))


def budget_reallocation(stats: DataFrame, as_of=DEFAULT_AS_OF, days: int = 21) -> DataFrame:
    """Share the total cost of Reassess campaigns equally among all others.

    ``share = R / s``, ``new_budget = cost + share`` and
    ``new_revenue = ROAS * new_budget``. The pool and the survivor count are
    one aggregate evaluated as a scalar subquery, whose value is inlined
    into the projection: no join, and no campaign rows are moved.
    """
    sc = campaign_scenarios(stats, as_of, days, ScenarioRules(
        default_label="Campaign is too new to evaluate and reallocate"))
    is_reassess = F.col("scenario") == REASSESS
    pool = sc.agg(F.struct(
        F.coalesce(F.sum(F.when(is_reassess, F.col("cost"))), F.lit(0.0)).alias("pool"),
        F.count_if(~is_reassess).alias("survivors"))).scalar()
    share = pool["pool"] / pool["survivors"]
    return (sc.where(~is_reassess)
            .select("campaign_id", "scenario", "cost", "ROAS", share.alias("share"))
            .withColumn("new_budget", F.col("cost") + F.col("share"))
            .withColumn("new_revenue", F.col("ROAS") * F.col("new_budget")))


def campaign_roi(stats: DataFrame) -> DataFrame:
    """ROI per campaign over all dates, with NULL and NaN metrics as 0 first:
    ``conversion_value / cost`` (cost is not subtracted)."""
    filled = coerce_numeric_fill(stats.select("campaign_id", "metrics_conversions_value", "metrics_cost_micros"),
                                 ["metrics_conversions_value", "metrics_cost_micros"])
    t = filled.groupBy("campaign_id").agg(
        F.sum("metrics_conversions_value").alias("conversion_value"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("cost"))
    return t.withColumn("ROI", safe_ratio("conversion_value", "cost"))


MEAN_GOOD = "The mean ROAS is higher than 0.8, indicating good performance."
MEAN_LOW = "The mean ROAS is lower than 0.8, indicating potential room for improvement."
STD_LOW = "The standard deviation of ROAS is low, suggesting consistent performance."
STD_HIGH = "The standard deviation of ROAS is high, suggesting variability in performance."


def seasonal_roas(campaigns: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1095) -> DataFrame:
    """Mean and sample deviation of target ROAS by start year, month and
    campaign for campaigns started within ``[as_of - days, as_of]``, with two
    verdicts (a NULL statistic takes the second wording)."""
    started = trailing_window(campaigns, "campaign_start_date", as_of, days, bounded=True)
    target = nan_to_null("campaign_maximize_conversion_value_target_roas")
    g = started.groupBy(F.year("campaign_start_date").alias("year"),
                        F.month("campaign_start_date").alias("month"), "campaign_id") \
        .agg(F.avg(target).alias("mean_roas"), F.stddev_samp(target).alias("std_roas"))
    verdicts = F.array(
        F.when(F.col("mean_roas") > 0.8, MEAN_GOOD).otherwise(MEAN_LOW),
        F.when(F.col("std_roas") < 0.05, STD_LOW).otherwise(STD_HIGH))
    return g.withColumn("interpretation", verdicts).orderBy("year", "month", "campaign_id")


def network_performance(stats: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Four-week totals and CTR per ad network type, in ascending type order."""
    window = trailing_window(stats, "segments_date", as_of, days)
    g = window.groupBy(F.col("segments_ad_network_type").alias("Ad_Network_Type")).agg(
        F.sum("metrics_clicks").alias("Total_Clicks"),
        F.sum("metrics_impressions").alias("Total_Impressions"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("Total_Cost"),
        F.coalesce(F.sum(nan_to_null("metrics_conversions")), F.lit(0.0)).alias("Total_Conversions"),
        F.coalesce(F.sum(nan_to_null("metrics_conversions_value")), F.lit(0.0))
        .alias("Total_Conversion_Value"))
    return g.select("Ad_Network_Type", "Total_Clicks", "Total_Impressions",
                    safe_ratio("Total_Clicks", "Total_Impressions", 0.0).alias("CTR"),
                    "Total_Cost", "Total_Conversions", "Total_Conversion_Value") \
        .orderBy("Ad_Network_Type")


def slot_device_performance(stats: DataFrame, undefined: float = -1.0) -> DataFrame:
    """All-time rates and money by slot and device; an undefined ratio is -1."""
    g = stats.groupBy("segments_slot", "segments_device").agg(
        F.sum("metrics_clicks").alias("_clicks"),
        F.sum("metrics_impressions").alias("_impr"),
        F.sum(nan_to_null("metrics_conversions")).alias("_conv"),
        F.sum(nan_to_null("metrics_conversions_value")).alias("revenue_generated"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("amount_spent"))

    def ratio(n, d):
        return F.when(F.coalesce(F.col(d), F.lit(0)) == 0, F.lit(undefined)) \
            .otherwise(F.col(n).cast("double") / F.col(d).cast("double"))

    return g.select("segments_slot", "segments_device",
                    ratio("_clicks", "_impr").alias("click_through_rate"),
                    ratio("_conv", "_clicks").alias("conversion_rate"),
                    "revenue_generated", "amount_spent",
                    ratio("revenue_generated", "amount_spent").alias("RoAS"))


def hour_of_day_performance(stats: DataFrame, mapping: DataFrame, as_of=DEFAULT_AS_OF,
                            days: int = 21) -> DataFrame:
    """Performance by device and hour of the campaigns present in the masking map.

    Rows are first reduced to (campaign, device, hour) totals, so the
    membership test (a semi join on the id as decimal text) sees one row per
    campaign and hour instead of every stat row.
    """
    window = trailing_window(stats, "segments_date", as_of, days)
    pre = window.groupBy("campaign_id", "segments_device", "segments_hour").agg(
        F.sum("metrics_impressions").alias("i"), F.sum("metrics_clicks").alias("c"),
        F.sum(nan_to_null("metrics_conversions")).alias("v"),
        F.sum("metrics_cost_micros").alias("m"))
    keys = mapping.select(F.col("campaign_id").alias("_map_id"))
    mapped = pre.join(keys, pre["campaign_id"].cast("string") == keys["_map_id"], "left_semi")
    g = mapped.groupBy("segments_device", "segments_hour").agg(
        F.coalesce(F.sum("i"), F.lit(0)).alias("total_impressions"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("total_clicks"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("total_conversions"),
        F.coalesce(F.sum("m"), F.lit(0)).alias("_micros"))
    return g.select(
        "segments_device", "segments_hour", "total_impressions", "total_clicks", "total_conversions",
        F.coalesce(round_half_away(safe_ratio(F.col("total_clicks") * 100, "total_impressions"), 2),
                   F.lit(0.0)).alias("click_through_rate"),
        round_half_away(F.col("_micros") / F.lit(1e6), 2).alias("spend"),
        F.coalesce(round_half_away(safe_ratio("total_conversions", "total_clicks"), 2),
                   F.lit(0.0)).alias("conversions"))


def weekly_conversion_extremes(stats: DataFrame, as_of=DEFAULT_AS_OF,
                               periods: tuple[int, ...] = (4, 6)) -> DataFrame:
    """Per period and Sunday-start week, the campaigns with the highest and
    lowest ``sum(conversions) / sum(clicks)``; ties go to the smaller id.

    The stats are scanned once over the longest period and reduced to
    (campaign, day) totals; the periods are then exploded from those totals,
    each with its own cut-off. The extremes are aggregates (``max``/``min``
    of a (rate, id) struct), so no window sorts a week's campaigns.
    """
    longest = max(periods)
    window = trailing_window(stats, "segments_date", as_of, 7 * longest)
    daily = window.groupBy("campaign_id", "segments_date").agg(
        F.sum(nan_to_null("metrics_conversions")).alias("conv"),
        F.sum("metrics_clicks").alias("clicks"))
    period_rows = F.array(*[F.struct(F.lit(f"Last {p} Weeks").alias("period"),
                                     days_before(as_of, 7 * p).alias("start")) for p in periods])
    exploded = daily.select("*", F.explode(period_rows).alias("p")) \
        .where(F.col("segments_date") >= F.col("p.start"))
    weekly = exploded.groupBy(F.col("p.period").alias("period"),
                              F.year("segments_date").alias("_y"),
                              week_number("segments_date").alias("_w"), "campaign_id") \
        .agg(safe_ratio(F.sum("conv"), F.sum("clicks")).alias("rate")) \
        .where(F.col("rate").isNotNull())
    best = F.max(F.struct(F.col("rate"), (-F.col("campaign_id")).alias("neg_id")))
    worst = F.min(F.struct(F.col("rate"), F.col("campaign_id").alias("id")))
    ext = weekly.groupBy("period", "_y", "_w").agg(best.alias("hi"), worst.alias("lo"))
    return ext.select(
        "period", F.concat_ws("-", F.col("_y").cast("string"), F.col("_w").cast("string")).alias("week_year"),
        (-F.col("hi.neg_id")).alias("highest_conversion_campaign"),
        F.col("hi.rate").alias("highest_conversion_rate"),
        F.col("lo.id").alias("lowest_conversion_campaign"),
        F.col("lo.rate").alias("lowest_conversion_rate"),
        "_y", "_w").orderBy("period", "_y", "_w").drop("_y", "_w")


def weekly_roas_trend(stats: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """Per campaign and Sunday-start week since ``as_of - 7 * weeks`` days:
    revenue, cost, ROAS (NULL when cost is 0), the campaign's previous
    active week and the ROAS change since it (NULL for the first week or
    when either ROAS is NULL).

    Rows are first reduced to one per (campaign, week) with a map-side
    partial aggregate; the ``lag`` window then runs per campaign over those
    few weekly rows, so a campaign holding a large share of all rows never
    puts its raw rows through one window task.
    """
    window = trailing_window(stats, "segments_date", as_of, 7 * weeks)
    weekly = window.groupBy("campaign_id", F.year("segments_date").alias("year"),
                            week_number("segments_date").alias("week")).agg(
        F.coalesce(F.sum(nan_to_null("metrics_conversions_value")), F.lit(0.0)).alias("revenue"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("cost"))
    weekly = weekly.withColumn("ROAS", safe_ratio("revenue", "cost")) \
        .withColumn("week_year", F.concat_ws("-", F.col("year").cast("string"), F.col("week").cast("string")))
    order = Window.partitionBy("campaign_id").orderBy("year", "week")
    return weekly.select(
        "campaign_id", "week_year", "revenue", "cost", "ROAS",
        F.lag("week_year").over(order).alias("previous_week_year"),
        (F.col("ROAS") - F.lag("ROAS").over(order)).alias("roas_change"),
        "year", "week").orderBy("campaign_id", "year", "week").drop("year", "week")


#: For each report, the columns of the monthly table and what they sum.
MONTHLY_SUMS = {
    "ad_stats": {"ad_clicks": "metrics_clicks", "ad_conversions": "metrics_conversions", "_micros": "metrics_cost_micros",
                 "revenue": "metrics_conversions_value"},
    "keyword_stats": {"keyword_clicks": "Clicks", "keyword_conversions": "Conversion"},
    "conversion_actions": {"action_conversions": "metrics_conversions"},
    "audience_stats": {"audience_clicks": "Clicks", "audience_conversions": "Conversions"},
    "device_stats": {"cross_device_conversions": "metrics_cross_device_conversions", "phone_calls": "metrics_phone_calls"},
}


def campaign_months(reports: dict[str, DataFrame], campaigns: DataFrame) -> DataFrame:
    """One row per campaign and month that any of the five ``reports`` has, with each report's own sums.

    Every report is summed by itself and the sums are stacked, so no report's
    rows multiply another's. NULL and NaN are skipped; nothing to add is 0.
    """
    stacked = None
    for name, sums in MONTHLY_SUMS.items():
        kinds = dict(reports[name].dtypes)
        month = F.trunc("segments_date", "month")
        part = reports[name].groupBy("campaign_id", month.alias("month")).agg(*[
            F.sum(nan_to_null(c) if kinds[c] == "double" else F.col(c)).alias(out) for out, c in sums.items()])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    columns = [c for sums in MONTHLY_SUMS.values() for c in sums]
    months = stacked.groupBy("campaign_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]) \
        .withColumn("cost", F.col("_micros") / 1e6)
    return months.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left").select(
        "campaign_id", "month", "campaign_name", "ad_clicks", "ad_conversions", "cost", "revenue",
        safe_ratio("revenue", "cost").alias("ROAS"), *columns[4:])
