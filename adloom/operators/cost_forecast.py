"""Expected cost of each campaign in the coming week."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.session import checkpointed

#: Weeks whose mean costs a forecast weighs.
SPANS = (1, 4, 13, 26)
#: Past weeks that are forecast from the weeks before them to learn the weights.
LEARNT_WEEKS = 8


def weekly_costs(stats: DataFrame, start: str) -> DataFrame:
    """``costs`` of each campaign in the weeks before ``start``, the newest first; weeks without rows cost 0."""
    weeks = LEARNT_WEEKS + max(SPANS)
    age = F.floor((F.date_diff(F.lit(start).cast("date"), "segments_date") - 1) / 7)
    sums = stats.where(F.col("segments_date") < F.lit(start).cast("date")) \
        .groupBy("campaign_id", F.least(age, F.lit(weeks)).alias("_age")) \
        .agg((F.coalesce(F.sum("metrics_cost_micros"), F.lit(0)) / 1e6).alias("_cost"))
    by_age = sums.groupBy("campaign_id").agg(F.map_from_entries(F.collect_list(F.struct("_age", "_cost"))).alias("_known"))
    return by_age.select("campaign_id", F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(weeks - 1).cast("long")),
        lambda week: F.coalesce(F.try_element_at("_known", week), F.lit(0.0))).alias("costs"))


def _means(first: Column) -> list[Column]:
    """Mean cost of each span of weeks from place ``first`` (from 1) of ``costs`` on."""
    return [F.aggregate(F.slice("costs", first, F.lit(span)), F.lit(0.0), lambda a, b: a + b) / span for span in SPANS]


def learn_weights(costs: DataFrame) -> list[float]:
    """Weights of the means that forecast the last ``LEARNT_WEEKS`` weeks of all campaigns with the least squared error.

    Spark sums the products; only their small table of sums is solved here.
    Where the past does not settle the weights, they stay equal.
    """
    names = [f"x{i}" for i in range(len(SPANS))]
    past = costs.withColumn("_week", F.explode(F.sequence(F.lit(1), F.lit(LEARNT_WEEKS)))).select(
        F.element_at("costs", F.col("_week")).alias("y"),
        *[mean.alias(name) for name, mean in zip(names, _means(F.col("_week") + 1))])
    pairs = list(combinations_with_replacement([*names, "y"], 2))
    sums = past.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs]).first()
    products = np.array([[sums[f"{min(a, b)}_{max(a, b)}"] for b in names] for a in names])
    wanted = np.array([sums[f"{a}_y"] for a in names])
    equal = np.full(len(SPANS), 1 / len(SPANS))
    return (equal + np.linalg.lstsq(products, wanted - products @ equal, rcond=1e-9)[0]).tolist()


def campaign_cost_forecast(stats: DataFrame, start: str = "2025-01-25") -> DataFrame:
    """Forecast and true cost of the seven days from ``start`` on, and the cost of the seven days before.

    One row for each campaign with a row before ``start``. The forecast weighs
    the campaign's mean weekly costs over ``SPANS``; it knows nothing of
    ``start`` or later, and is never below 0. ``stats`` holds each row once.
    """
    costs = checkpointed(weekly_costs(stats, start))
    weighed = sum((mean * weight for mean, weight in zip(_means(F.lit(1)), learn_weights(costs))), F.lit(0.0))
    first = F.lit(start).cast("date")
    actual = stats.where(F.col("segments_date").between(first, F.date_add(first, 6))) \
        .groupBy("campaign_id").agg((F.sum("metrics_cost_micros") / 1e6).alias("_actual"))
    return costs.join(actual, "campaign_id", "left").select(
        "campaign_id", F.greatest(weighed, F.lit(0.0)).alias("forecast_cost"),
        F.coalesce("_actual", F.lit(0.0)).alias("actual_cost"), F.element_at("costs", 1).alias("previous_cost"))
