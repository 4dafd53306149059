"""Ad copy metrics and scorecards over search traffic."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import trailing_window
from adloom.functions.labels import performance_tier
from adloom.functions.numeric import nan_to_null, positive_ratio

DEFAULT_AS_OF = "2025-01-31"
AD_KEYS = ["ad_group_ad_ad_id", "campaign_id"]


def ad_copy_metrics(ads: DataFrame, as_of=DEFAULT_AS_OF, days: int = 21,
                    network: str = "SEARCH") -> DataFrame:
    """Seven ratios per ad; a ratio is 0 unless its denominator is positive.

    CTR is ``clicks * 10 / impressions`` (a scale kept from the original
    report), conversion rate is in percent, money in currency units.
    """
    window = trailing_window(ads, "segments_date", as_of, days) \
        .where(F.col("segments_ad_network_type") == network)
    t = window.groupBy(*AD_KEYS).agg(
        F.sum("metrics_clicks").alias("clicks"), F.sum("metrics_impressions").alias("impr"),
        F.sum(nan_to_null("metrics_conversions")).alias("conv"),
        F.sum(nan_to_null("metrics_conversions_value")).alias("value"),
        (F.sum("metrics_cost_micros").cast("double") / F.lit(1e6)).alias("cost"),
        F.sum("metrics_interactions").alias("inter"),
        F.sum("metrics_view_through_conversions").alias("vtc"))
    return t.select(
        *AD_KEYS,
        positive_ratio(F.col("clicks") * 10, "impr").alias("CTR"),
        positive_ratio(F.col("conv") * 100, "clicks").alias("conversion_rate"),
        positive_ratio("cost", "conv").alias("cost_per_conversion"),
        positive_ratio("value", "cost").alias("ROAS"),
        positive_ratio("cost", "clicks").alias("CPC"),
        positive_ratio("inter", "impr").alias("interaction_rate"),
        positive_ratio("vtc", "impr").alias("view_through_conversion_rate"))


@dataclass(frozen=True)
class Threshold:
    metric: str
    label: str
    good: float
    moderate: float
    lower_is_better: bool = False
    weight: int = 1


@dataclass(frozen=True)
class Scorecard:
    """Good / Moderate bounds (inclusive) per metric and the overall cut-offs."""
    thresholds: tuple = field(default_factory=tuple)
    good_from: int = 4
    moderate_at: int = 3


SEVEN_METRICS = Scorecard(thresholds=(
    Threshold("CTR", "CTR_Label", 2.0, 1.0),
    Threshold("conversion_rate", "Conversion_Rate_Label", 5.0, 3.0),
    Threshold("cost_per_conversion", "Cost_per_Conversion_Label", 30.0, 50.0, lower_is_better=True),
    Threshold("ROAS", "ROAS_Label", 4.0, 3.0),
    Threshold("CPC", "CPC_Label", 0.8, 1.2, lower_is_better=True),
    Threshold("interaction_rate", "Interaction_Rate_Label", 4.0, 2.0),
    Threshold("view_through_conversion_rate", "View_Through_Conversion_Rate_Label", 1.0, 0.5),
))

FIVE_METRICS = Scorecard(thresholds=(
    Threshold("CTR", "CTR_Label", 2.0, 1.0),
    Threshold("conversion_rate", "Conversion_Rate_Label", 5.0, 3.0),
    Threshold("cost_per_conversion", "Cost_per_Conversion_Label", 300.0, 500.0, lower_is_better=True),
    Threshold("ROAS", "ROAS_Label", 1.5, 0.7),
    Threshold("CPC", "CPC_Label", 0.8, 1.2, lower_is_better=True),
))


def ad_copy_scorecard(ads: DataFrame, as_of=DEFAULT_AS_OF, card: Scorecard = SEVEN_METRICS,
                      days: int = 21) -> DataFrame:
    """Label each metric Good, Moderate or Poor and score the Good ones.

    ``Overall_Score_out_of_5`` is the weighted count of Good metrics (it can
    reach 7 with the seven-metric card); the overall label is Good from
    ``good_from``, Moderate at ``moderate_at``, else Poor.
    """
    m = ad_copy_metrics(ads, as_of, days)
    labels = [performance_tier(t.metric, t.good, t.moderate, t.lower_is_better).alias(t.label)
              for t in card.thresholds]
    scored = m.select(*AD_KEYS, *labels)
    score = sum((F.when(F.col(t.label) == "Good", F.lit(t.weight)).otherwise(F.lit(0))
                 for t in card.thresholds), F.lit(0)).cast("int")
    overall = F.when(score >= card.good_from, "Good") \
        .when(score == card.moderate_at, "Moderate").otherwise("Poor")
    return scored.select(*AD_KEYS, score.alias("Overall_Score_out_of_5"),
                         overall.alias("Overall_Performance_Label"),
                         *[t.label for t in card.thresholds])
