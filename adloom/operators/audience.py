"""Audience segment means, best and worst segments, and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.session import checkpointed

# Assumed uplift, in percent, quoted by each recommendation area.
UPLIFT_PERCENT = {"demographic": 10, "ad_text": 8, "season": 12}


def audience_segment_means(df: DataFrame, keys: Sequence[str] = ("Age", "Gender")) -> DataFrame:
    """Unweighted means of clicks, conversions and both rates per segment;
    rows with a NULL key are dropped."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(
        F.avg("Clicks").alias("Clicks"), F.avg("Conversions").alias("Conversions"),
        F.avg("CTR").alias("CTR"), F.avg("Conversion_Rate").alias("Conversion_Rate"))


def _place(metric: str, tie_keys: Sequence[str], highest: bool) -> Column:
    """What the best (``highest``) or worst row is least in; NULL without a metric. NaN counts as the highest."""
    value = F.when(F.isnan(metric), F.lit(float("-inf"))).otherwise(-F.col(metric)) if highest else F.col(metric)
    return F.when(F.col(metric).isNotNull(), F.struct(value.alias("_value"), *tie_keys))


def _best_and_worst(df: DataFrame, metric: str, tie_keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows with the highest (``best``) and lowest (``worst``) ``metric``;
    ties go to the smaller ``tie_keys``. Both come from one aggregate over
    one pass."""
    ends = df.agg(*[F.min_by(F.struct(*columns), _place(metric, tie_keys, rank == "best")).alias(rank)
                    for rank in ("best", "worst")])
    rows = ends.select(F.explode(F.array(*[F.struct(F.lit(rank).alias("rank"), F.col(rank).alias("_row"))
                                           for rank in ("best", "worst")])).alias("_end"))
    return rows.where("_end._row is not null").select("_end.rank", "_end._row.*")


def best_worst_demographic(df: DataFrame) -> DataFrame:
    """(Age, Gender) groups with the highest and lowest mean conversion rate."""
    means = audience_segment_means(df, ("Age", "Gender"))
    return _best_and_worst(means, "Conversion_Rate", ["Age", "Gender"],
                           ["Age", "Gender", "Conversion_Rate"])


def best_worst_ad_text(df: DataFrame) -> DataFrame:
    """Ad texts of the single rows with the highest and lowest CTR (no grouping)."""
    return _best_and_worst(df, "CTR", ["row_id"], ["row_id", "AdText", "CTR"])


def best_worst_season(df: DataFrame) -> DataFrame:
    """Seasons (as stored) with the highest and lowest mean conversion rate."""
    means = df.groupBy("Season").agg(F.avg("Conversion_Rate").alias("Conversion_Rate"))
    return _best_and_worst(means, "Conversion_Rate", ["Season"], ["Season", "Conversion_Rate"])


def audience_recommendations(df: DataFrame) -> DataFrame:
    """Six sentences: favour the best and avoid the worst demographic, ad text and season.

    The table is read once, into one row for each age, gender and season.
    """
    ad = F.struct("row_id", "AdText", "CTR")
    segments = checkpointed(df.groupBy("Age", "Gender", "Season").agg(
        F.sum("Conversion_Rate").alias("_sum"), F.count("Conversion_Rate").alias("_n"),
        F.array(*[F.min_by(ad, _place("CTR", ["row_id"], highest)) for highest in (True, False)]).alias("_ads")))
    mean = F.try_divide(F.sum("_sum"), F.sum("_n")).alias("Conversion_Rate")
    people = segments.where("Age is not null and Gender is not null").groupBy("Age", "Gender").agg(mean)
    ads = segments.select(F.explode("_ads").alias("_ad")).select("_ad.*")
    demo = _best_and_worst(people, "Conversion_Rate", ["Age", "Gender"], ["Age", "Gender"]).select(
        F.lit("demographic").alias("area"), "rank", F.concat_ws(" / ", "Age", "Gender").alias("subject"))
    text = _best_and_worst(ads, "CTR", ["row_id"], ["AdText"]).select(
        F.lit("ad_text").alias("area"), "rank", F.col("AdText").alias("subject"))
    season = _best_and_worst(segments.groupBy("Season").agg(mean), "Conversion_Rate", ["Season"], ["Season"]).select(
        F.lit("season").alias("area"), "rank", F.col("Season").alias("subject"))
    rows = demo.unionByName(text).unionByName(season)
    uplift = F.when(F.col("area") == "demographic", UPLIFT_PERCENT["demographic"]) \
        .when(F.col("area") == "ad_text", UPLIFT_PERCENT["ad_text"]) \
        .otherwise(UPLIFT_PERCENT["season"]).cast("int")
    noun = F.when(F.col("area") == "demographic", "the audience segment") \
        .when(F.col("area") == "ad_text", "the ad text").otherwise("the season")
    favour = F.format_string("Put more budget behind %s '%s': it converts best, and we assume "
                             "an uplift of about %d%%.", noun, F.col("subject"), uplift)
    avoid = F.format_string("Scale back %s '%s': it converts worst; moving its budget elsewhere "
                            "is assumed to recover about %d%%.", noun, F.col("subject"), uplift)
    is_best = F.col("rank") == "best"
    return rows.select(
        "area", F.when(is_best, "favour").otherwise("avoid").alias("advice"), "subject",
        uplift.alias("assumed_uplift_percent"), F.when(is_best, favour).otherwise(avoid).alias("sentence"))
