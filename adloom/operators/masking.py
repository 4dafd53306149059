"""Masked copies of campaign and ad stats with stable surrogate campaign ids.

The masking map holds ``campaign_id`` (the numeric id as decimal text),
``campaign_name`` (``campaign_name_<n>``) and ``new_campaign_id``
(``c_id_<n>``). Unmapped recent campaigns are numbered on from the map's
largest number; the map is extended before facts are masked, so a retry
reuses the same surrogates. The result still carries customer and resource
ids at ad level: it is a masked copy, not an anonymous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import trailing_window
from adloom.functions.numbering import with_global_position

DEFAULT_AS_OF = "2025-01-31"
MAP_COLUMNS = ["campaign_id", "campaign_name", "new_campaign_id"]

CAMPAIGN_MASKED_COLUMNS = [
    "segments_date", "segments_device", "segments_slot", "segments_ad_network_type",
    "metrics_clicks", "metrics_impressions", "metrics_cost_micros", "metrics_interactions",
    "metrics_view_through_conversions", "metrics_conversions", "metrics_conversions_value",
    "metrics_interaction_event_types"]

AD_MASKED_COLUMNS = [
    "customer_id", "ad_group_id", "ad_group_ad_ad_id", "campaign_base_campaign", "ad_group_base_ad_group",
    "segments_date", "segments_device", "segments_slot", "segments_ad_network_type",
    "metrics_clicks", "metrics_impressions", "metrics_cost_micros", "metrics_interactions",
    "metrics_view_through_conversions", "metrics_conversions", "metrics_conversions_value"]


def unmapped_campaigns(stats: DataFrame, mapping: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = 10) -> DataFrame:
    """Distinct campaign ids active since ``as_of - days`` that the map lacks.

    Ids are compared as decimal text, exactly. Distinct ids are taken before
    the anti join, so the join sees one row per campaign.
    """
    ids = trailing_window(stats, "segments_date", as_of, days).select("campaign_id").distinct()
    keys = mapping.select(F.col("campaign_id").alias("_map_id"))
    return ids.join(keys, ids["campaign_id"].cast("string") == keys["_map_id"], "left_anti")


def largest_map_number(mapping: DataFrame) -> DataFrame:
    """One row ``_m``: the largest first digit run in any map name; 1 if none."""
    n = F.regexp_extract(F.col("campaign_name"), r"(\d+)", 1).try_cast("long")
    return mapping.agg(F.coalesce(F.max(n), F.lit(1)).alias("_m"))


def extend_campaign_mapping(new_ids: DataFrame, mapping: DataFrame) -> DataFrame:
    """Number new campaign ids ``m+1, m+2, ...`` by id ascending, with no gaps.

    Positions come from a range-partitioned global numbering (no single-task
    window); ``m`` is a one-value aggregate evaluated as a scalar subquery.
    """
    numbered = with_global_position(new_ids, ["campaign_id"], "_pos")
    n = largest_map_number(mapping).scalar() + F.col("_pos") + 1
    return (numbered
            .select(F.col("campaign_id").cast("string").alias("campaign_id"),
                    F.concat(F.lit("campaign_name_"), n.cast("string")).alias("campaign_name"),
                    F.concat(F.lit("c_id_"), n.cast("string")).alias("new_campaign_id")))


def _mask(stats: DataFrame, mapping: DataFrame, as_of, days: int, with_name: bool,
          columns: Sequence[str]) -> DataFrame:
    window = trailing_window(stats, "segments_date", as_of, days)
    m = mapping.select(F.col("campaign_id").alias("_map_id"),
                       F.col("campaign_name").alias("_map_name"), "new_campaign_id")
    j = window.join(m, window["campaign_id"].cast("string") == m["_map_id"], "left")
    head = [F.col("new_campaign_id").alias("campaign_id")]
    if with_name:
        head.append(F.col("_map_name").alias("campaign_name"))
    return j.select(*head, *columns)


def mask_campaign_stats(stats: DataFrame, mapping: DataFrame, as_of=DEFAULT_AS_OF,
                        days: int = 10) -> DataFrame:
    """Campaign stats of the window with id and name replaced by surrogates
    (NULL when unmapped); every row kept, repeats included."""
    return _mask(stats, mapping, as_of, days, True, CAMPAIGN_MASKED_COLUMNS)


def mask_ad_stats(stats: DataFrame, mapping: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Ad stats of the window with only the campaign id replaced; ``drop``
    removes further identifying columns if wanted."""
    cols = [c for c in AD_MASKED_COLUMNS if c not in set(drop)]
    return _mask(stats, mapping, as_of, days, False, cols)


def new_rows_only(incoming: DataFrame, existing: DataFrame, columns: Sequence[str] | None = None,
                  keep_one_copy: bool = False, narrow_by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``incoming`` absent from ``existing`` that occur exactly once
    in ``incoming`` (NULLs equal, NaN equal to NaN).

    One shuffle: both sides are tagged, unioned and grouped by the compared
    columns; a group is kept when it has one incoming row (or any, with
    ``keep_one_copy``) and no existing row. Grouping treats NULLs and NaNs as
    equal, which a join on ``=`` would not.

    ``narrow_by`` names compared columns with few distinct incoming values
    (a delivery's dates): existing rows whose values there never occur in
    ``incoming`` cannot match, so a semi join to those distinct values drops
    them before the shuffle. The result is the same; the shuffle then carries
    the delivery's days of history instead of all of it.
    """
    cols = list(columns or incoming.columns)
    if narrow_by:
        seen = incoming.select(*[F.col(c).alias(f"_seen_{c}") for c in narrow_by]).distinct()
        cond = None
        for c in narrow_by:
            e = F.col(c).eqNullSafe(F.col(f"_seen_{c}"))
            cond = e if cond is None else cond & e
        existing = existing.join(seen, cond, "left_semi")
    tagged = incoming.select(*cols, F.lit(1).alias("_in"), F.lit(0).alias("_old")) \
        .unionByName(existing.select(*cols, F.lit(0).alias("_in"), F.lit(1).alias("_old")))
    g = tagged.groupBy(*cols).agg(F.sum("_in").alias("_n_in"), F.sum("_old").alias("_n_old"))
    keep = (F.col("_n_in") >= 1) if keep_one_copy else (F.col("_n_in") == 1)
    return g.where(keep & (F.col("_n_old") == 0)).select(*cols)
