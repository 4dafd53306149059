"""One demo data set from five ad fact tables, under the same surrogate campaigns and keywords."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.keywords import usable_substitutes
from adloom.operators.masking import MAP_COLUMNS, extend_campaign_mapping

#: The fact tables and what their released rows are counted as.
FACT_TABLES = {"ad_stats": "ad_rows", "keyword_stats": "keyword_rows", "conversion_actions": "conversion_rows",
               "audience_stats": "audience_rows", "device_stats": "device_rows"}
#: Ids and resource names that would lead back to an account.
IDENTIFYING = ["customer_id", "campaign_budget_id", "ad_group_id", "ad_group_ad_ad_id", "campaign_base_campaign",
               "ad_group_base_ad_group", "KeywordID"]


def release_mapping(facts: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """New map entries for every campaign of any fact table that ``mapping`` lacks, numbered on by id."""
    ids = reduce(DataFrame.union, [f.select("campaign_id").distinct() for f in facts.values()]).distinct()
    known = mapping.select(F.col("campaign_id").alias("_known"))
    new = ids.where("campaign_id is not null").join(known, F.col("campaign_id").cast("string") == F.col("_known"), "left_anti")
    return extend_campaign_mapping(new, mapping).select(*MAP_COLUMNS)


def released_rows(facts: DataFrame, mapping: DataFrame, answers: DataFrame) -> DataFrame:
    """The rows of one fact table as they are released, with a flag ``withheld`` for keywords without a substitute.

    Campaign ids and names are the map's, identifying columns are left out,
    and a keyword is its usable substitute or NULL; repeated rows stay.
    """
    names = mapping.select(F.col("campaign_id").alias("_id"), F.col("campaign_name").alias("_name"), "new_campaign_id")
    rows = facts.join(names, F.col("campaign_id").cast("string") == F.col("_id"), "left")
    columns = {c: F.col(c) for c in facts.columns if c not in IDENTIFYING}
    columns["campaign_id"] = F.col("new_campaign_id")
    withheld = F.lit(False)
    if "Campaign_name" in columns:
        columns["Campaign_name"] = F.col("_name")
    if "KeywordText" in columns:
        substitutes = usable_substitutes(answers).withColumnRenamed("keyword_text", "_keyword")
        rows = rows.join(substitutes, F.col("KeywordText") == F.col("_keyword"), "left")
        columns["KeywordText"] = F.col("new_text")
        withheld = F.col("new_text").isNull()
    return rows.select(*[c.alias(name) for name, c in columns.items()], withheld.alias("withheld"))
