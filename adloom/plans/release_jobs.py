"""Release the ad fact tables of a folder as a demo data set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.release import FACT_TABLES, release_mapping, released_rows
from adloom.plans.keyword_jobs import USABLE_SUBSTITUTES_CTE
from adloom.session import scratch_path
from adloom.sources.tables import table_scan


def write_release(facts: dict[str, DataFrame], mapping: DataFrame, answers: DataFrame, folder: str) -> DataFrame:
    """Write the extended map and five masked tables below ``folder``; count released and withheld rows by campaign.

    The map is written before any fact table is masked with it, so a release
    that is repeated with that map gives every campaign the same surrogate.
    Withheld rows are counted and written nowhere.
    """
    spark = mapping.sparkSession
    facts = {name: f.withColumnRenamed("Campaign_id", "campaign_id") for name, f in facts.items()}
    mapping.write.mode("append").parquet(f"{folder}/campaign_map")
    release_mapping(facts, mapping).write.mode("append").parquet(f"{folder}/campaign_map")
    full_map = spark.read.parquet(f"{folder}/campaign_map")
    counts = []
    for name, rows in facts.items():
        released = released_rows(rows, full_map, answers)
        released.where("not withheld").drop("withheld").write.parquet(f"{folder}/{name}")
        written = spark.read.parquet(f"{folder}/{name}").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
        counts.append(written.select("campaign_id", F.lit(FACT_TABLES[name]).alias("kind"), "n"))
        if name == "keyword_stats":
            withheld = released.where("withheld").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
            counts.append(withheld.select("campaign_id", F.lit("keyword_rows_withheld").alias("kind"), "n"))
    kinds = ["ad_rows", "keyword_rows", "keyword_rows_withheld", "conversion_rows", "audience_rows", "device_rows"]
    return reduce(DataFrame.unionByName, counts).groupBy(F.col("campaign_id").alias("new_campaign_id")).agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in kinds])


def demo_dataset_release(spark: SparkSession, root: str) -> DataFrame:
    """Release all five ad fact tables under surrogate campaigns and keywords."""
    return write_release({name: table_scan(spark, root, name) for name in FACT_TABLES},
                         table_scan(spark, root, "campaign_map"), table_scan(spark, root, "keyword_map"),
                         scratch_path(spark, "demo-release"))


DEMO_DATASET_RELEASE_SQL = "WITH " + USABLE_SUBSTITUTES_CTE + """,
f AS (SELECT campaign_id, 'ad' AS kind FROM ad_stats UNION ALL SELECT campaign_id, 'conversion' FROM conversion_actions
      UNION ALL SELECT campaign_id, 'audience' FROM audience_stats UNION ALL SELECT campaign_id, 'device' FROM device_stats
      UNION ALL SELECT "Campaign_id", CASE WHEN "KeywordText" IN (SELECT keyword_text FROM usable) THEN 'keyword'
                                           ELSE 'withheld' END FROM keyword_stats),
m AS (SELECT COALESCE(MAX(TRY_CAST(NULLIF(regexp_extract(campaign_name, '(\\d+)', 1), '') AS BIGINT)), 1) AS top
      FROM campaign_map),
new AS (SELECT campaign_id, 'c_id_' || (top + row_number() OVER (ORDER BY campaign_id)) AS new_campaign_id
        FROM (SELECT DISTINCT campaign_id FROM f WHERE campaign_id::VARCHAR NOT IN (SELECT campaign_id FROM campaign_map)), m),
ids AS (SELECT campaign_id::VARCHAR AS id, new_campaign_id FROM new UNION ALL SELECT campaign_id, new_campaign_id FROM campaign_map)
SELECT new_campaign_id, COUNT(*) FILTER (WHERE kind = 'ad') AS ad_rows,
       COUNT(*) FILTER (WHERE kind = 'keyword') AS keyword_rows,
       COUNT(*) FILTER (WHERE kind = 'withheld') AS keyword_rows_withheld,
       COUNT(*) FILTER (WHERE kind = 'conversion') AS conversion_rows,
       COUNT(*) FILTER (WHERE kind = 'audience') AS audience_rows, COUNT(*) FILTER (WHERE kind = 'device') AS device_rows
FROM f JOIN ids ON f.campaign_id::VARCHAR = ids.id GROUP BY 1
"""
