"""Keyword and audience jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import audience, keywords
from adloom.sources.tables import table_scan


def keyword_performance(spark: SparkSession, root: str) -> DataFrame:
    """Totals and rates per keyword and campaign."""
    return keywords.keyword_performance(table_scan(spark, root, "keyword_stats"))


KEYWORD_PERFORMANCE_SQL = """
SELECT "KeywordID", "KeywordText", "Currency", "Campaign_id", "Campaign_name",
       SUM("Clicks")::BIGINT AS "Clicks", SUM("Impressions")::BIGINT AS "Impressions",
       SUM("Conversion")::BIGINT AS "Conversion",
       SUM(CASE WHEN isnan("Cost") THEN NULL ELSE "Cost" END) AS "Cost",
       SUM("Clicks")::DOUBLE / NULLIF(SUM("Impressions"), 0) AS "CTR",
       SUM("Conversion")::DOUBLE / NULLIF(SUM("Clicks"), 0) AS "Conversion_rate"
FROM keyword_stats GROUP BY 1, 2, 3, 4, 5
"""


def negative_keyword_classes(spark: SparkSession, root: str) -> DataFrame:
    """Performing-well versus potentially negative keywords, with the reason."""
    return keywords.negative_keyword_classes(table_scan(spark, root, "keyword_stats"))


NEGATIVE_KEYWORD_CLASSES_SQL = """
WITH p AS (""" + KEYWORD_PERFORMANCE_SQL + """),
r AS (
  SELECT "KeywordID", "KeywordText", "Currency", "Campaign_id", "Campaign_name", "CTR", "Conversion_rate",
    CASE WHEN contains(lower("KeywordText"), 'chemical') OR contains(lower("KeywordText"), 'artificial')
              OR contains(lower("KeywordText"), 'synthetic') THEN 'Undesired Term'
         WHEN COALESCE("CTR" > 0.05 AND "Conversion_rate" < 0.2, false)
           THEN 'Potential Negative Keyword: High CTR, Low Conversions'
         ELSE 'Performing Well' END AS "Reason"
  FROM p)
SELECT *, CASE WHEN "Reason" = 'Performing Well' THEN 'good' ELSE 'potential_negative' END AS class FROM r
"""


def keyword_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword row, rates in percent and a currency tag."""
    return keywords.keyword_rates(table_scan(spark, root, "keyword_stats"))


KEYWORD_RATES_SQL = """
SELECT "KeywordID", segments_date, "Clicks", "Impressions", "Conversion",
       "Clicks"::DOUBLE / NULLIF("Impressions", 0) * 100 AS "CTR",
       "Conversion"::DOUBLE / NULLIF("Clicks", 0) * 100 AS "Conversion_Rate",
       'USD' AS "Currency_tag"
FROM keyword_stats
"""


def negative_keyword_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Weak keyword rows with every reason that applies."""
    return keywords.negative_keyword_reasons(table_scan(spark, root, "keyword_stats"))


NEGATIVE_KEYWORD_REASONS_SQL = """
WITH r AS (
  SELECT "KeywordID", "KeywordText", segments_date, "Clicks", "Conversion",
         "Clicks"::DOUBLE / NULLIF("Impressions", 0) * 100 AS "CTR",
         "Conversion"::DOUBLE / NULLIF("Clicks", 0) * 100 AS "Conversion_Rate",
         contains("KeywordText", 'chemical') OR contains("KeywordText", 'artificial')
           OR contains("KeywordText", 'synthetic') AS term
  FROM keyword_stats)
SELECT "KeywordID", "KeywordText", segments_date, "Clicks", "Conversion", "CTR", "Conversion_Rate",
  (CASE WHEN "Clicks" < 50 THEN 'Low Clicks. ' ELSE '' END) ||
  (CASE WHEN "Conversion" < 5 THEN 'Low Conversions. ' ELSE '' END) ||
  (CASE WHEN COALESCE("CTR" < 0.5, false) THEN 'Low CTR (< 0.5%). ' ELSE '' END) ||
  (CASE WHEN COALESCE("Conversion_Rate" < 2.0, false) THEN 'Low Conversion Rate. ' ELSE '' END) ||
  (CASE WHEN term THEN 'Undesired Term. ' ELSE '' END) AS "Reasons"
FROM r
WHERE ("Clicks" < 50 AND "Conversion" < 5) OR term OR COALESCE("CTR" < 0.5, false)
   OR COALESCE("Conversion_Rate" < 2.0, false)
"""


def bid_increase_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Bid-increase candidates: low impression share, good CTR and conversion rate."""
    return keywords.bid_increase_keywords(table_scan(spark, root, "keyword_stats"))


BID_INCREASE_KEYWORDS_SQL = r"""
SELECT "KeywordText" AS "Keyword" FROM keyword_stats
WHERE regexp_matches(search_impressions, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')
  AND TRY_CAST(trim(search_impressions) AS DOUBLE) <= 0.5 AND "CTR" >= 0.1 AND "Conv__rate" >= 0.1
"""


def keyword_experiment_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded control/test halves of the bid-increase keywords."""
    return keywords.experiment_split(keywords.bid_increase_keywords(table_scan(spark, root, "keyword_stats")))


_WEEK = "CAST(floor((dayofyear(segments_date) + 7 - (dayofweek(segments_date) + 1)) / 7) AS INTEGER)"


def weekly_keyword_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Converting rows per week and keyword of the keyword's campaign."""
    return keywords.weekly_keyword_conversions(table_scan(spark, root, "conversion_actions"),
                                               table_scan(spark, root, "keyword_stats"))


WEEKLY_KEYWORD_CONVERSIONS_SQL = """
WITH k AS (SELECT DISTINCT "Campaign_id", "KeywordText" FROM keyword_stats)
SELECT year(c.segments_date) || '-' || """ + _WEEK.replace("segments_date", "c.segments_date") + """ AS week,
       k."KeywordText" AS keyword,
       SUM(CASE WHEN c.metrics_conversions = 0 THEN 0 ELSE 1 END)::BIGINT AS total_conversions
FROM conversion_actions c JOIN k ON c.campaign_id = k."Campaign_id"
WHERE c.segments_date >= DATE '2025-01-03'
GROUP BY year(c.segments_date), """ + _WEEK.replace("segments_date", "c.segments_date") + """, k."KeywordText"
ORDER BY year(c.segments_date) DESC, """ + _WEEK.replace("segments_date", "c.segments_date") + """ DESC,
         total_conversions DESC, keyword
"""


def weekly_action_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversions per week and conversion action over 24 weeks."""
    return keywords.weekly_action_conversions(table_scan(spark, root, "conversion_actions"))


WEEKLY_ACTION_CONVERSIONS_SQL = """
SELECT year(segments_date) || '-' || """ + _WEEK + """ AS week,
       segments_conversion_action_name AS keyword,
       COALESCE(SUM(CASE WHEN isnan(metrics_conversions) THEN NULL ELSE metrics_conversions END), 0)::DOUBLE
         AS total_conversions
FROM conversion_actions WHERE segments_date >= DATE '2024-08-16'
GROUP BY year(segments_date), """ + _WEEK + """, segments_conversion_action_name
ORDER BY year(segments_date), """ + _WEEK + """, total_conversions DESC, keyword
"""


def distinct_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keyword texts."""
    return keywords.distinct_values(table_scan(spark, root, "keyword_stats"), "KeywordText")


DISTINCT_KEYWORDS_SQL = 'SELECT DISTINCT "KeywordText" FROM keyword_stats'


def audience_segment_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean clicks, conversions and rates per age and gender group."""
    return audience.audience_segment_means(table_scan(spark, root, "audience_stats"))


AUDIENCE_SEGMENT_MEANS_SQL = """
SELECT "Age", "Gender", AVG("Clicks") AS "Clicks", AVG("Conversions") AS "Conversions", AVG("CTR") AS "CTR",
       AVG("Conversion_Rate") AS "Conversion_Rate"
FROM audience_stats WHERE "Age" IS NOT NULL AND "Gender" IS NOT NULL GROUP BY 1, 2
"""


def best_worst_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Age and gender groups with the highest and lowest mean conversion rate."""
    return audience.best_worst_demographic(table_scan(spark, root, "audience_stats"))


BEST_WORST_DEMOGRAPHIC_SQL = """
WITH m AS (SELECT * FROM (""" + AUDIENCE_SEGMENT_MEANS_SQL + """) WHERE "Conversion_Rate" IS NOT NULL)
(SELECT 'best' AS rank, "Age", "Gender", "Conversion_Rate" FROM m
 ORDER BY "Conversion_Rate" DESC, "Age", "Gender" LIMIT 1)
UNION ALL
(SELECT 'worst', "Age", "Gender", "Conversion_Rate" FROM m ORDER BY "Conversion_Rate", "Age", "Gender" LIMIT 1)
"""


def best_worst_ad_text(spark: SparkSession, root: str) -> DataFrame:
    """Ad texts of the rows with the highest and lowest CTR."""
    return audience.best_worst_ad_text(table_scan(spark, root, "audience_stats"))


BEST_WORST_AD_TEXT_SQL = """
(SELECT 'best' AS rank, row_id, "AdText", "CTR" FROM audience_stats WHERE "CTR" IS NOT NULL
 ORDER BY "CTR" DESC, row_id LIMIT 1)
UNION ALL
(SELECT 'worst', row_id, "AdText", "CTR" FROM audience_stats WHERE "CTR" IS NOT NULL ORDER BY "CTR", row_id LIMIT 1)
"""


def best_worst_season(spark: SparkSession, root: str) -> DataFrame:
    """Seasons with the highest and lowest mean conversion rate."""
    return audience.best_worst_season(table_scan(spark, root, "audience_stats"))


BEST_WORST_SEASON_SQL = """
WITH m AS (SELECT "Season", AVG("Conversion_Rate") AS "Conversion_Rate" FROM audience_stats GROUP BY 1)
(SELECT 'best' AS rank, "Season", "Conversion_Rate" FROM m WHERE "Conversion_Rate" IS NOT NULL
 ORDER BY "Conversion_Rate" DESC, "Season" LIMIT 1)
UNION ALL
(SELECT 'worst', "Season", "Conversion_Rate" FROM m WHERE "Conversion_Rate" IS NOT NULL
 ORDER BY "Conversion_Rate", "Season" LIMIT 1)
"""


def audience_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Six favour/avoid recommendations for demographic, ad text and season."""
    return audience.audience_recommendations(table_scan(spark, root, "audience_stats"))


KEYWORD_EXPERIMENT_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT "Keyword" AS keyword FROM (""" + BID_INCREASE_KEYWORDS_SQL + """)),
n AS (SELECT COUNT(*) AS n FROM d),
r AS (SELECT keyword, row_number() OVER (ORDER BY md5('42:' || keyword), keyword) - 1 AS pos FROM d)
SELECT keyword, CASE WHEN pos < floor(n / 2) THEN 'control' ELSE 'test' END AS "group" FROM r, n
"""


def keyword_experiment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every keyword of the bid experiment, with its group."""
    kw = table_scan(spark, root, "keyword_stats")
    return keywords.experiment_metrics(kw, keyword_experiment_split(spark, root))


KEYWORD_EXPERIMENT_METRICS_SQL = r"""
WITH k AS (SELECT DISTINCT "Keyword" AS keyword FROM (""" + BID_INCREASE_KEYWORDS_SQL + r""")),
g AS (SELECT keyword, CASE WHEN row_number() OVER (ORDER BY md5('42:' || keyword), keyword) <= count(*) OVER () // 2
                           THEN 'control' ELSE 'test' END AS "group" FROM k),
s AS (SELECT "KeywordText" AS keyword, "Currency", SUM("Clicks") AS clicks, SUM("Impressions") AS impressions,
             SUM("Conversion")::BIGINT AS total_conversions,
             COALESCE(SUM(CASE WHEN NOT isnan("Cost") THEN "Cost" END), 0) AS total_cost,
             AVG(CASE WHEN regexp_matches(search_impressions, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')
                      THEN TRY_CAST(trim(search_impressions) AS DOUBLE) END) AS search_impressions
      FROM keyword_stats GROUP BY 1, 2)
SELECT keyword, "Currency", "group", search_impressions, clicks / NULLIF(impressions, 0) AS click_through_rate,
       total_conversions / NULLIF(clicks, 0) AS conversion_ratio, total_cost / NULLIF(clicks, 0) AS cost_per_click,
       total_cost, total_conversions
FROM s JOIN g USING (keyword)
"""


def keyword_term_performance(spark: SparkSession, root: str) -> DataFrame:
    """Totals and rates of every single word used in keywords."""
    return keywords.term_performance(table_scan(spark, root, "keyword_stats"))


KEYWORD_TERM_PERFORMANCE_SQL = r"""
WITH w AS (SELECT *, unnest(list_distinct(list_filter(
             regexp_split_to_array(lower(translate("KeywordText", '[]"+', '')), '[\s\x{1c}-\x{1f}\x{85}\p{Z}]+'),
             lambda x: x <> ''))) AS word FROM keyword_stats)
SELECT word, "Currency", COUNT(DISTINCT "KeywordID") AS keywords, SUM("Clicks")::BIGINT AS clicks,
       SUM("Impressions")::BIGINT AS impressions, SUM("Conversion")::BIGINT AS conversions,
       COALESCE(SUM(CASE WHEN NOT isnan("Cost") THEN "Cost" END), 0) AS cost,
       SUM("Clicks") / NULLIF(SUM("Impressions"), 0) AS "CTR",
       SUM("Conversion") / NULLIF(SUM("Clicks"), 0) AS conversion_rate,
       COALESCE(SUM(CASE WHEN NOT isnan("Cost") THEN "Cost" END), 0) / NULLIF(SUM("Conversion"), 0) AS cost_per_conversion
FROM w GROUP BY 1, 2
"""


def keyword_substitute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of keyword rows and cost that a masked copy can keep, by currency."""
    return keywords.substitute_coverage(table_scan(spark, root, "keyword_stats"), table_scan(spark, root, "keyword_map"))


USABLE_SUBSTITUTES_CTE = r"""
latest AS (SELECT keyword_text, arg_max(struct_pack(new_text), (answered_at, pair_id)) AS answer
           FROM keyword_map GROUP BY 1),
usable AS (SELECT keyword_text, answer.new_text AS new_text FROM latest
           WHERE regexp_replace(answer.new_text, '[\s\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g') <> ''
             AND answer.new_text <> keyword_text)"""

KEYWORD_SUBSTITUTE_COVERAGE_SQL = "WITH " + USABLE_SUBSTITUTES_CTE + """,
r AS (SELECT "Currency", CASE WHEN isnan("Cost") THEN 0 ELSE COALESCE("Cost", 0) END AS cost,
             (u.keyword_text IS NOT NULL)::INT AS known
      FROM keyword_stats LEFT JOIN usable u ON "KeywordText" = keyword_text)
SELECT "Currency", COUNT(*) AS keyword_rows, SUM(known)::BIGINT AS covered_rows, SUM(known) / COUNT(*) AS row_share,
       SUM(cost) AS cost, SUM(cost * known) AS covered_cost, SUM(cost * known) / NULLIF(SUM(cost), 0) AS cost_share
FROM r GROUP BY 1
"""
