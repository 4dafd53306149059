"""Keyword reports: totals and rates, negative-keyword rules, bid candidates,
experiment split and weekly conversion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import trailing_window, week_number
from adloom.functions.numbering import with_global_position
from adloom.functions.numeric import nan_to_null, safe_ratio
from adloom.functions.text import contains_any

DEFAULT_AS_OF = "2025-01-31"
# Terms that make a keyword undesired by default.
UNDESIRED_TERMS = ("chemical", "artificial", "synthetic")
KEYWORD_KEYS = ["KeywordID", "KeywordText", "Currency", "Campaign_id", "Campaign_name"]
#: Unicode white space, as text is split at it elsewhere.
UNICODE_SPACES = r"[\s\x1c-\x1f\x85\p{Z}]+"
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def keyword_performance(kw: DataFrame) -> DataFrame:
    """Totals per keyword and campaign exactly as stored; CTR and conversion
    rate as fractions, NULL when the denominator is 0."""
    g = kw.groupBy(*KEYWORD_KEYS).agg(
        F.sum("Clicks").alias("Clicks"), F.sum("Impressions").alias("Impressions"),
        F.sum("Conversion").alias("Conversion"), F.sum(nan_to_null("Cost")).alias("Cost"))
    return g.withColumn("CTR", safe_ratio("Clicks", "Impressions")) \
        .withColumn("Conversion_rate", safe_ratio("Conversion", "Clicks"))


def negative_keyword_classes(kw: DataFrame, terms: Sequence[str] = UNDESIRED_TERMS,
                             ctr: float = 0.05, rate: float = 0.2) -> DataFrame:
    """Reason (first match) and class per keyword of ``keyword_performance``.

    ``Undesired Term`` if a term occurs in the lower-cased text; ``Potential
    Negative Keyword: High CTR, Low Conversions`` if CTR > ``ctr`` and
    conversion rate < ``rate``; otherwise ``Performing Well``.
    """
    p = keyword_performance(kw)
    high_ctr_low_conv = F.coalesce((F.col("CTR") > ctr) & (F.col("Conversion_rate") < rate), F.lit(False))
    reason = F.when(contains_any(F.lower("KeywordText"), terms, ignore_case=True), "Undesired Term") \
        .when(high_ctr_low_conv, "Potential Negative Keyword: High CTR, Low Conversions") \
        .otherwise("Performing Well")
    return p.select(*KEYWORD_KEYS, "CTR", "Conversion_rate", reason.alias("Reason")) \
        .withColumn("class", F.when(F.col("Reason") == "Performing Well", "good")
                    .otherwise("potential_negative"))


def keyword_rates(kw: DataFrame, currency: str = "USD") -> DataFrame:
    """Per row: CTR and conversion rate in percent and a currency tag."""
    return kw.select(
        "KeywordID", "segments_date", "Clicks", "Impressions", "Conversion",
        (safe_ratio("Clicks", "Impressions") * 100).alias("CTR"),
        (safe_ratio("Conversion", "Clicks") * 100).alias("Conversion_Rate"),
        F.lit(currency).alias("Currency_tag"))


def negative_keyword_reasons(kw: DataFrame, terms: Sequence[str] = UNDESIRED_TERMS) -> DataFrame:
    """Flag weak keyword rows and list every reason that holds, in fixed order.

    Terms match case-sensitively. A NULL rate fails its test.
    """
    r = kw.select("KeywordID", "KeywordText", "segments_date", "Clicks", "Conversion",
                  (safe_ratio("Clicks", "Impressions") * 100).alias("CTR"),
                  (safe_ratio("Conversion", "Clicks") * 100).alias("Conversion_Rate"))
    has_term = contains_any("KeywordText", terms)
    low_clicks = F.col("Clicks") < 50
    low_conv = F.col("Conversion") < 5
    low_ctr = F.coalesce(F.col("CTR") < 0.5, F.lit(False))
    low_rate = F.coalesce(F.col("Conversion_Rate") < 2.0, F.lit(False))
    flagged = (low_clicks & low_conv) | has_term | low_ctr | low_rate
    reasons = F.concat(
        F.when(low_clicks, "Low Clicks. ").otherwise(""),
        F.when(low_conv, "Low Conversions. ").otherwise(""),
        F.when(low_ctr, "Low CTR (< 0.5%). ").otherwise(""),
        F.when(low_rate, "Low Conversion Rate. ").otherwise(""),
        F.when(has_term, "Undesired Term. ").otherwise(""))
    return r.where(flagged).withColumn("Reasons", reasons)


def bid_increase_keywords(kw: DataFrame, share_at_most: float = 0.5, min_ctr: float = 0.1,
                          min_rate: float = 0.1) -> DataFrame:
    """Keyword texts with low search impression share but good CTR and
    conversion rate; duplicates stay. Share text that is not a plain decimal
    number (``< 10%``, ``--``, empty) gives no row."""
    return kw.where((search_share() <= share_at_most) & (F.col("CTR") >= min_ctr)
                    & (F.col("Conv__rate") >= min_rate)) \
        .select(F.col("KeywordText").alias("Keyword"))


def experiment_split(keywords: DataFrame, seed: int = 42, column: str = "Keyword") -> DataFrame:
    """Shuffle the distinct keywords with ``seed``; the first ``floor(n / 2)``
    are ``control``, the rest ``test``.

    The shuffle order is ``md5(seed || keyword)``; positions and ``n`` come
    from a range-partitioned global numbering (no single-task window).
    """
    distinct = keywords.select(F.col(column).alias("keyword")).distinct()
    hashed = distinct.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("keyword"))))
    numbered = with_global_position(hashed, ["_h", "keyword"], "_pos", total="_n")
    return numbered.select("keyword", F.when(F.col("_pos") < F.floor(F.col("_n") / 2), "control")
                           .otherwise("test").alias("group"))


def search_share(text: str = "search_impressions") -> Column:
    """Search impression share as a number; NULL for text such as ``< 10%``, ``--`` or nothing."""
    return F.when(F.col(text).rlike(PLAIN_NUMBER), F.trim(text).try_cast("double"))


def experiment_metrics(kw: DataFrame, groups: DataFrame) -> DataFrame:
    """The metrics of each keyword of ``groups`` (``keyword``, ``group``) by currency, over all its rows.

    Keyword rows are summed before the join, so a keyword with very many
    rows never meets it whole.
    """
    sums = kw.groupBy(F.col("KeywordText").alias("keyword"), "Currency").agg(
        F.avg(search_share()).alias("search_impressions"), F.sum("Clicks").alias("_clicks"),
        F.sum("Impressions").alias("_impressions"), F.sum("Conversion").alias("total_conversions"),
        F.coalesce(F.sum(nan_to_null("Cost")), F.lit(0.0)).alias("total_cost"))
    return sums.join(groups, "keyword").select(
        "keyword", "Currency", "group", "search_impressions",
        safe_ratio("_clicks", "_impressions").alias("click_through_rate"),
        safe_ratio("total_conversions", "_clicks").alias("conversion_ratio"),
        safe_ratio("total_cost", "_clicks").alias("cost_per_click"), "total_cost", "total_conversions")


def keyword_words(text: str | Column, marks: str = '[]"+') -> Column:
    """The distinct words of a text: match marks removed, lower case, split at any white space."""
    plain = F.translate(F.col(text) if isinstance(text, str) else text, marks, "")
    return F.array_distinct(F.filter(F.split(F.lower(plain), UNICODE_SPACES), lambda w: w != ""))


def term_performance(kw: DataFrame) -> DataFrame:
    """Totals and rates of every single word used in keywords, by currency.

    Rows are summed by keyword first; each sum then counts for every word of
    its text, so words are split once per keyword and not once per row.
    """
    sums = kw.groupBy("KeywordText", "KeywordID", "Currency").agg(
        F.sum("Clicks").alias("clicks"), F.sum("Impressions").alias("impressions"),
        F.sum("Conversion").alias("conversions"), F.sum(nan_to_null("Cost")).alias("cost"))
    by_word = sums.select("*", F.explode(keyword_words("KeywordText")).alias("word")).groupBy("word", "Currency").agg(
        F.countDistinct("KeywordID").alias("keywords"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    return by_word.select("*", safe_ratio("clicks", "impressions").alias("CTR"),
                          safe_ratio("conversions", "clicks").alias("conversion_rate"),
                          safe_ratio("cost", "conversions").alias("cost_per_conversion"))


def usable_substitutes(answers: DataFrame) -> DataFrame:
    """(``keyword_text``, ``new_text``) of each keyword whose latest answer can stand for it.

    A later answer replaces an earlier one even where it is no use: NULL, only
    white space or the keyword itself.
    """
    latest = answers.groupBy("keyword_text").agg(
        F.max_by(F.struct("new_text"), F.struct("answered_at", "pair_id")).alias("_answer"))
    usable = F.regexp_replace("new_text", UNICODE_SPACES, "") != ""
    return latest.select("keyword_text", "_answer.new_text").where(usable & (F.col("new_text") != F.col("keyword_text")))


def substitute_coverage(kw: DataFrame, answers: DataFrame) -> DataFrame:
    """Per currency, how many keyword rows and how much of their cost have a usable substitute."""
    sums = kw.groupBy("KeywordText", "Currency").agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(nan_to_null("Cost")), F.lit(0.0)).alias("_cost"))
    known = usable_substitutes(answers).select(F.col("keyword_text").alias("KeywordText"), F.lit(1).alias("_known"))
    joined = sums.join(known, "KeywordText", "left")
    g = joined.groupBy("Currency").agg(
        F.sum("_rows").alias("keyword_rows"), F.sum(F.col("_rows") * F.coalesce("_known", F.lit(0))).alias("covered_rows"),
        F.sum("_cost").alias("cost"), F.sum(F.col("_cost") * F.coalesce("_known", F.lit(0))).alias("covered_cost"))
    return g.select("Currency", "keyword_rows", "covered_rows", safe_ratio("covered_rows", "keyword_rows").alias("row_share"),
                    "cost", "covered_cost", safe_ratio("covered_cost", "cost").alias("cost_share"))


def weekly_keyword_conversions(conv: DataFrame, kw: DataFrame, as_of=DEFAULT_AS_OF,
                               days: int = 28,
                               join_keys: tuple[str, str] = ("campaign_id", "Campaign_id")) -> DataFrame:
    """Per week and keyword, the number of converting rows of the keyword's campaign.

    A row converts when its conversions are not 0 (NULL counts). Both sides
    are reduced before the join: conversions to one count per (campaign,
    week), keywords to distinct (campaign, text) pairs; the join then
    multiplies counts exactly as the row-level join would.
    """
    ckey, kkey = join_keys
    window = trailing_window(conv, "segments_date", as_of, days)
    counts = window.groupBy(F.col(ckey).alias("_cid"),
                            F.year("segments_date").alias("_y"),
                            week_number("segments_date").alias("_w")) \
        .agg(F.count_if(F.coalesce(nan_to_null("metrics_conversions") != 0, F.lit(True)))
             .alias("_n"))
    keys = kw.select(F.col(kkey).alias("_cid"), F.col("KeywordText").alias("keyword")).distinct()
    g = counts.join(keys, "_cid").groupBy("_y", "_w", "keyword").agg(F.sum("_n").alias("total_conversions"))
    return g.select(F.concat_ws("-", F.col("_y").cast("string"), F.col("_w").cast("string")).alias("week"),
                    "keyword", "total_conversions", "_y", "_w") \
        .orderBy(F.desc("_y"), F.desc("_w"), F.desc("total_conversions"), "keyword") \
        .drop("_y", "_w")


def weekly_action_conversions(conv: DataFrame, as_of=DEFAULT_AS_OF, days: int = 168) -> DataFrame:
    """Conversions per week and conversion action (as stored, named
    ``keyword``); weeks ascending, then total descending."""
    window = trailing_window(conv, "segments_date", as_of, days)
    g = window.groupBy(F.year("segments_date").alias("_y"), week_number("segments_date").alias("_w"),
                       F.col("segments_conversion_action_name").alias("keyword")) \
        .agg(F.coalesce(F.sum(nan_to_null("metrics_conversions")), F.lit(0.0)).alias("total_conversions"))
    return g.select(F.concat_ws("-", F.col("_y").cast("string"), F.col("_w").cast("string")).alias("week"),
                    "keyword", "total_conversions", "_y", "_w") \
        .orderBy("_y", "_w", F.desc("total_conversions"), "keyword").drop("_y", "_w")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly."""
    return df.select(column).distinct()

