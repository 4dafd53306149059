"""Which advertised keywords the channels' own videos speak of."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numeric import nan_to_null
from adloom.operators.keywords import keyword_words
from adloom.session import ship_with_tasks

ship_with_tasks(__name__)

#: Match marks of keywords and the sign of hashtags.
MARKS = '[]"+#'
#: Keywords and videos that are compared in one group, about.
KEYWORDS_PER_GROUP, VIDEOS_PER_GROUP = 20_000, 10_000


def keyword_totals(kw: DataFrame) -> DataFrame:
    """Totals of every keyword and currency; a keyword is its sorted distinct words, joined by a space.

    Texts without words are left out. Words are split once per text, not once per row.
    """
    by_text = kw.groupBy("KeywordText", "Currency").agg(
        F.sum("Clicks").alias("clicks"), F.sum("Conversion").alias("conversions"), F.sum(nan_to_null("Cost")).alias("cost"))
    words = F.array_join(F.array_sort(keyword_words("KeywordText", MARKS)), " ")
    return by_text.withColumn("keyword", words).where("keyword != ''").groupBy("keyword", "Currency").agg(
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))


def _covered(keywords: pd.DataFrame, videos: pd.DataFrame) -> pd.DataFrame:
    """Number of videos that hold all words of each keyword, and the first of them by views."""
    videos = videos.sort_values(["views", "video_id"], ascending=[False, True], ignore_index=True)
    places = defaultdict(list)
    for place, words in enumerate(videos["words"]):
        for word in words:
            places[word].append(place)
    bits, found = {}, []
    for keyword in keywords["keyword"]:
        words = keyword.split(" ")
        if not all(word in places for word in words):
            continue
        for word in words:
            if word not in bits:
                holds = np.zeros(len(videos), dtype=bool)
                holds[places[word]] = True
                bits[word] = np.packbits(holds)
        all_held = np.bitwise_and.reduce([bits[word] for word in words])
        if count := int(np.bitwise_count(all_held).sum()):
            found.append((keyword, count, int(np.unpackbits(all_held).argmax())))
    out = pd.DataFrame(found, columns=["keyword", "videos", "first"])
    best = videos.iloc[out.pop("first").astype(int)]
    return out.assign(video_id=best["video_id"].to_numpy(), views=best["views"].to_numpy())


def covering_videos(keywords: DataFrame, videos: DataFrame) -> DataFrame:
    """Number of videos whose title and description hold all words of a ``keyword``, and the most viewed of them.

    Keywords and videos are dealt into groups, and every group of keywords
    meets every group of videos. There each word has one bit for each video,
    so a keyword costs a few operations on bits, however many videos cover it.
    Of a video's text only words that occur in keywords are kept. ``videos``
    has ``video_id``, ``title``, ``description`` and ``views``; keywords that
    no video covers are left out.
    """
    names = keywords.select("keyword").distinct()
    known = names.select(F.explode(F.split("keyword", " ")).alias("_word")).distinct()
    text = F.concat_ws(" ", "title", "description")
    held = videos.select("video_id", "views", F.explode(keyword_words(text, MARKS)).alias("_word")).join(known, "_word") \
        .groupBy("video_id", "views").agg(F.collect_set("_word").alias("words"))
    rows, columns = names.count() // KEYWORDS_PER_GROUP + 1, videos.count() // VIDEOS_PER_GROUP + 1
    left = names.select("keyword", F.pmod(F.xxhash64("keyword"), F.lit(rows)).alias("row"),
                        F.explode(F.sequence(F.lit(0), F.lit(columns - 1)).cast("array<long>")).alias("column"))
    right = held.select("*", F.pmod(F.xxhash64("video_id"), F.lit(columns)).alias("column"),
                        F.explode(F.sequence(F.lit(0), F.lit(rows - 1)).cast("array<long>")).alias("row"))
    met = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")) \
        .applyInPandas(_covered, "keyword string, videos long, video_id string, views long")
    return met.groupBy("keyword").agg(
        F.sum("videos").alias("videos"), F.min(F.struct((-F.col("views")).alias("_less"), "video_id")).alias("_best")) \
        .select("keyword", "videos", F.col("_best.video_id").alias("best_video_id"), (-F.col("_best._less")).alias("best_video_views"))


def keyword_video_coverage(kw: DataFrame, videos: DataFrame) -> DataFrame:
    """Totals of every keyword with the number of videos that cover it and the most viewed one."""
    totals = keyword_totals(kw)
    return totals.join(covering_videos(totals, videos), "keyword", "left").select(
        *totals.columns, F.coalesce("videos", F.lit(0)).alias("videos"), "best_video_id", "best_video_views")
