"""Texts that share most of their word n-grams, found with MinHash bands.

Each text has several short signatures, the bands, and texts with an equal one
meet. Their length is the greatest at which a pair at the threshold still
meets in some band with the wanted probability. Texts that meet, directly or through others, form a candidate group, and every pair
within a group is then compared exactly, in blocks of bounded size. Only
counts and group labels leave a block, never its pairs, and equal texts are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.llm.bit_table import bit_table, may_hold
from adloom.llm.components import connected_groups
from adloom.session import scratch_path

SHINGLE_WORDS, SIMILARITY = 5, 0.8
TREES, FULL_DEPTH, RECALL = 20, 12, 0.9999
#: Texts of one side of a block of comparisons.
BLOCK_TEXTS = 1000

SIGNED_SCHEMA = "doc_id long, text_key long, trees array<long>"


def prefix_depth(similarity: float, trees: int = TREES, recall: float = RECALL, depth: int = FULL_DEPTH) -> int:
    """The longest prefix at which pairs of this similarity still meet with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(block: tb.Block, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers that have words, a key of each one's words, and starts and hashes of its shingles.

    Words are runs of letters and digits without regard to ASCII case. A text
    of fewer than ``n`` words is a single shingle.
    """
    text, starts, ends = block.runs(tb.IS_ALNUM)
    words = tb.span_hashes(block.prefix_sums(fold_case=True), starts, ends)
    present, first, count = np.unique(text, return_index=True, return_counts=True)
    place = (np.arange(len(text)) - np.repeat(first, count)).astype(np.uint64)
    keys = np.add.reduceat(tb.mix(words ^ tb.mix(place)), first) if len(first) else np.zeros(0, np.uint64)
    grams, at = tb.word_ngrams(words, text, n)
    short = count < n
    owner = np.concatenate([text[at], present[short]])
    grams = np.concatenate([grams, tb.mix(keys[short])])
    order = np.argsort(owner, kind="stable")
    return present, keys, np.searchsorted(owner[order], present), grams[order]


def signed_texts(docs: DataFrame, shingle_words: int, depth: int, trees: int) -> DataFrame:
    """Key and tree prefixes of every row; both null for a text without words."""
    factors = tb.mix(np.arange(1, trees * depth + 1)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                present, keys, first, grams = _shingles(block, shingle_words)
                prefixes = np.zeros((len(present), trees), np.uint64)
                for i, factor in enumerate(factors if len(present) else ()):
                    least = np.minimum.reduceat((grams ^ (factor >> np.uint64(7))) * factor, first)
                    prefixes[:, i // depth] = tb.mix(prefixes[:, i // depth] + least)
                row = np.full(block.rows, -1)
                row[present] = np.arange(len(present))
                offsets = np.concatenate([[0], np.cumsum(row >= 0)]) * trees
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(prefixes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(block.first_row, block.rows),
                    "text_key": pa.array(keys.view(np.int64)[row] if len(keys) else np.zeros(block.rows, np.int64),
                                         mask=row < 0),
                    "trees": lists})

    return tb.texts_of(docs).mapInArrow(sign, SIGNED_SCHEMA)


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(``text_key``, ``group``) of texts that meet another one in a tree, directly or through others."""
    places = texts.select("text_key", F.posexplode("trees").alias("tree", "prefix"))
    shared = places.groupBy("tree", "prefix").agg(F.min("text_key").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    edges = places.join(shared, ["tree", "prefix"]).selectExpr("text_key u", "first v")
    found = connected_groups(edges)
    return found.selectExpr("node text_key", "root group").unionByName(
        found.select("root").distinct().selectExpr("root text_key", "root group"))


def _shingle_sets(docs: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """Sorted distinct shingles of the texts among ``keys`` (and of a few others, which a join drops)."""
    sent = docs.sparkSession.sparkContext.broadcast(bit_table(keys, F.col("text_key")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                present, key, first, grams = _shingles(block, shingle_words)
                wanted = np.flatnonzero(may_hold(sent.value, key))
                ends, rows = np.append(first[1:], len(grams)), {}
                for i in wanted.tolist():
                    if int(key[i]) not in seen:
                        seen.add(int(key[i]))
                        rows[int(key[i].view(np.int64))] = np.unique(
                            (grams[first[i]:ends[i]] >> np.uint64(32)).astype(np.uint32)).tobytes()
                if len(seen) > 1_000_000:  # only saves repeats; the comparison drops them too
                    seen.clear()
                yield pa.RecordBatch.from_pydict({"text_key": pa.array(rows, pa.int64()),
                                                  "shingles": pa.array(rows.values(), pa.binary())})

    return tb.texts_of(docs).mapInArrow(collect, "text_key long, shingles binary")


def compare_block(texts: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and smallest linked-up key of each text of a block.

    ``texts`` has ``text_key``, ``side``, ``copies`` and ``shingles``. Sides 0
    and 1 are compared with each other; side 2 with itself.
    """
    texts = texts.drop_duplicates("text_key").sort_values("text_key")
    sets = [np.frombuffer(s, np.uint32) for s in texts["shingles"]]
    sizes, side = np.array(list(map(len, sets))), texts["side"].to_numpy()
    copies, keys = texts["copies"].to_numpy(), texts["text_key"].to_numpy()
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner, every = owner[order].astype(np.int32), every[order]
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, own in enumerate(sets):
        if side[i] == 1:
            continue
        low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
        n = high - low
        others = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
        common = np.bincount(others, minlength=len(sets))
        alike = common >= similarity * (sizes + sizes[i] - common) - 1e-9
        alike &= (np.arange(len(sets)) > i) if side[i] == 2 else side == 1
        for j in np.flatnonzero(alike):
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
        links[i] += copies[alike].sum()
        links[alike] += copies[i]
    linked = links > 0
    return pd.DataFrame({"text_key": keys[linked], "least": keys[[top(i) for i in np.flatnonzero(linked)]],
                         "links": links[linked]})


def _links(docs: DataFrame, groups: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Stored results of all blocks: ``text_key``, ``least``, ``links``."""
    spark = docs.sparkSession
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("parts"))
    part = F.pmod(F.xxhash64("text_key"), F.col("parts"))
    blocks = groups.join(sizes, "group").join(texts.select("text_key", "copies"), "text_key") \
        .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .select("text_key", "copies", "group", F.least("part", "other").alias("row"),
                F.greatest("part", "other").alias("column"),
                F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1).alias("side"))
    members = blocks.join(_shingle_sets(docs, groups.select("text_key"), shingle_words), "text_key")
    found = members.groupBy("group", "row", "column").applyInPandas(
        lambda texts: compare_block(texts, similarity), "text_key long, least long, links long")
    path = scratch_path(spark, "links")
    found.write.parquet(path)
    return spark.read.schema("text_key long, least long, links long").parquet(path)


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                     trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Group and number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity``; linked
    documents, directly or through others, are one class. ``class_id`` is the
    smallest ``doc_id`` of the class, ``n_links`` the number of other rows that
    the document is linked with, copies included. A null text and one without
    words is linked with nothing. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "signatures")
    signed_texts(docs, shingle_words, prefix_depth(similarity, trees, recall), trees).write.parquet(path)
    signed = spark.read.schema(SIGNED_SCHEMA).parquet(path)
    with_words = signed.where("text_key is not null")
    texts = with_words.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.min("trees").alias("trees"))
    found = _links(docs, candidate_groups(texts), texts, shingle_words, similarity)
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    roots = connected_groups(found.selectExpr("text_key u", "least v"))
    classes = texts.select("text_key", "copies", "first_doc").join(links, "text_key", "left") \
        .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left") \
        .withColumn("root", F.coalesce("root", "text_key"))
    first = classes.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    judged = classes.join(first, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return with_words.select("doc_id", "text_key").join(judged, "text_key").select("doc_id", "class_id", "n_links") \
        .unionByName(signed.where("text_key is null").selectExpr("doc_id", "doc_id class_id", "0L n_links"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies left, with all its columns.

    Rows are told apart by a hash of ``doc_id`` and ``text``, and the smallest
    hash of a class stays. Rows without words all stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text"))
    stay = groups.where("doc_id = class_id").groupBy("class_id").agg(F.max("n_links").alias("_links")) \
        .withColumnRenamed("class_id", "_key")
    rows = docs.select(key.alias("_key"), F.struct("*").alias("_doc")).join(stay, "_key")
    number = F.row_number().over(Window.partitionBy("_key").orderBy("_links"))
    return rows.withColumn("_number", number).where("_number = 1 or _links = 0").select("_doc.*")
