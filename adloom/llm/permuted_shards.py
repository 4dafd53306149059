"""A reproducible shuffle into shards whose places can be computed.

Rows are numbered in a fixed order; a keyed permutation of the numbers 0 to
n - 1 then gives each row its new place, and the place gives shard and slot.
The permutation is a Feistel network over pairs (left, right) with
``a * b >= n``: numbers beyond n are sent through it again until they fall
below n (cycle walking), which keeps it one-to-one. Nothing but the key and n
is needed to find a row's shard, or the row at a place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbering import with_global_position

SHARDS = 16
ROUNDS = 6


def _feistel(number: Column, a: int, b: int, seed: int) -> Column:
    """One pass of the network over 0 .. a * b - 1."""
    left, right = F.call_function("div", number, F.lit(b)), F.pmod(number, F.lit(b))
    state = F.struct(left.alias("l"), right.alias("r"))

    def turn(s: Column, k: Column) -> Column:
        new_left = F.pmod(s["l"] + F.pmod(F.xxhash64(s["r"], k, F.lit(seed)), F.lit(a)), F.lit(a))
        new_right = F.pmod(s["r"] + F.pmod(F.xxhash64(new_left, k, F.lit(~seed)), F.lit(b)), F.lit(b))
        return F.struct(new_left.alias("l"), new_right.alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), state, turn, lambda s: s["l"] * F.lit(b) + s["r"])


def _walk(number: Column, n: int, a: int, b: int, seed: int, steps: int) -> Column:
    """The first value below ``n`` after one to ``steps`` passes."""
    return F.aggregate(F.sequence(F.lit(2), F.lit(steps)), _feistel(number, a, b, seed),
                       lambda x, _: F.when(x < n, x).otherwise(_feistel(x, a, b, seed)))


def permuted(spark: SparkSession, number: Column, n: int, seed: int) -> Column:
    """A keyed permutation of 0 .. n - 1 applied to ``number``.

    Fewer than sqrt(n) + 1 numbers lie beyond n. Spark walks those first to
    learn how many passes the longest walk takes; it can't be more than
    their count plus one.
    """
    a = math.isqrt(max(n - 1, 0)) + 1
    b = -(-max(n, 1) // a)
    steps = min(4, a * b - n + 1)
    while steps < a * b - n + 1:
        beyond = spark.range(n, a * b)
        if beyond.where(_walk(F.col("id"), n, a, b, seed, steps) >= n).isEmpty():
            break
        steps = min(2 * steps, a * b - n + 1)
    return _walk(number, n, a, b, seed, max(steps + 1, 2))


def shard_places(docs: DataFrame, shards: int = SHARDS, seed: int = 20240601) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``).

    Rows are numbered by ``doc_id`` and content. Shard sizes differ by one row
    at most and slots run from 0 without gaps. ``size`` is the text's UTF-8
    bytes plus one; a null text counts as empty and a null ``doc_id`` sorts
    first. Equal rows share a run of numbers, so which copy gets which number
    makes no difference. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered = with_global_position(rows, ["doc_id", "text_crc32", "size"], name="_number", total="_rows")
    total = numbered.agg(F.max("_rows")).first()[0] or 0
    place = permuted(docs.sparkSession, F.col("_number"), int(total), seed)
    return numbered.withColumn("_place", place).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod(F.col("_place"), F.lit(shards)).cast("int").alias("shard"),
        F.call_function("div", F.col("_place"), F.lit(shards)).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
