"""Passages that occur again anywhere in a corpus, by prefix-free parsing.

A rolling hash sets triggers: every place looks for the smallest hash in a
short window from there on, so equal text has equal triggers. The places that
share a trigger are a phrase, which reaches as far as the last of their
passages; consecutive phrases overlap. The distinct phrases are the dictionary
and their order in the texts is the parse.

All passages that begin in a phrase occur again if the phrase does. What is
left are dictionary phrases that occur once but share the text after their
trigger with another phrase. Only their suffixes are compared, by a hash of
as many bytes as a passage has: equal ones come together, whatever phrase they
lie in. No suffix array is built. Highly repetitive text thus costs as much as its dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.llm.bit_table import bit_table, may_hold
from adloom.session import scratch_path, send_package

PASSAGE_BYTES = 400
#: Bytes that the rolling hash spans, and places among which the smallest is the trigger.
HASH_BYTES, TRIGGER_WINDOW = 16, 96
PHRASES_SCHEMA = "text_key long, start int, places int, core long, phrase long"
SPANS_SCHEMA = "text_key long, starts array<struct<start: int, places: int>>"
_PLACE = (1 << 30) - 1
#: Bytes of text parsed at once; each takes about a hundred bytes of memory.
BLOCK_BYTES = 1 << 16
#: Rows that are filtered or judged at once; a batch from Spark has up to ten times as many.
PART_ROWS = 1000


def _triggers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest of ``window`` hashes from each place on, the last one if equal."""
    place, low = np.arange(len(hashes), dtype=np.uint64), np.uint64(30)
    keys = (hashes >> low << low) | (np.uint64(_PLACE) - place)
    rows = np.concatenate([keys, np.full(-len(keys) % window, ~np.uint64(0))]).reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - window + 1
    return _PLACE - (np.minimum(behind[:n], ahead[window - 1: window - 1 + n]) & np.uint64(_PLACE)).astype(np.int64)


def _phrases(block: tb.Block, length: int) -> tuple[np.ndarray, ...]:
    """Hash sums of a block; text, first place, number of places, core and whole hash of each phrase."""
    sums, size = block.prefix_sums(), len(block.data)
    window = min(TRIGGER_WINDOW, length // 2)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    places = np.flatnonzero(np.arange(size) + length <= ends)
    if not len(places):
        none = np.zeros(0, np.int64)
        return sums, none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(size - HASH_BYTES + 1)
    trigger = _triggers(tb.span_hashes(sums, at, at + HASH_BYTES), window)[places]
    new = np.ones(len(places), dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(places)))
    start, trigger = places[first], trigger[first]
    text = np.searchsorted(block.offsets, start, side="right") - 1
    return (sums, text, start, count, tb.span_hashes(sums, trigger, trigger + length - window + 1),
            tb.span_hashes(sums, start, start + count - 1 + length))


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """The texts with a key of each; equal texts need no telling apart here."""
    send_package(docs.sparkSession)
    text = F.col("text").cast("string")
    return docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"), *columns)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, so that what is made of them takes little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[tb.Block, np.ndarray]]:
    keys = batch.column(0).to_numpy()
    for block in tb.text_blocks(batch.column(1), BLOCK_BYTES):
        yield block, keys[block.first_row: block.first_row + block.rows]


def repeated_cores(docs: DataFrame, length: int) -> DataFrame:
    """Hashes of the text after a trigger that occur more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in _blocks(batch):
                cores, n = np.unique(_phrases(block, length)[4], return_counts=True)
                yield pa.RecordBatch.from_pydict({"core": cores.view(np.int64), "n": n})

    return _keyed(docs).mapInArrow(count, "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1")


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """The phrases whose core occurs again, and few others; a text repeated within a task is listed twice at most."""
    sent = docs.sparkSession.sparkContext.broadcast(bit_table(repeated_cores(docs, length), F.col("core")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: dict[int, int] = {}
        for batch in batches:
            for block, keys in _blocks(batch):
                _, text, start, places, core, phrase = _phrases(block, length)
                fresh = np.zeros(block.rows, dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    listed[key] = listed.get(key, 0) + 1
                    fresh[i] = listed[key] <= 2
                at = np.flatnonzero(may_hold(sent.value, core) & fresh[text])
                if len(listed) > 1_000_000:  # later repeats are then listed again, which does no harm
                    listed.clear()
                yield pa.RecordBatch.from_pydict({
                    "text_key": keys[text[at]], "start": (start[at] - block.offsets[text[at]]).astype(np.int32),
                    "places": places[at].astype(np.int32), "core": core[at].view(np.int64),
                    "phrase": phrase[at].view(np.int64)})

    return _keyed(docs).mapInArrow(parse, PHRASES_SCHEMA)


def _suffixes(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Hash of the passage at each place of the given dictionary phrases (``text_key``, ``start`` of one occurrence)."""
    context = docs.sparkSession.sparkContext
    texts = context.broadcast(bit_table(phrases, F.col("text_key")))
    wanted = context.broadcast(bit_table(phrases, F.col("core")))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _parts(batches):
            keys = batch.column(0).to_numpy()
            fresh = may_hold(texts.value, keys)
            for i in np.flatnonzero(fresh):
                fresh[i] = int(keys[i]) not in seen
                seen.add(int(keys[i]))
            if len(seen) > 1_000_000:  # only saves work; the phrase is joined by its place
                seen.clear()
            for block, own in _blocks(batch.filter(pa.array(fresh))):
                sums, text, start, places, core, _ = _phrases(block, length)
                at = np.flatnonzero(may_hold(wanted.value, core))
                n = places[at]
                each = np.repeat(start[at] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
                offsets = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "text_key": own[text[at]], "start": (start[at] - block.offsets[text[at]]).astype(np.int32),
                    "suffixes": pa.ListArray.from_arrays(
                        offsets, pa.array(tb.span_hashes(sums, each, each + length).view(np.int64)))})

    return _keyed(docs).mapInArrow(order, "text_key long, start int, suffixes array<long>")


def repeated_starts(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """For each text, by key, the places at which a passage begins that also begins elsewhere."""
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    _parse(docs, length).write.parquet(path)
    parse = spark.read.schema(PHRASES_SCHEMA).parquet(path)
    dictionary = parse.groupBy("phrase").agg(
        F.count("*").alias("n"), F.min("core").alias("core"), F.min(F.struct("text_key", "start")).alias("at"))
    open_cores = dictionary.groupBy("core").agg(F.count("*").alias("phrases"), F.min("n").alias("least")) \
        .where("phrases > 1 and least = 1").select("core")
    path = scratch_path(spark, "dictionary")
    dictionary.join(open_cores, "core", "left_semi") \
        .selectExpr("phrase", "core", "n", "at.text_key text_key", "at.start start").write.parquet(path)
    unsure = spark.read.schema("phrase long, core long, n long, text_key long, start int").parquet(path)

    suffixes = _suffixes(docs, unsure, length).join(unsure, ["text_key", "start"]) \
        .select("phrase", "n", F.posexplode("suffixes").alias("place", "suffix"))
    again = suffixes.groupBy("suffix").agg(F.sum(F.least("n", F.lit(2))).alias("n")).where("n > 1").select("suffix")
    found = suffixes.where("n = 1").join(again, "suffix", "left_semi").select("phrase", "place").distinct()

    whole = dictionary.where("n > 1").select("phrase")
    runs = parse.join(whole, "phrase", "left_semi").select("text_key", "start", "places").unionByName(
        parse.join(found, "phrase").selectExpr("text_key", "start + place start", "1 places"))
    return runs.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "places")).alias("starts"))


def removed_bytes(size: int, starts: list[dict] | None, length: int) -> np.ndarray:
    """Flags of the bytes of a text that a repeated passage covers."""
    if not starts:
        return np.zeros(size, dtype=bool)
    runs = np.array([(s["start"], s["places"]) for s in starts], np.int64)
    return tb.covered(runs[:, 0], runs[:, 1] + length - 1, size)


def _judged(docs: DataFrame, length: int, judge: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """What ``judge`` makes of the ``doc_id``, the text and the starts found in it, for every row.

    Only texts that may have starts are shuffled. The others are judged where
    they are read, by the same function call that picks them: two in a row
    would keep a second Python worker, with its own copy of the text, for each task.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "starts")
    repeated_starts(docs, length).write.parquet(path)
    found = spark.read.schema(SPANS_SCHEMA).parquet(path)
    sent = spark.sparkContext.broadcast(bit_table(found, F.col("text_key")))
    rows = _keyed(docs, F.col("doc_id").cast("long").alias("doc_id"))

    def listed(batches: Iterator[pa.RecordBatch], expected: bool = True) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield part.filter(pa.array(may_hold(sent.value, part.column(0).to_numpy()) == expected))

    def judge_untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in listed(batches, False):
            if part.num_rows:
                yield judge(part.column(2), part.column(1), pa.nulls(part.num_rows))

    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield judge(*part.columns)

    touched = rows.mapInArrow(listed, rows.schema).join(found, "text_key", "left").select("doc_id", "text", "starts")
    return touched.mapInArrow(judge_all, schema).unionByName(rows.mapInArrow(judge_untouched, schema))


def removal_digests(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """What removing repeated passages leaves of every row of ``docs`` (``doc_id``, ``text``).

    A byte goes if a string of ``length`` bytes around it also begins at any
    other place, in the same or another text; texts are judged as they came.
    ``n_spans`` counts the runs of removed bytes and ``kept_sha256`` is taken
    over the rest. A null text is empty; of equal texts of ``length`` bytes or
    more nothing stays; an empty table gives an empty result.
    """
    def digest(ids: pa.Array, texts: pa.Array, found: pa.Array) -> pa.RecordBatch:
        rows = []
        for text, starts in zip(texts, found):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = removed_bytes(len(data), starts.as_py(), length)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
            rows.append((len(data), int(gone.sum()), len(edges), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        return pa.RecordBatch.from_arrays(
            [ids, *map(pa.array, zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _judged(docs, length, digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id`` and what is left of ``text``; a character that is cut in two goes too, a null stays null."""
    def cut(ids: pa.Array, texts: pa.Array, found: pa.Array) -> pa.RecordBatch:
        left = []
        for text, starts in zip(texts.to_pylist(), found):
            data = np.frombuffer((text or "").encode(), np.uint8)
            kept = data[~removed_bytes(len(data), starts.as_py(), length)].tobytes()
            left.append(None if text is None else kept.decode(errors="ignore"))
        return pa.RecordBatch.from_arrays([ids, pa.array(left, pa.string())], names=["doc_id", "text"])

    return _judged(docs, length, cut, "doc_id long, text string")
