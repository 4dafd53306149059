"""Best-fit packing of documents into sequences of bounded length.

Only the lengths matter for packing, and there are at most ``capacity`` of
them, so the whole instance is a histogram of fixed size whatever the number
of documents. The plan is made on that histogram: first Martello and Toth's
dominance rule fixes bins that some best packing is sure to contain, then
best-fit decreasing packs what is left. Spark counts the lengths, numbers the
pieces of each length, and looks each one's place up in the plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.llm.tokens import tokenizer
from adloom.session import scratch_path

CAPACITY = 4096
END_ID = 1
#: Slices in which the pieces of one length are numbered apart, so that a common length is no single task.
SLICES = 256
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every row of ``docs`` (``doc_id``, ``text``), each document ended by id 1."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_path), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids = found + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    for name, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        rows[name].append(value)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[n], pa.int32() if n == "piece" else pa.int64()) for n in rows], names=list(rows))

    return tb.texts_of(docs).mapInArrow(cut, PIECES_SCHEMA)


def _dominant_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Bins that some best packing contains, taken out of ``counts``.

    For the longest length ``w`` with room ``r`` left: nothing fits beside it
    and it stays alone; or only one piece can fit beside it, and then the
    longest that fits is at least as good as any other; or a piece fills the
    room exactly, and then it can stand in for whatever else would lie there.
    Otherwise ``w`` is left for best fit.
    """
    lengths, fixed = sorted(counts), []
    for w in sorted(counts, reverse=True):
        while counts.get(w):
            room = capacity - w
            while lengths and not counts.get(lengths[-1]):
                lengths.pop()
            own = counts[w] == 1
            fits = [x for x in lengths[:2] if x <= room and not (x == w and own)]
            if not fits:
                bin_, times = (w,), counts[w]
            else:
                at = bisect.bisect_right(lengths, room) - 1
                if lengths[at] == w and own:
                    at -= 1
                partner, least = lengths[at], lengths[0]
                second = least if counts[least] > 1 else lengths[1] if len(lengths) > 1 else capacity
                if partner != room and least + second <= room:
                    break
                bin_ = (w, partner)
                times = counts[w] // 2 if partner == w else min(counts[w], counts[partner])
            fixed.append((bin_, times))
            for x in bin_:
                counts[x] -= times
                if not counts[x]:
                    del counts[x]
                    lengths.remove(x)
    return fixed


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Bins as (lengths in a bin, how many such bins) for the pieces counted in ``histogram``."""
    counts = {int(w): int(n) for w, n in histogram.items() if n}
    done = _dominant_bins(counts, capacity)
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # open bins by the room left
    order: list[int] = []

    def open_(content: tuple[int, ...], times: int) -> None:
        left = capacity - sum(content)
        if times and left not in room:
            bisect.insort(order, left)
        if times:
            room.setdefault(left, []).append((content, times))

    for w in sorted(counts, reverse=True):
        n = counts[w]
        while n:
            at = bisect.bisect_left(order, w)
            if at < len(order):  # the fullest bins that still take it
                content, times = room[order[at]].pop()
                if not room[order[at]]:
                    del room[order[at]], order[at]
            else:
                content, times = (), n
            each = (capacity - sum(content)) // w
            full = min(times, n // each)
            open_(content + (w,) * each, full)
            n -= full * each
            if full < times and n:
                open_(content + (w,) * min(n, each), 1)
                full, n = full + 1, n - min(n, each)
            if content:
                open_(content, times - full)
    return done + [group for groups in room.values() for group in groups]


class Placement:
    """Where the k-th piece of each length goes."""

    def __init__(self, bins: list[tuple[tuple[int, ...], int]], before: dict[tuple[int, int], int]):
        """``before``: pieces of a length in the slices before a slice."""
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for content, times in bins:
            offset = 0
            for w in content:
                rows.append((w, taken.get(w, 0), sequence, offset))
                taken[w] = taken.get(w, 0) + times
                offset += w
            sequence += times
        self.length, self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        keys = sorted(before)
        self.slices = np.array([w * SLICES + s for w, s in keys], np.int64)
        self.before = np.array([before[k] for k in keys], np.int64)
        self._key = self.length * (1 << 48) + self.first

    def place(self, length: np.ndarray, slice_: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = rank + self.before[np.searchsorted(self.slices, length * SLICES + slice_)]
        at = np.searchsorted(self._key, length * (1 << 48) + number, side="right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (read twice; rows of ``PIECES_SCHEMA``).

    The driver holds one count for each length and slice, at most
    ``capacity * SLICES`` numbers, and the plan, a few rows for each length.
    """
    spark = pieces.sparkSession
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SLICES)))
    found = sliced.groupBy("length", "slice").count().toPandas().sort_values(["length", "slice"])
    found["before"] = found.groupby("length")["count"].cumsum() - found["count"]
    bins = plan_bins(found.groupby("length")["count"].sum().to_dict(), capacity)
    plan = spark.sparkContext.broadcast(Placement(bins, {
        (int(w), int(s)): int(b) for w, s, b in zip(found["length"], found["slice"], found["before"])}))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, slice_, rank = (batch.column(n).to_numpy() for n in ("length", "slice", "rank"))
            sequence, offset = plan.value.place(length, slice_, rank)
            kept = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = sliced.select("doc_id", "piece", "start", "length", "ids_crc32", "slice", rank.cast("long").alias("rank"))
    return ranked.mapInArrow(place, PIECES_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    One row per piece: ``piece`` counts from 0 within its document, ``start``
    is the number of the document's ids before it, ``offset`` its place in
    sequence ``sequence_id``, which has no gaps. Only documents longer than
    ``capacity`` are cut. A null or empty text is one piece of length 1;
    repeated rows are packed each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    document_pieces(docs, tokenizer_path, capacity).write.parquet(path)
    return pack_pieces(spark.read.schema(PIECES_SCHEMA).parquet(path), capacity)
