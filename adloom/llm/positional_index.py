"""Benchmark passages in training texts, found with a positional inverted index.

The index is split by document: each row holds, for one block of texts, the
sorted terms and the positions at which each occurs. Only terms that the test
items use are kept. Test windows are filed under their rarest word, so a block
looks only at the windows whose rarest word it has, however many there are. A
window is searched from the term on that is rarest in the block: the positions
of each further term, less its place in the window, are intersected with what
is left, so common words are hardly ever looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adloom.llm import textblocks as tb
from adloom.session import scratch_path, send_package

WINDOW = 10
#: Words by which a proximity match may be longer than its window.
SLACK = 5
#: Bits of the filter of test terms; a table of this fixed size is all that every task receives.
FILTER_BITS = 24
#: Test items searched at a time.
ITEMS_PER_BLOCK = 20_000

INDEX_SCHEMA = ("doc_ids array<long>, doc_words array<int>, terms binary, term_counts binary, positions binary")
MATCH_SCHEMA = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
                "n_near_items long")


def _terms(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, ASCII letters in lower case."""
    text, starts, ends = block.runs(tb.IS_ALNUM)
    return text, tb.span_hashes(block.prefix_sums(fold_case=True), starts, ends)


def store_items(items: DataFrame, folder: str) -> None:
    """Write each item's id and term hashes below ``folder``; items without words are left out."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                text, terms = _terms(block)
                cuts = np.searchsorted(text, np.arange(block.rows + 1))
                rows = [i for i in range(block.rows) if cuts[i + 1] > cuts[i]]
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([batch.column(0)[block.first_row + i].as_py() for i in rows], pa.string()),
                    "terms": pa.array([terms[cuts[i]: cuts[i + 1]].tobytes() for i in rows], pa.binary())})

    send_package(items.sparkSession)
    items.selectExpr("cast(item_id as string) item_id", "cast(text as string) text") \
        .mapInArrow(split, "item_id string, terms binary").write.parquet(folder)


def term_filter(items: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` flags, set for the hashes of all test terms."""
    flags = np.zeros(1 << FILTER_BITS, dtype=bool)
    for row in items.select("terms").toLocalIterator():
        flags[np.frombuffer(row["terms"], np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    return flags


def build_index(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """Postings of the terms set in ``flags`` for every row of ``docs`` (``doc_id``, ``text``)."""
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(sent.value).astype(bool)
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                text, terms = _terms(block)
                at = np.flatnonzero(wanted[terms >> np.uint64(64 - FILTER_BITS)])
                at = at[np.argsort(terms[at], kind="stable")]
                found, counts = np.unique(terms[at], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": pa.array([batch.column(0).slice(block.first_row, block.rows).to_pylist()],
                                        pa.list_(pa.int64())),
                    "doc_words": pa.array([np.bincount(text, minlength=block.rows)], pa.list_(pa.int32())),
                    "terms": [found.tobytes()], "term_counts": [counts.astype(np.int32).tobytes()],
                    "positions": [at.astype(np.int32).tobytes()]})

    return tb.texts_of(docs).mapInArrow(index, INDEX_SCHEMA)


class Windows:
    """Test windows of one length, in the order of their rarest words among all test items."""

    def __init__(self, item: np.ndarray, terms: np.ndarray, words: np.ndarray, counts: np.ndarray):
        rarest = np.argmin(counts[np.searchsorted(words, terms)], axis=1)
        filed_under = np.take_along_axis(terms, rarest[:, None], axis=1)[:, 0]
        order = np.argsort(filed_under, kind="stable")
        self.item, self.terms, self.filed_under = item[order], terms[order], filed_under[order]

    def having(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the windows whose rarest word is one of ``terms``."""
        first = np.searchsorted(self.filed_under, terms, side="left")
        n = np.searchsorted(self.filed_under, terms, side="right") - first
        return np.repeat(first - np.cumsum(n) + n, n) + np.arange(int(n.sum()))


class Postings:
    """The postings of one block of texts."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["term_counts"], np.int32).astype(np.int64)
        positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
        self.words = np.array(row["doc_words"], np.int64)
        self.doc_ends = np.cumsum(self.words)
        self.size = int(self.doc_ends[-1]) if len(self.words) else 0
        self.first = np.cumsum(self.counts) - self.counts
        self.positions = positions
        # One sorted list of (term, position), so that one search serves many terms.
        self.keyed = np.repeat(np.arange(len(self.terms)), self.counts) * (self.size + 1) + positions

    def find(self, filed: Windows, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Window number and first position of exact matches, and the same of proximity matches."""
        none = np.zeros(0, np.int64)
        chosen = filed.having(self.terms)
        if not len(chosen):
            return none, none, none, none
        windows = filed.terms[chosen]
        term = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        alive = np.flatnonzero((self.terms[term] == windows).all(axis=1))
        term = term[alive]
        length = windows.shape[1]
        rarity = np.argsort(self.counts[term], axis=1, kind="stable")
        rarest = np.take_along_axis(term, rarity[:, :1], axis=1)[:, 0]
        n = self.counts[rarest]
        window = np.repeat(np.arange(len(alive)), n)
        place = self.positions[np.repeat(self.first[rarest] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
        start = place - rarity[window, 0]
        exact = start >= 0
        near_low, near_high = place.copy(), place.copy()
        near = np.ones(len(place), dtype=bool)
        for k in range(1, length):
            live = np.flatnonzero(exact | near)
            w, which = window[live], rarity[window[live], k]
            key = term[w, which] * (self.size + 1)
            target = key + start[live] + which
            at = np.minimum(np.searchsorted(self.keyed, target), len(self.keyed) - 1)
            exact[live] &= self.keyed[at] == target
            # The occurrence nearest to where the phrase has it must keep the match short.
            before = np.maximum(at - 1, 0)
            closer = np.abs(self.keyed[before] - target) < np.abs(self.keyed[at] - target)
            nearest = np.where(closer, self.keyed[before], self.keyed[at]) - key
            near_low[live] = np.minimum(near_low[live], nearest)
            near_high[live] = np.maximum(near_high[live], nearest)
            near &= near_high - near_low < length + slack
        doc = np.searchsorted(self.doc_ends, start, side="right")
        exact &= (doc < len(self.doc_ends)) & (doc == np.searchsorted(self.doc_ends, start + length - 1, side="right"))
        near &= np.searchsorted(self.doc_ends, near_low, side="right") \
            == np.searchsorted(self.doc_ends, near_high, side="right")
        alive = chosen[alive]
        return alive[window[exact]], start[exact], alive[window[near]], near_low[near]


def _windows(batch: pa.RecordBatch, window: int) -> list[Windows]:
    """The windows of a batch of items, by length."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for item, raw in enumerate(batch.column(1)):
        terms = np.frombuffer(raw.as_py(), np.uint64)
        cut = np.lib.stride_tricks.sliding_window_view(terms, min(window, len(terms)))
        by_length.setdefault(cut.shape[1], []).append((np.full(len(cut), item), cut))
    words, counts = np.unique(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64), return_counts=True)
    return [Windows(np.concatenate([i for i, _ in parts]), np.concatenate([t for _, t in parts]), words, counts)
            for parts in by_length.values()]


@lru_cache(maxsize=1)
def _only_block(items_folder: str, window: int) -> list[tuple[pa.Array, list[Windows]]] | None:
    """The items' ids and windows if one block holds them all; a worker then files them once."""
    blocks = list(islice(_item_blocks(items_folder, window), 2))
    return blocks if len(blocks) < 2 else None


def _item_blocks(items_folder: str, window: int) -> Iterator[tuple[pa.Array, list[Windows]]]:
    from pyarrow import dataset, fs
    store, inner = fs.FileSystem.from_uri(items_folder)
    held, size = [], 0
    for batch in dataset.dataset(inner, filesystem=store, format="parquet").to_batches(batch_size=ITEMS_PER_BLOCK):
        if size + batch.num_rows > ITEMS_PER_BLOCK:
            yield _filed(held, window)
            held, size = [], 0
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield _filed(held, window)


def _filed(batches: list[pa.RecordBatch], window: int) -> tuple[pa.Array, list[Windows]]:
    items = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    return items.column(0), _windows(items, window)


def search_index(index: DataFrame, items_folder: str, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Matches of the stored items in every indexed document; each task reads the items in blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row)
                hit = np.zeros(postings.size, dtype=bool)
                exact: list[set] = [set() for _ in postings.words]
                near: list[set] = [set() for _ in postings.words]
                only = _only_block(items_folder, window)
                for ids, groups in _item_blocks(items_folder, window) if only is None else only:
                    for filed in groups:
                        at, start, near_at, near_start = postings.find(filed, slack)
                        hit |= tb.covered(start, filed.terms.shape[1], postings.size)
                        for found, rows, starts in ((exact, at, start), (near, near_at, near_start)):
                            docs = np.searchsorted(postings.doc_ends, starts, side="right")
                            pairs = np.unique(docs * len(ids) + filed.item[rows])
                            for doc, number in zip(*(x.tolist() for x in np.divmod(pairs, len(ids)))):
                                found[doc].add(ids[number].as_py())
                before = np.concatenate([[0], np.cumsum(hit)])
                n_hit = before[postings.doc_ends] - before[postings.doc_ends - postings.words]
                listed = [sorted(x for x in found if x is not None) for found in exact]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": postings.words, "n_hit": n_hit,
                    "n_items": pa.array([len(x) for x in exact], pa.int64()),
                    "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in listed],
                    "contaminated": n_hit > 0,
                    "n_near_items": pa.array([len(n | e) for n, e in zip(near, exact)], pa.int64())})

    return index.mapInArrow(search, MATCH_SCHEMA)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Which test items occur in each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, letters A to Z in lower case. A window is ``window`` words in a row
    of an item, or the whole item if it has fewer. ``n_hit`` counts document
    words inside an exact match, ``n_near_items`` items with a window whose
    words all lie within ``window + slack`` words near their places. A null
    or empty text has no words and no match; an item without words matches
    nothing and one without an id counts but isn't listed; repeated rows are
    judged alike; empty tables give no rows or no matches.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "positional-index")
    store_items(items, f"{folder}/items")
    stored = spark.read.schema("item_id string, terms binary").parquet(f"{folder}/items")
    build_index(docs, term_filter(stored)).write.parquet(f"{folder}/postings")
    return search_index(spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/postings"), f"{folder}/items", window, slack)


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs, with all their columns."""
    from pyspark.sql import functions as F

    def key(text, doc_id):
        return F.xxhash64(doc_id, text)

    found = benchmark_matches(docs.select(key(F.col("text"), F.col("doc_id")).alias("doc_id"), "text"), items)
    leaked = found.where("contaminated").select(F.col("doc_id").alias("_leaked")).distinct()
    rows = docs.select(F.struct("*").alias("_doc"))
    clean = rows.join(leaked, key(F.col("_doc.text"), F.col("_doc.doc_id")) == F.col("_leaked"), "left_anti")
    return clean.select("_doc.*")
