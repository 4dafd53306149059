"""Text quality from a generalised additive model with pairwise terms.

Cyclic boosting visits one feature after the other and fits a shallow tree to
what the model still gets wrong; the trees of a feature add up to one number
per bin. Pairs of features with most left to explain are then boosted in the
same way. What remains are lookup tables, so a text's score is a sum of a few
table entries, the same for a thousand texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb

#: About how many labelled documents the model is trained on; drawn by a hash of ``doc_id``.
TRAINING_DOCUMENTS = 20_000
BINS, ROUNDS, RATE, PAIRS, PAIR_ROUNDS = 32, 120, 0.15, 6, 40
FEATURES = ("log_words", "word_length", "distinct_words", "same_as_previous", "repeated_windows", "symbols", "capitals",
            "digits", "marks", "exclamations", "bars", "line_length", "repeated_lines")


def _is(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_SHARES = {"symbols": _is(b"#*$%&<>=@~^_"), "capitals": (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A),
           "digits": _is(b"0123456789"), "marks": _is(b".,;:?"), "exclamations": _is(b"!"), "bars": _is(b"|")}


def text_features(block: tb.Block) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a block."""
    rows = block.rows
    text, starts, ends = block.runs(~tb.IS_SPACE)
    words = np.bincount(text, minlength=rows)
    some = np.maximum(words, 1)
    hashes = tb.span_hashes(block.prefix_sums(), starts, ends)
    keys = np.sort(hashes & ~np.uint64((1 << 24) - 1) | text.astype(np.uint64))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] & np.uint64((1 << 24) - 1)).astype(np.int64), minlength=rows)
    same = np.zeros(len(text), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    grams, at = tb.word_ngrams(hashes, text, 4)
    again = tb.repeated(grams ^ tb.mix(text[at]))
    characters = np.maximum(block.per_text(tb.IS_CHAR_START[block.data] & ~tb.IS_SPACE[block.data]), 1)
    line_text, line_start, line_end = block.runs(np.arange(256) != 0x0A)
    lines = np.maximum(np.bincount(line_text, minlength=rows), 1)
    line_keys = tb.span_hashes(block.prefix_sums(), line_start, line_end) ^ tb.mix(line_text)
    out = {"log_words": np.log1p(words), "word_length": characters / some, "distinct_words": distinct / some ** 0.8,
           "same_as_previous": np.bincount(text[same], minlength=rows) / some,
           "repeated_windows": np.bincount(text[at[again]], minlength=rows) / some,
           "line_length": np.log1p(words / lines),
           "repeated_lines": np.bincount(line_text[tb.repeated(line_keys)], minlength=rows) / lines}
    for name, kind in _SHARES.items():
        out[name] = block.per_text(kind[block.data]) / characters
    return np.stack([out[name] for name in FEATURES], axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step values per bin of a shallow tree that splits an ordered row of bins."""
    parts, n = [(0, len(gradient))], len(gradient)
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def worth(a, b):
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)

    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gain = worth(a, cut) + worth(cut, b) - worth(a, b)
                if gain.max() > best[0]:
                    best = (gain.max(), (a, b), int(cut[gain.argmax()]))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(n)
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are sums of table entries."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = self.start + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a], bins[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(self.bins(features))))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1; without rows of both kinds the score is constant."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    width = features.shape[1]
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0)
             for i in range(width)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((width, BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = model.raw(bins)

    def left(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i in range(width):
            step = RATE * _tree(*left(bins[:, i], BINS))
            model.single[i] += step
            total += step[bins[:, i]]

    def grid_step(a: int, b: int) -> tuple[np.ndarray, float]:
        """A tree on one feature with a tree on the other below each of its leaves, and its gain."""
        g, w = (x.reshape(BINS, BINS) for x in left(bins[:, a] * BINS + bins[:, b], BINS * BINS))
        upper = _tree(g.sum(axis=1), w.sum(axis=1), leaves=2)
        out = np.zeros((BINS, BINS))
        for value in np.unique(upper):
            rows = upper == value
            out[rows] = _tree(g[rows].sum(axis=0), w[rows].sum(axis=0), leaves=2)
        return out, float((out * g).sum())

    ranked = sorted(((grid_step(a, b)[1], a, b) for a in range(width) for b in range(width) if a != b), reverse=True)
    chosen: list[tuple[int, int]] = []
    for _, a, b in ranked:
        if (b, a) not in chosen and len(chosen) < PAIRS:
            chosen.append((a, b))
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            step = RATE * grid_step(a, b)[0]
            model.pairs[a, b] += step
            total += step[bins[:, a], bins[:, b]]
    return model


def _feature_rows(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                found = text_features(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), *(pa.array(c) for c in found.T)],
                    names=["doc_id", *FEATURES])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    return tb.texts_of(docs).mapInArrow(measure, schema)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    About ``documents`` labelled rows are drawn by a hash of ``doc_id``; only
    their features are computed and sent to the driver.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").selectExpr("doc_id", "double(quality) quality")
    share = int(min(1.0, documents / max(known.count(), 1)) * 1_000_000)
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(7)), F.lit(1_000_000)) < share
    rows: pd.DataFrame = _feature_rows(docs.where(drawn)).join(known.where(drawn), "doc_id") \
        .orderBy("doc_id").toPandas()
    return fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """Score from 0 to 1 of every row of ``docs`` (``doc_id``, ``text``), higher for better text.

    ``predicted`` is 1 from ``threshold`` on. A null text counts as empty and
    is scored like any other; repeated rows get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                value = sent.value.score(text_features(block))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(block.first_row, block.rows), "score": value,
                    "predicted": (value >= threshold).astype(np.int32)})

    return tb.texts_of(docs).mapInArrow(score, "doc_id long, score double, predicted int")
