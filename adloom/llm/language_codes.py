"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit weighs
the text's byte trigrams and says how strongly they speak for 1 or 0; the
language whose codeword loses least over all bits, each weighted by how well
its classifier separates the training languages, is the answer. A few wrong
bits are thus corrected, and two languages that lose nearly alike are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.session import send_package

TRIGRAM_BITS = 15
#: About how many labelled documents of each language the classifiers are trained on; drawn by a hash of ``doc_id``.
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.75
#: Trigrams beyond this many add no further certainty.
EVIDENCE = 60
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean"

_FOLD = np.zeros(256, np.uint32)
for _b in range(256):
    if tb.IS_ALNUM[_b] and not 0x30 <= _b <= 0x39:
        _FOLD[_b] = _b + 32 if 0x41 <= _b <= 0x5A else _b


def _trigrams(block: tb.Block) -> np.ndarray:
    """A number for the three bytes that end at each byte; anything but letters is a gap."""
    folded = _FOLD[block.data]
    code = folded * np.uint32(0x9E3779B1)
    code[1:] += folded[:-1] * np.uint32(0x85EBCA6B)
    code[2:] += folded[:-2] * np.uint32(0xC2B2AE35)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TRIGRAM_BITS)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """One row of bits (-1, 1) per language.

    Up to seven languages get the exhaustive code, every way to part them in
    two; more get the best of many random codes by smallest distance.
    """
    if languages <= 7:
        return np.array([[1] + [1 if (part >> k) & 1 else -1 for k in range(languages - 1)]
                         for part in range(2 ** max(languages - 1, 0) - 1)], np.int8).reshape(-1, max(languages, 1)).T
    draw, best, widest = np.random.default_rng(7), None, -1
    bits = int(np.ceil(10 * np.log2(languages)))
    for _ in range(200):
        code = draw.choice(np.array([-1, 1], np.int8), (languages, bits))
        apart = (bits - code.astype(int) @ code.T.astype(int)) // 2
        np.fill_diagonal(apart, bits)
        balanced = (np.abs(code.sum(axis=0)) < languages).all()
        if balanced and apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageCodes:
    """A trained decoder: languages, their codewords, trigram weights and bit weights."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def losses(self, block: tb.Block) -> np.ndarray:
        """Weighted loss of each language for each text of a block."""
        grams = _trigrams(block)
        n = np.maximum(np.diff(block.offsets), 1)
        margins = np.stack([block.per_text(w[grams]) for w in self.weights], axis=1) / 1000.0 \
            if len(self.weights) else np.zeros((block.rows, 0))
        margins *= (np.minimum(n, EVIDENCE) / n)[:, None]
        each = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :])
        return (each * self.bit_weights).sum(axis=2)

    def decode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword and its share of the certainty."""
        loss = self.losses(block)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / share.sum(axis=1)


def _shares_to_codes(languages: list[str], counts: np.ndarray) -> LanguageCodes:
    shares = (counts + 0.05) / (counts.sum(axis=1, keepdims=True) + 0.05 * counts.shape[1])
    code = codewords(len(languages))
    weights, quality = [], []
    for bit in code.T:
        ratio = np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0))
        # How far the languages' own mean margins lie on the right side.
        quality.append(max(float((bit * (shares @ ratio)).min()), 0.01))
        weights.append(np.round(1000 * ratio).astype(np.int32))
    quality = np.array(quality) / (np.mean(quality) if quality else 1)
    return LanguageCodes(languages, code, np.array(weights, np.int32).reshape(len(weights), counts.shape[1]), quality)


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageCodes:
    """Learn from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have both text and language.

    About ``documents`` of each language are used, chosen by a hash of
    ``doc_id``, and all of a language that has fewer: rare ones are learnt too.
    Spark counts the trigrams of each language; the driver receives one
    number per language and trigram class.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(5)), F.lit(1_000_000))
    drawn = known.join(F.broadcast(sizes), "lang").where(place * F.col("_rows") < documents * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for block in tb.text_blocks(batch.column(0)):
                grams = _trigrams(block)
                of = np.repeat(langs[block.first_row: block.first_row + block.rows], np.diff(block.offsets))
                for lang in set(langs[block.first_row: block.first_row + block.rows]):
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams[of == lang], minlength=1 << TRIGRAM_BITS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()),
                                              "gram": at.astype(np.int32), "n": total[at]})

    send_package(labelled.sparkSession)
    rows = drawn.selectExpr("cast(text as string) text", "cast(lang as string) lang") \
        .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["gram"]] = rows["n"]
    return _shares_to_codes(languages, counts)


def predict(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``), read whole.

    ``score`` runs from 0 to 1; ``ambiguous`` marks texts for which another
    language comes close. A null text and one without a letter are ``und``
    with score 0, as is every text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(1)
            for block in tb.text_blocks(texts):
                if len(names) > 1:
                    best, score = sent.value.decode(block)
                else:
                    best, score = np.zeros(block.rows, int), np.zeros(block.rows)
                plain = ((block.data >= 0x41) & (block.data <= 0x5A)) | ((block.data >= 0x61) & (block.data <= 0x7A))
                for i in np.flatnonzero(block.per_text(plain) == 0):
                    if not _has_letter(texts[block.first_row + int(i)].as_py()):
                        best[i], score[i] = len(names) - 1, 0.0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(block.first_row, block.rows),
                    "lang_pred": pa.array(names[best], pa.string()), "score": score,
                    "ambiguous": score < AMBIGUOUS_BELOW})

    return tb.texts_of(docs).mapInArrow(decode, PREDICTION_SCHEMA)
