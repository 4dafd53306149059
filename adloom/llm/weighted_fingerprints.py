"""Fingerprints of texts by consistent weighted sampling.

Every word of a text, weighted by how often it occurs, draws a value from two
gamma and one uniform variable that depend on the word alone; the word with
the smallest value is the sample. Two texts draw the same sample with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones, so the share of equal samples
estimates it. With 128 samples the standard error is at most 0.045.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adloom.llm import textblocks as tb
from adloom.session import send_package

SAMPLES = 128
#: Draws that each word picks from, one for each sample; 16 bits of a hash choose.
DRAWS = 1 << 16

_rng = np.random.default_rng(20)
_GAMMA = _rng.gamma(2.0, 1.0, DRAWS).astype(np.float32)
_LOG_GAMMA = np.log(_rng.gamma(2.0, 1.0, DRAWS)).astype(np.float32)
_UNIFORM = _rng.random(DRAWS, dtype=np.float32)
_CHOOSERS = _rng.integers(1 << 62, size=SAMPLES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _ordered(values: np.ndarray) -> np.ndarray:
    """The bits of floats in the order of their values, in the upper half of 64 bits."""
    bits = values.view(np.int32)
    return np.where(bits < 0, ~bits, bits | np.int32(-2**31)).view(np.uint32).astype(np.uint64) << np.uint64(32)


#: The values of a word that occurs once, whose level is always 0.
_SINGLE = _ordered(_LOG_GAMMA - _GAMMA * (1 - _UNIFORM))


def _samples(words: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    """32-bit hashes of words at their levels."""
    return tb.mix(words + np.uint64(0x9E3779B97F4A7C15) * np.asarray(levels).astype(np.int64).view(np.uint64)) \
        >> np.uint64(32)


def signatures(words: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16-bit samples, one row for each text; text ``i`` has the words from ``first[i]`` to the next text's."""
    once = _samples(words, 0)
    often = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[often]).astype(np.float32)
    out = np.empty((len(first), SAMPLES), "<u2")
    for k, chooser in enumerate(_CHOOSERS):
        draw = (words * chooser) >> np.uint64(48)
        # Value above sample, so that one minimum finds both.
        found = _SINGLE[draw] | once
        draw = draw[often]
        gamma, uniform = _GAMMA[draw], _UNIFORM[draw]
        level = np.floor(log_weight / gamma + uniform)
        found[often] = _ordered(_LOG_GAMMA[draw] - gamma * (level - uniform + 1)) | _samples(words[often], level)
        out[:, k] = np.minimum.reduceat(found, first) & np.uint64(0xFFFF)
    return out


def text_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text in hexadecimal; that of a text without words is all zeros."""
    found = ["0" * (4 * SAMPLES)] * len(texts)
    for block in tb.text_blocks(texts):
        text, starts, ends = block.runs(tb.IS_ALNUM)
        if not len(text):
            continue
        hashes = tb.span_hashes(block.prefix_sums(fold_case=True), starts, ends)
        keys, weights = np.unique(text.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20), return_counts=True)
        of = keys >> np.uint64(44)
        first = np.flatnonzero(np.diff(of, prepend=np.uint64(1 << 20)))
        for row, signature in zip(of[first].tolist(), signatures(tb.mix(keys << np.uint64(20)), weights, first)):
            found[block.first_row + row] = signature.tobytes().hex()
    return found


def with_fingerprints(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the text ``columns`` by their fingerprints; all other columns stay.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, letters A to Z in lower case. Whole texts are read, and equal texts
    have equal fingerprints. A null text counts as empty; repeated rows and
    empty tables stay as they are.
    """
    schema = StructType([StructField(f.name, StringType()) if f.name in columns else f for f in docs.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.chunked_array([batch.column(c).cast(pa.large_string()).fill_null("") for c in columns])
            coded = texts.combine_chunks().dictionary_encode()  # each different text is read once
            known = pa.array(text_fingerprints(coded.dictionary), pa.string()).take(coded.indices)
            replaced = {c: known.slice(i * batch.num_rows, batch.num_rows) for i, c in enumerate(columns)}
            yield pa.RecordBatch.from_pydict({name: replaced.get(name, batch.column(name)) for name in schema.names})

    send_package(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Estimated similarity of the texts of two fingerprints, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
                    lambda i: F.substring(a, 4 * i + 1, F.lit(4)) == F.substring(b, 4 * i + 1, F.lit(4)))
    return F.size(same) / F.lit(SAMPLES)
