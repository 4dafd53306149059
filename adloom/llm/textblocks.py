"""Words, lines and rolling hashes of many texts at once.

A column of texts reaches a task as one Arrow buffer of UTF-8 bytes. The
functions here work on that buffer with numpy, half a megabyte at a time, so
no Python object is made per word. Every function takes whole texts; a text
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adloom.session import send_package

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte classes. Every byte of a non-ASCII character is 0x80 or above.
_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
IS_ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: First bytes of UTF-8 characters.
IS_CHAR_START = (_BYTES & 0xC0) != 0x80


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUE = mix(_BYTES.astype(np.uint64) + np.uint64(0x1234567))
_FOLDED_VALUE = _BYTE_VALUE[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; ``size`` is a power of two."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Block:
    """Consecutive texts: ``data`` (their bytes) and ``offsets`` of each text."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray):
        self.first_row, self.data, self.offsets = first_row, data, offsets
        self.rows = len(offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of each run of bytes of a class, within texts."""
        flags = inside[self.data]
        edge = np.zeros(len(flags) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.zeros(len(flags), dtype=bool)
        before[1:] = flags[:-1]
        starts = np.flatnonzero(flags & (~before | edge[:-1]))
        after = np.zeros(len(flags), dtype=bool)
        after[:-1] = flags[1:]
        ends = np.flatnonzero(flags & (~after | edge[1:])) + 1
        return np.searchsorted(self.offsets, starts, side="right") - 1, starts, ends

    def prefix_sums(self, fold_case: bool = False) -> np.ndarray:
        """Running polynomial sums from which ``span_hashes`` takes any span's hash."""
        values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data]
        values *= _powers(1 << max(12, int(len(self.data) + 1).bit_length()))[0][: len(values)]
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=total[1:])
        return total


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end; equal bytes, equal hash."""
    inverse = _powers(1 << max(12, int(len(sums)).bit_length()))[1]
    value = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole texts; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def word_ngrams(hashes: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a text, and the place of its first word."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value, factor = np.zeros(size, dtype=np.uint64), 1
    for k in range(n):
        value += hashes[k: k + size] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    first = np.flatnonzero(texts[:size] == texts[n - 1:])
    return mix(value[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(twice)) if len(twice) else np.zeros(len(keys), dtype=bool)


def covered(starts: np.ndarray, length, size: int) -> np.ndarray:
    """Flags of the ``size`` places that lie within ``length`` of one of the starts."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with this package at hand in the workers that read them."""
    send_package(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
