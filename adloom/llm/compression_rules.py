"""Quality rules from counts and compression bands.

Zstandard shrinks repetitive text far more than prose and leaves random
characters nearly as long as they were. A document is kept when the ratio of
compressed to plain bytes lies within the band for its length, for the whole
text and for its fixed-size chunks. The last chunk ends with the text and may
overlap the one before; a text of at most one chunk is judged only as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from adloom.llm import textblocks as tb
from adloom.session import send_package

#: Lengths in bytes from which a band holds, and its lowest and highest ratio for whole texts. From 700 bytes on the
#: highest lies between the densest prose (Chinese: 0.79 at 700 bytes, 0.67 at 1500) and base64 (0.80 and 0.78, never
#: under 0.75); shorter texts of the two compress alike.
BANDS = ((0, 0.30, 1.60), (200, 0.28, 0.95), (500, 0.26, 0.85), (700, 0.26, 0.795), (900, 0.26, 0.77),
         (1_500, 0.26, 0.75), (2_000, 0.24, 0.75), (10_000, 0.22, 0.75))
CHUNK_BYTES = 4096
#: Lowest and highest ratio of one chunk, and the share of chunks outside that rejects a text.
CHUNK_BAND, CHUNK_SHARE = (0.22, 0.75), 0.5
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

RULES_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, ratio double, chunks_outside double")


def _counts(block: tb.Block) -> dict[str, np.ndarray]:
    text, starts, ends = block.runs(~tb.IS_SPACE)
    letters = tb.IS_CHAR_START[block.data] & ~tb.IS_SPACE[block.data]
    sums = block.prefix_sums()
    out = {"n_words": np.bincount(text, minlength=block.rows), "word_chars": block.per_text(letters),
           "n_symbols": block.per_text(SYMBOLS[block.data])}

    line_text, line_start, line_end = block.runs(np.arange(256) != 0x0A)
    words_before = np.searchsorted(starts, [line_start, line_end])
    with_word = words_before[1] > words_before[0]
    line_text = line_text[with_word]
    key = tb.span_hashes(sums, line_start[with_word], line_end[with_word]) ^ tb.mix(line_text)
    _, first = np.unique(key, return_index=True)
    out["n_dup_lines"] = np.bincount(line_text, minlength=block.rows) \
        - np.bincount(line_text[first], minlength=block.rows)

    grams, at = tb.word_ngrams(tb.span_hashes(sums, starts, ends), text, WINDOW)
    again = at[tb.repeated(grams ^ tb.mix(text[at]))]
    hit = tb.covered(again, WINDOW, len(text))
    out["n_repeat_words"] = np.bincount(text[hit], minlength=block.rows)
    return out


def _ratios(block: tb.Block, bands, chunk_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-text ratio, share of chunks outside the chunk band, and whether the text is within its bands."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    edges = [b[0] for b in bands]
    ratio, outside, inside = np.ones(block.rows), np.zeros(block.rows), np.ones(block.rows, dtype=bool)
    data = memoryview(np.ascontiguousarray(block.data))
    for i in range(block.rows):
        begin, end = int(block.offsets[i]), int(block.offsets[i + 1])
        size = end - begin
        if not size:
            continue
        ratio[i] = len(squeeze(data[begin:end])) / size
        _, low, high = bands[np.searchsorted(edges, size, side="right") - 1]
        inside[i] = low <= ratio[i] <= high
        if size > chunk_bytes:
            chunks = [*range(begin, end - chunk_bytes, chunk_bytes), end - chunk_bytes]
            each = np.array([len(squeeze(data[c:c + chunk_bytes])) for c in chunks]) / chunk_bytes
            outside[i] = np.mean((each < CHUNK_BAND[0]) | (each > CHUNK_BAND[1]))
            inside[i] &= outside[i] <= CHUNK_SHARE
    return ratio, outside, inside


def _judge(texts: pa.Array, bands, chunk_bytes: int) -> dict[str, np.ndarray]:
    parts: dict[str, list[np.ndarray]] = {}
    for block in tb.text_blocks(texts):
        found = _counts(block)
        found["ratio"], found["chunks_outside"], inside = _ratios(block, bands, chunk_bytes)
        found["base_failed"] = (found["n_words"] < MIN_WORDS) \
            | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        found["kept"] = inside & ~found["base_failed"]
        for name, values in found.items():
            parts.setdefault(name, []).append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def compression_verdicts(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Counts, compression ratios and verdict for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of characters other than ASCII white space. A text fails
    the base rules with fewer than 20 words, or when over 30 % of its words
    lie in eight-word windows that occur again in it; ``kept`` is false for
    those and for texts outside the compression bands. A null or empty text
    has no words and fails; repeated rows are judged alike, one row each;
    other columns are ignored; an empty table gives an empty result.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _judge(batch.column(1), bands, chunk_bytes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(found[c]) for c in names[1:])], names=names)

    names = [c.split()[0] for c in RULES_SCHEMA.split(", ")]
    return tb.texts_of(docs).mapInArrow(judge, RULES_SCHEMA)


def passing_documents(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns, in one pass over the table."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch.column(at), bands, chunk_bytes)["kept"]))

    send_package(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)
