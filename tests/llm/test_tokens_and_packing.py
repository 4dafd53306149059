"""Token files read back exactly, and packings are valid, gapless and tight."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm import packing, token_files
from adloom.llm.tokens import CachedTokenizer, tokenizer
from tests.llm.conftest import odd_texts, table, words


@pytest.fixture(scope="module")
def plain(tokenizer_path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path)


def test_pieces_give_the_ids_of_the_whole_text(tokenizer_path, plain):
    texts = ["a b\x85c  d\n\n e's don't <|endoftext|> x<|startoftext|>y É ̈a ΑΣ ΑΣ. İ 1234 \x1c x", "", " \n",
             "!!!### ÀÉÎ", *(t or "" for t in odd_texts())]
    for text, ids in zip(texts, tokenizer(tokenizer_path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_marks_follow(tokenizer_path, plain, monkeypatch):
    text = "zorvel zorvel. zorvel,## straße|> l'été été... don't ÷÷ it's 4x4! <|endoftext|> a.b c' æøå~"
    encoder, given = CachedTokenizer(tokenizer_path), []
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: given.extend(words) or encode_words(words))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert given.count("zorvel") == 1 and "zorvel." not in given


def test_token_files_round_trip(spark, tokenizer_path, plain):
    texts = odd_texts()
    parts = token_files.write_token_files(table(spark, texts, range(len(texts), 0, -1)), tokenizer_path)
    found = {r.doc_id: tuple(r[1:]) for r in token_files.read_token_files(parts).collect()}
    start = 0
    for doc_id, text in enumerate(reversed(texts), 1):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(table(spark, ["x"]).where("false"), tokenizer_path)
    assert token_files.read_token_files(empty).count() == 0


def test_sequences_are_padded_and_masked():
    sink = pa.BufferOutputStream()
    writer = token_files.SequenceWriter(sink, pa.uint16(), 8)
    stream = np.arange(8 * token_files.SEQUENCES_PER_BATCH + 13)
    for part in np.array_split(stream, 7):
        writer.add(part)
    writer.close()
    reader = token_files.SequenceReader(pa.BufferReader(sink.getvalue()))
    last = token_files.SEQUENCES_PER_BATCH + 1
    ids, mask = reader.sequence(last)
    assert mask.tolist() == [True] * 5 + [False] * 3 and ids[:5].tolist() == stream[-5:].tolist()
    assert reader.run(8 * 500 + 3, 100).tolist() == stream[4003:4103].tolist()


def test_plans_hold_every_piece_once():
    draw = random.Random(1)
    for _ in range(2000):
        capacity = draw.randint(5, 30)
        pieces = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 25)))
        placed = Counter()
        for content, times in packing.plan_bins(pieces, capacity):
            assert times > 0 and sum(content) <= capacity
            for length in content:
                placed[length] += times
        assert placed == pieces


def fewest(pieces: tuple, capacity: int) -> int:
    """Exact fewest bins by trying every way."""
    best = [len(pieces)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(pieces):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= pieces[i]}.values():
            place(i + 1, rooms[:k] + [rooms[k] - pieces[i]] + rooms[k + 1:])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best[0]


def test_fixed_bins_are_part_of_a_best_packing():
    draw = random.Random(2)
    for _ in range(300):
        pieces = Counter(draw.randint(1, 12) for _ in range(draw.randint(1, 8)))
        left = Counter(pieces)
        fixed = sum(times for _, times in packing._dominant_bins(left, 12))
        ordered = [tuple(sorted(x.elements(), reverse=True)) for x in (pieces, left)]
        assert fewest(ordered[0], 12) == fixed + fewest(ordered[1], 12)


def test_documents_are_packed_whole_and_without_gaps(spark, tokenizer_path, plain):
    texts = [*odd_texts(), *(words(i, 40 * i) for i in range(40))]
    found = packing.pack_documents(table(spark, texts), tokenizer_path, 512).collect()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences, seen = defaultdict(list), Counter()
    for r in found:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 512 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(seen.values()) // 512) + 1
    assert packing.pack_documents(table(spark, ["x"]).where("false"), tokenizer_path).count() == 0
