"""Token ids of whole texts, encoded piece by piece with a cache.

The word-level tokenizers drop white space and never join characters across
it, so the ids of a text are the ids of its pieces between spaces in a row.
Each piece is encoded once per worker, which is several times faster than
encoding running text and gives the same ids. Most pieces are a lower-case
word with some marks behind it. Where the tokenizer leaves such letters as they
are and parts words from marks, the two go straight to its model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

#: Pieces remembered by one worker; when full, the memory starts anew.
CACHED_PIECES = 400_000
#: Pieces encoded in one call.
PIECES_PER_CALL = 50
#: Words given to the model in one call.
WORDS_PER_CALL = 200

#: Marks that can follow a word; an apostrophe can join it instead.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100))).replace("÷", "")
_word_and_marks = re.compile(f"([a-zß-öø-ÿ]+)([{re.escape(_MARKS)}]*)").fullmatch


class CachedTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task already has its own core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        added = self._tokenizer.get_added_tokens_decoder()
        self._mark = next(((number, token.content) for number, token in added.items() if token.special), None)
        normal = self._tokenizer.normalizer
        self._folds = normal is not None and normal.normalize_str("AÉ") == "aé"
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._words = self._word_encoder()

    def _word_encoder(self):
        """The tokenizer's model for words between spaces, and which ids end a word; None if it can't take them."""
        import numpy as np
        from tokenizers import Tokenizer, pre_tokenizers
        normal, parting = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix or normal is None or parting is None or normal.normalize_str(_LETTERS + _MARKS) != _LETTERS + _MARKS:
            return None
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        wanted = [as_bytes.pre_tokenize_str(part)[0][0] for part in (_LETTERS, _MARKS)]
        if [part for part, _ in parting.pre_tokenize_str(_LETTERS + _MARKS)] != wanted:
            return None
        encoder = Tokenizer(self._tokenizer.model)
        encoder.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit(" "), as_bytes])
        vocabulary = self._tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        return encoder, last

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        import numpy as np
        (encoder, last), found = self._words, {}
        for at in range(0, len(words), WORDS_PER_CALL):
            group = words[at: at + WORDS_PER_CALL]
            ids = np.array(encoder.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, "<u4")
            data, edges = ids.tobytes(), [0, *(4 * np.flatnonzero(last[ids]) + 4).tolist()]
            found.update((word, data[a:b]) for word, a, b in zip(group, edges, edges[1:]))
        return found

    def _encode_new(self, pieces: list[str]) -> None:
        """Encode pieces: words and the marks behind them apart, all others whole."""
        if self._words:
            parted = {piece: match.groups() for piece in pieces if (match := _word_and_marks(piece))}
            parts = {part for both in parted.values() for part in both if part}
            ids = {"": b""} | {part: self._known[part] for part in parts & self._known.keys()}
            ids |= self._encode_words(list(parts.difference(ids)))
            self._known.update((piece, ids[word] + ids[marks]) for piece, (word, marks) in parted.items())
            pieces = [piece for piece in pieces if piece not in parted]
        self._encode_whole(pieces)

    def _encode_whole(self, pieces: list[str]) -> None:
        """Encode pieces, many in one call with a special token between them."""
        import numpy as np
        joined = [p for p in pieces if self._mark and self._mark[1][:2] not in p]
        alone = set(pieces).difference(joined)
        for at in range(0, len(joined), PIECES_PER_CALL):
            group = joined[at: at + PIECES_PER_CALL]
            ids = np.array(self._tokenizer.encode(self._mark[1].join(group), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(ids == self._mark[0])
            data, edges = ids.tobytes(), [-1, *ends.tolist(), len(ids)]
            for piece, a, b in zip(group, edges, edges[1:]):
                self._known[piece] = data[4 * a + 4: 4 * b]
        for piece in alone:
            self._known[piece] = np.array(self._tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _fold(self, text: str) -> str:
        """Lower case where the tokenizer folds it anyway and every letter has one lower-case form."""
        if self._folds and self._mark and self._mark[1][:2] not in text:
            try:
                text.encode("latin-1")
                return text.lower()
            except UnicodeEncodeError:
                pass
        return text

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null or empty text has none."""
        split = [self._fold(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self._known)
        if new:
            if len(self._known) + len(new) > CACHED_PIECES:
                self._known.clear()
                new = set().union(*split)
            self._encode_new(list(new))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def encode_column(self, texts) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, about a megabyte of text at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text.as_py())
            size += len(group[-1] or "")
            if size > 1 << 20:
                yield from self.encode(group)
                group, size = [], 0
        yield from self.encode(group)


_loaded: dict[str, CachedTokenizer] = {}


def tokenizer(path: str) -> CachedTokenizer:
    """The worker's tokenizer for a file, loaded once and kept between tasks."""
    if path not in _loaded:
        _loaded[path] = CachedTokenizer(path)
    return _loaded[path]
