"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double"


def words(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "re", "to", "li", "Mu", "né", "sk"]) for _ in range(draw.randint(1, 4)))
                    + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def table(spark, texts, ids=None):
    """A documents table with extra columns whose names clash with results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", None) for i, t in zip(ids, texts)], DOCS_SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " \n ", "one", "a a a a", words(1, 300), words(1, 300), words(2, 30_000), "\x00 é ü 1.2.3.4",
            "ΑΣ " * 30, words(3, 12)]


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows(df) -> list:
    return sorted(df.collect(), key=str)
