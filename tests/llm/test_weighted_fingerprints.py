"""Shares of equal samples against the exact generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

from adloom.llm.weighted_fingerprints import likeness, with_fingerprints
from tests.llm.conftest import odd_texts


def exact(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_estimate_the_similarity(spark):
    draw = random.Random(3)
    pairs = []
    for i in range(300):
        words = [f"w{i}x{draw.randint(0, 40)}" for _ in range(draw.randint(20, 300))]
        cut = draw.randint(0, len(words))
        other = words[:cut] + [f"w{i}x{draw.randint(20, 90)}" for _ in range(60)]
        pairs.append((i, " ".join(words), " ".join(other)))
    df = spark.createDataFrame(pairs, "id long, a string, b string")
    got = {r.id: r.near for r in with_fingerprints(df, ["a", "b"]).select("id", likeness("a", "b").alias("near")).collect()}
    errors = [got[i] - exact(a, b) for i, a, b in pairs]
    assert abs(sum(errors)) / len(errors) < 0.01
    assert max(map(abs, errors)) < 0.2


def test_equal_and_odd_texts(spark):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, (t or "").upper(), "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, upper string, fingerprint string").repartition(5)
    got = {r.doc_id: r for r in with_fingerprints(df, ["text"]).collect()}
    assert got[5].text == got[6].text != got[7].text
    assert got[0].text == got[1].text == got[2].text == "0" * 512
    assert got[3].fingerprint == "x" and got[3].upper == "ONE"
    assert with_fingerprints(df.limit(0), ["text"]).count() == 0
