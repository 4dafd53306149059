"""Near-copy classes and link counts against comparing all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from adloom.llm import near_copies
from adloom.llm.components import connected_groups
from adloom.sources.tables import table_scan
from tests.llm.conftest import odd_texts, table, words


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(len(found) - 4, min(len(found), 1))))


def expected(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    having: dict = {}
    for i, own in sets.items():
        for gram in own:
            having.setdefault(gram, []).append(i)
    links, root = {i: set() for i in texts}, {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j in {j for gram in own for j in having[gram] if j > i}:
            if len(own & sets[j]) >= 0.8 * len(own | sets[j]):
                links[i].add(j)
                links[j].add(i)
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (top(i), len(links[i])) for i in texts}


def varied(seed: int, changes: int) -> str:
    """A made-up text with some words replaced."""
    draw, out = random.Random(seed), words(77, 200).split()
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"w{draw.randrange(1000)}"
    return " ".join(out)


def test_classes_and_links_match_all_pairs(spark, root, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 30)  # so that a group takes several blocks
    own = [*odd_texts(), *(varied(i, i % 9) for i in range(150)), "one", "a b c d", "A b, c d!"]
    docs = table(spark, own).select("doc_id", "text") \
        .unionByName(table_scan(spark, root, "documents").selectExpr("doc_id + 1000 doc_id", "text"))
    want = expected(dict(docs.collect()))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_groups(docs).collect()}
    assert found.keys() == want.keys()
    # The forest misses a pair at the threshold about once in ten thousand times.
    assert sum(found[i] != want[i] for i in want) <= 1


def test_one_of_each_group_stays(spark):
    text = words(1, 60)
    docs = table(spark, [text, text, text + " x", words(2, 60), None, None, ""], [1, 1, 2, 3, 4, 4, None])
    left = near_copies.one_of_each_group(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) == 5 and sum((r.text or "").startswith(text) for r in rows) == 1
    assert near_copies.one_of_each_group(docs.where("false")).count() == 0


def test_groups_of_chains_and_stars(spark):
    chain = spark.range(1, 60).selectExpr("id u", "id - 1 v")
    star = spark.range(101, 200).selectExpr("100L u", "id v")
    found = connected_groups(chain.unionByName(star).orderBy(F.rand(3)))
    assert {r.node: r.root for r in found.collect()} == {**dict.fromkeys(range(1, 60), 0),
                                                         **dict.fromkeys(range(101, 200), 100)}
