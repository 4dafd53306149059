"""Removed bytes against counting every string of the length."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from adloom.llm import repeated_passages
from adloom.sources.tables import table_scan
from tests.llm.conftest import odd_texts, table, words


def expected(texts: dict, length: int) -> dict:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(hash(d[s:s + length]) for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d), dtype=bool)
        for s in range(len(d) - length + 1):
            if seen[hash(d[s:s + length])] > 1:
                gone[s:s + length] = True
        spans = int(gone[:1].sum()) + int((np.diff(gone.astype(int)) == 1).sum())
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        out[i] = (len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(docs, length):
    want = expected(dict(docs.select("doc_id", "text").collect()), length)
    found = {r.doc_id: tuple(r[1:]) for r in repeated_passages.removal_digests(docs, length).collect()}
    assert found == want
    return want


def test_removed_bytes_match_brute_force(spark, root):
    passage = words(50, 120)
    own = [*odd_texts(), passage + words(51, 40), words(52, 9) + passage, words(53, 3) + passage[5:-7] + words(54, 90),
           "ab" * 500, "a" * 450, "é" * 400, passage[:399], passage[:400], words(55, 70) + passage[100:520]]
    docs = table(spark, own).select("doc_id", "text") \
        .unionByName(table_scan(spark, root, "documents").selectExpr("doc_id + 1000 doc_id", "text"))
    assert sum(removed > 0 for _, removed, _, _ in check(docs, 400).values()) > 50


def test_short_passages_and_empty_tables(spark):
    texts = [words(i % 7, 30) + " " + words(i, 20) for i in range(60)]
    check(table(spark, texts), 50)
    left = repeated_passages.without_repeated_passages(table(spark, [texts[0], texts[0], None, "x"]), 50)
    assert [r.text for r in left.orderBy("doc_id").collect()] == ["", "", None, "x"]
    assert repeated_passages.removal_digests(table(spark, ["x"]).where("false")).count() == 0


def test_no_task_hands_text_from_one_python_step_to_the_next(spark):
    docs = table(spark, [words(1, 90), words(1, 90), words(2, 90)])
    most = 0

    def steps(node) -> int:
        nonlocal most
        children = node.children()
        count = max((steps(children.apply(i)) for i in range(children.size())), default=0)
        count = 0 if node.nodeName() == "Join" else count + (node.nodeName() == "MapInArrow")
        most = max(most, count)
        return count

    steps(repeated_passages.removal_digests(docs)._jdf.queryExecution().optimizedPlan())
    assert most == 1
