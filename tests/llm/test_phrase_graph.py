"""Phrases by language against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from adloom.llm import phrase_graph
from tests.llm.conftest import odd_texts, table


def brute_force(rows, min_count, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    within[p[i: i + n]] = max(within[p[i: i + n]], a)
        found = []
        for p, a in frequent.items():
            if 100 * within[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r)[:8] for r in df.collect())


def random_rows(seed, n):
    """Made-up texts over few words, so that phrases repeat."""
    draw = random.Random(seed)
    vocabulary = ["the", "The", "of", "cat", "né", "x-1", "a", "Ä", "very\x00odd"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ! "]
    return [(draw.choice(["en", "fr", None]), "".join(draw.choice(vocabulary) + draw.choice(ends)
                                                      for _ in range(draw.randint(0, 60)))) for _ in range(n)]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s") for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string")


def test_equals_counting_every_phrase(spark):
    rows = random_rows(1, 400) + [("en", "subject to the terms of this license, as is")] * 9 + [("fr", None), (None, "")]
    for min_count, top in ((3, 2000), (8, 25)):
        got = rows_of(phrase_graph.collocations(docs_of(spark, rows), min_count=min_count, top=top))
        assert got == brute_force(rows, min_count, top)


def test_hot_pairs_are_spread_without_changing_counts(spark, monkeypatch):
    rows = random_rows(2, 200)
    monkeypatch.setattr(phrase_graph, "HOT_PART", 3)
    assert rows_of(phrase_graph.collocations(docs_of(spark, rows), min_count=2)) == brute_force(rows, 2)


def test_a_fixed_text_is_one_passage(spark):
    rows = [("en", "subject to the terms of this agreement")] * 5 + [("en", "to the moon")]
    found = phrase_graph.collocations(docs_of(spark, rows), min_count=5).collect()
    assert {(r.phrase, r.passage_words) for r in found if r.passage_words} == {
        ("subject to the terms", 7), ("to the terms of", 7), ("the terms of this", 7), ("terms of this agreement", 7)}


def test_odd_texts_and_empty_tables(spark):
    texts = odd_texts()
    got = rows_of(phrase_graph.collocations(table(spark, texts), min_count=2))
    assert got == brute_force([("en", t) for t in texts], 2)
    assert phrase_graph.collocations(table(spark, texts).limit(0)).count() == 0


def test_grams_are_summed_in_the_memory_they_take():
    rng = np.random.default_rng(3)
    columns = rng.integers(-3, 3, (4, 200_000))
    wanted = Counter(zip(*columns.tolist()))
    tracemalloc.start()
    found = Counter()
    for batch in phrase_graph.gram_sums(columns):
        *grams, n = (column.to_pylist() for column in batch.columns)
        found.update(dict(zip(zip(*grams), n)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == wanted
    assert peak < 1.5 * columns.nbytes
