"""Word counts, compression verdicts and benchmark matches against brute force."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

from adloom.llm import compression_rules, positional_index
from adloom.sources.tables import table_scan
from tests.llm.conftest import odd_texts, table, words


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    inside = {j for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside))


def test_counts_match_brute_force(spark, small_root):
    docs = table(spark, [*odd_texts(), "a b\n" * 30, "x y z " * 40]).select("doc_id", "text") \
        .unionByName(table_scan(spark, small_root, "documents").selectExpr("doc_id + 1000 doc_id", "text"))
    texts = dict(docs.collect())
    found = compression_rules.compression_verdicts(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        counts = expected_counts(texts[row.doc_id])
        assert tuple(row[1:6]) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.kept and row.base_failed)


def encoded(size: int) -> str:
    """Base64 in lines of 76 characters, made up for the test from hashes of numbers."""
    data = b"".join(hashlib.sha512(i.to_bytes(4)).digest() for i in range(size // 64 + 1))
    return base64.encodebytes(data).decode()[:size]


def test_bands_reject_repetition_and_noise_and_keep_prose(spark):
    lines = "\n".join(f"{i % 7} menu home about" for i in range(300))
    docs = table(spark, [words(5, 500), lines, None, *(encoded(n) for n in (1_600, 2_500, 6_000, 9_000, 40_000))])
    kept = {r.doc_id for r in compression_rules.passing_documents(docs).collect()}
    assert kept == {0}
    assert compression_rules.passing_documents(docs).columns == docs.columns
    assert compression_rules.compression_verdicts(docs.where("false")).count() == 0


def test_the_end_of_a_text_is_judged_too(spark):
    prose = words(5, 3_000)
    docs = table(spark, [prose[:4_000] + "\n" + encoded(8_000), prose[:4_000], prose[:5_000] + encoded(1_000),
                         encoded(5_000)])
    found = {r.doc_id: r for r in compression_rules.compression_verdicts(docs).collect()}
    assert not found[0].kept and found[0].chunks_outside > 0.5
    assert [found[i].chunks_outside for i in (1, 2, 3)] == [0, 0, 1]


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected_matches(docs: dict, items: dict) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        found = split(text)
        for i in range(max(len(found) - 9, 1 if found else 0)):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(str(item))
    out = {}
    for doc_id, text in docs.items():
        found, hit, matched = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if tuple(found[i:i + length]) in windows:
                    hit.update(range(i, i + length))
                    matched |= windows[tuple(found[i:i + length])]
        out[doc_id] = (len(found), len(hit), len(matched),
                       hashlib.sha256(",".join(sorted(matched)).encode()).hexdigest(), bool(hit))
    return out


def test_benchmark_matches_match_brute_force(spark, root):
    item = words(11, 25)
    own = {0: None, 1: "", 2: words(1, 50) + " " + item + " " + words(2, 40), 3: " ".join(item.split()[3:13]).upper(),
           4: " ".join(item.split()[3:12]), 5: "short item", 6: "a Short, ITEM! b short", 7: item, 8: "short",
           9: "item"}
    docs = table(spark, list(own.values())).select("doc_id", "text") \
        .unionByName(table_scan(spark, root, "documents").selectExpr("doc_id + 1000 doc_id", "text"))
    items = spark.createDataFrame([(1, item), (10, "short item"), (2, None), (3, "..."), (4, item)],
                                  "item_id long, text string") \
        .unionByName(table_scan(spark, root, "benchmark").selectExpr("item_id + 1000 item_id", "text"))
    expected = expected_matches(dict(docs.collect()), dict(items.collect()))
    found = positional_index.benchmark_matches(docs, items).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in found} == expected
    assert all(r.n_near_items >= r.n_items for r in found)
    assert sum(r.contaminated for r in found) > 10


def test_proximity_matches_find_changed_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = table(spark, ["alpha gamma beta delta x epsilon zeta eta theta iota kappa", "alpha beta gamma"])
    found = positional_index.benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in found.collect()} == {0: (0, 1), 1: (0, 0)}


def test_leaked_documents_go_and_clean_rows_stay(spark):
    item = words(11, 25)
    docs = table(spark, [item, None, words(12, 40), words(12, 40)], [1, None, 5, 5])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = positional_index.without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns and sorted(map(str, (r.doc_id for r in kept.collect()))) == ["5", "5", "None"]
    assert positional_index.without_benchmark_passages(docs, items.where("false")).count() == 4
