"""Spans against the plain patterns, and the weakly supervised classifier on made-up candidates."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import personal_data as pd_
from adloom.sources.tables import table_scan
from tests.llm.conftest import odd_texts, table

# Invented addresses and numbers.
MADE_UP = ["mail a.b+c@x-y.example.com now", "a@b.c%x@d.e", "@@a@b", "1.2.3.4.5.6.7.8", "300.1.1.1 0001.2.3.4",
           "4111 1111-1111 1111", "+1 (743) 555-3824.", "++49 30 1234567", "call 743-555-3824", "x (at) site (dot) com"]


def plain_spans(text: str) -> list:
    """The patterns as stated, without shortcuts."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        check = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 13 <= len(digits) <= 19 and check % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab@.+-%_ 0123456(é\n", max_size=60))
def test_shortcuts_change_no_match(text):
    assert [(pd_.KINDS[k], s, e) for k, s, e in pd_.base_spans(text)] == plain_spans(text)


def test_spans_of_documents(spark, root):
    docs = table(spark, [*MADE_UP, *odd_texts()]).select("doc_id", "text") \
        .unionByName(table_scan(spark, root, "documents").selectExpr("doc_id + 1000 doc_id", "text"))
    texts = dict(docs.collect())
    found = pd_.personal_spans(docs, pd_.train(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        base = [f"{k}:{s}:{e}" for k, s, e in plain_spans(texts[row.doc_id] or "")]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(b.startswith(k) for b in base) for k in pd_.KINDS]
    spans = {r.doc_id: r.spans for r in found}
    assert spans[8] == "phone:5:17" and spans[9] == "email:0:21"


def test_national_numbers_near_a_phone_word(spark, root):
    # Invented numbers.
    numbers = ["Téléphone : 06 12 34 56 78.", "Telefon 030 1234567", "Tel. (030) 123-45678, bitte", "teléfono 612 345 678",
               "Rufnummer: 030/1234567: bitte"]
    others = ["06 12 34 56 78", "order 030 1234567 by phone", "call 2024-06-01 12:30", "phone 12 34 56 78",
              "phone 1 2 3 4 5 6 7 8 9 10 11 12 13"]
    model = pd_.train(table_scan(spark, root, "documents"))
    assert [pd_.redact(t, model) for t in numbers] == ["Téléphone : <phone>.", "Telefon <phone>", "Tel. <phone>, bitte",
                                                       "teléfono <phone>", "Rufnummer: <phone>: bitte"]
    assert [pd_.redact(t, model) for t in others] == others


def test_unreliable_labeler_is_found_out():
    import itertools

    import numpy as np
    draw = np.random.default_rng(3)
    truth = draw.random(4000) < 0.4
    right = [0.95, 0.9, 0.5, 0.85]  # the third labeler guesses
    votes = np.stack([np.where(draw.random(4000) < r, truth, ~truth) * 2 - 1 for r in right], axis=1)
    patterns = np.array([(3, *v, 0, 1) for v in itertools.product((-1, 1), repeat=4)])
    counts = np.array([(votes == p[1:5]).all(axis=1).sum() for p in patterns], float)
    _, found = pd_.estimate(patterns, counts)
    assert np.abs(found[3].mean(axis=1) - right).max() < 0.06


def test_redaction(spark):
    docs = table(spark, ["to a@b.example.com or +1 (743) 555-3824", None, "", "clean text"])
    out = pd_.redacted_documents(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["to <email> or <phone>", None, "", "clean text"]
    assert pd_.redacted_documents(docs.where("false")).count() == 0
