"""Held-out accuracy of the trained models, and the laws of the permuted shards."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from adloom.llm import jobs, language_codes, permuted_shards, quality_gam
from adloom.sources.tables import table_scan
from tests.llm.conftest import odd_texts, table


def test_language_of_unseen_documents(spark, root):
    found = jobs.document_languages(spark, root)
    known = table_scan(spark, root, "documents").select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("held_out and length(lang) > 0").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(spark, root):
    model = language_codes.train(table_scan(spark, root, "documents"))
    found = {r.doc_id: r for r in language_codes.predict(table(spark, [None, "", "12 ..", "é", *odd_texts()]), model)
             .collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_codes.train(table_scan(spark, root, "documents").where("false"))
    assert {r.lang_pred for r in language_codes.predict(table(spark, ["abc"]), nothing).collect()} == {"und"}


def test_a_rare_language_is_learnt_from_a_bounded_sample(spark):
    docs = spark.range(3_000).selectExpr("id doc_id", "if(id < 3, 'żółta łódź', 'the yellow boat') text",
                                         "if(id < 3, 'pl', 'en') lang")
    model = language_codes.train(docs, documents=20)
    assert model.languages == ["en", "pl"]
    found = language_codes.predict(docs.where("doc_id < 5"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["pl"] * 3 + ["en"] * 2


def test_codewords_differ():
    for n in (1, 2, 4, 7, 12, 60):
        code = language_codes.codewords(n)
        assert len(code) == n and len({tuple(row) for row in code}) == n


def test_quality_of_unseen_documents(spark, root):
    found = jobs.document_quality(spark, root).join(table_scan(spark, root, "labels"), "doc_id")
    rows = found.where("held_out and quality is not null").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(bad) > 3 and (good[:, None] > bad[None, :]).mean() > 0.9


def test_quality_scores_of_odd_texts(spark):
    model = quality_gam.fit(np.random.default_rng(1).random((50, len(quality_gam.FEATURES))), np.arange(50) % 2)
    found = quality_gam.score_quality(table(spark, odd_texts()), model).collect()
    assert len(found) == len(odd_texts()) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.score >= 0.3) for r in found)


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 7, 50, 1000, 4097):
        place = permuted_shards.permuted(spark, F.col("id"), n, 5)
        found = [r[0] for r in spark.range(n).select(place).collect()]
        assert sorted(found) == list(range(n))
    assert found != list(range(n))


def test_shards_are_even_and_repeatable(spark, root):
    docs = table_scan(spark, root, "documents").select("doc_id", "text") \
        .unionByName(table(spark, [*odd_texts(), "x", "x"], [*range(5000, 5011), None, None]).select("doc_id", "text"))
    found = permuted_shards.shard_places(docs).collect()
    sizes = {}
    for r in found:
        sizes.setdefault(r.shard, []).append(r.slot)
    assert len(sizes) == 16 and max(map(len, sizes.values())) - min(map(len, sizes.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in sizes.values())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id is not null").collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
               for r in found if r.doc_id is not None)
    again = permuted_shards.shard_places(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert permuted_shards.shard_places(docs.where("false")).count() == 0
