"""The stages in a row: each one's decisions hold in what it passes on."""

from __future__ import annotations

import corpus_pipeline
from adloom.llm import near_copies, personal_data, positional_index
from adloom.sources.tables import table_scan

def test_stages(spark, root):
    docs = table_scan(spark, root, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] * 0.6
    assert near_copies.near_copy_groups(docs).where("n_links > 0").count() <= 1
    assert not positional_index.benchmark_matches(docs, table_scan(spark, root, "benchmark")).where("contaminated").count()
    assert all(not personal_data.base_spans(r.text) for r in docs.select("text").collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == sizes[4]
