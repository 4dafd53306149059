"""Failed model calls stay visible and never let a keyword through."""

from __future__ import annotations

from adloom.operators import completions
from adloom.plans import text_jobs


def test_one_failed_row_leaves_the_others(spark):
    def model(systems, users):
        if "bad" in users:
            raise RuntimeError("refused")
        return [u.upper() for u in users]

    rows = spark.createDataFrame([("a",), ("bad",), ("c",)], "t string").coalesce(1)
    found = completions.batch_complete(rows, "s", "{t}", model).collect()
    assert {r.t: r.completion for r in found} == {"a": "A", "bad": None, "c": "C"}


def test_masked_copy_holds_no_keyword_when_the_model_fails(spark, small_root):
    def model(systems, users):
        raise RuntimeError("down")

    copy = text_jobs.keyword_masked_copy(spark, small_root, model)
    assert copy.count() > 0 and copy.where("KeywordText is not null").count() == 0
