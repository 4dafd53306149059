"""Text-model and keyword-rewrite jobs.

The text model is a required argument: a picklable callable that answers
equal-length lists of system and user messages (see ``completions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import completions as cp
from adloom.session import scratch_path
from adloom.sources.tables import clone_table_schema, table_path, table_overwrite, table_scan

# Default ordered replacements: cascade, so 'cheap' ends as 'value'.
DEFAULT_REPLACEMENTS = [("cheap", "affordable"), ("affordable", "value"), ("Best", "Top")]
NOTE_SYSTEM = "You are a clinical documentation assistant. Answer in plain sentences."
NOTE_USER = "Patient {patient_ref}, visit on {visit_date}. Summarise the visit note:\n{note_text}"


def batch_completion(spark: SparkSession, root: str, model: cp.Model) -> DataFrame:
    """One completion per visit note from a system and a templated user message."""
    notes = table_scan(spark, root, "case_notes")
    out = cp.batch_complete(notes, NOTE_SYSTEM, NOTE_USER, model)
    return out.select("note_id", "patient_ref", "visit_date", "completion")


def summarize_paraphrase(spark: SparkSession, root: str, model: cp.Model) -> DataFrame:
    """Summary and paraphrased summary of every document."""
    docs = table_scan(spark, root, "documents", ["doc_id", "text"])
    return cp.summarize_paraphrase(docs, "text", model) \
        .select("doc_id", "summary", "paraphrase")


def template_reports(spark: SparkSession, root: str, model: cp.Model) -> DataFrame:
    """One filled visit report per note."""
    notes = table_scan(spark, root, "case_notes")
    return cp.template_reports(notes, "note_text", model) \
        .select("note_id", "patient_ref", "visit_date", "report")


def keyword_substitutes(spark: SparkSession, root: str, model: cp.Model) -> DataFrame:
    """Model-proposed substitute for each distinct keyword text."""
    kw = table_scan(spark, root, "keyword_stats", ["KeywordText"])
    return cp.keyword_substitutes(kw, "KeywordText", model)


def keyword_masked_copy(spark: SparkSession, root: str, model: cp.Model) -> DataFrame:
    """Write a copy of the keyword table (schema cloned from the source) whose
    keyword texts are replaced by their substitutes; return the copy. A text
    without a substitute is NULL there, so no real keyword gets through."""
    source = table_scan(spark, root, "keyword_stats")
    pairs = cp.keyword_substitutes(source, "KeywordText", model)
    target = scratch_path(spark, "keyword_stats_masked")
    clone_table_schema(spark, table_path(root, "keyword_stats"), target)
    table_overwrite(cp.apply_substitutes(source, "KeywordText", pairs, keep_unpaired=False), target)
    return spark.read.parquet(target)


def keyword_replacement_apply(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite keyword texts with ordered, cascading literal replacements into
    a copy of the keyword table whose schema is cloned from the source."""
    source = table_scan(spark, root, "keyword_stats")
    target = scratch_path(spark, "keyword_stats_rewritten")
    clone_table_schema(spark, table_path(root, "keyword_stats"), target)
    table_overwrite(cp.apply_replacements(source, "KeywordText", DEFAULT_REPLACEMENTS), target)
    return spark.read.parquet(target).select("KeywordID", "segments_date", "Campaign_id", "KeywordText")


KEYWORD_REPLACEMENT_APPLY_SQL = """
SELECT "KeywordID", segments_date, "Campaign_id",
       replace(replace(replace("KeywordText", 'cheap', 'affordable'), 'affordable', 'value'), 'Best', 'Top')
         AS "KeywordText"
FROM keyword_stats
"""
