"""Batch text completion over table rows, and the jobs built on it.

A *model* is any picklable callable ``model(systems, users) -> completions``
taking two equal-length lists of strings; it runs on the executors inside
``mapInPandas``, one call per Arrow batch, so a client is created once per
batch rather than per row. The rows of a failed call are asked one by one,
and a row that fails alone gets NULL. Prompts are built on the JVM side from
the row's columns; only the model call runs in Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adloom.functions.text import answer_field, parse_key_value_lines, replace_keywords
from adloom.session import ship_with_tasks

ship_with_tasks(__name__)

Model = Callable[[list[str], list[str]], list[str]]

SUMMARY_SYSTEM = "Summarise the text in two sentences."
PARAPHRASE_SYSTEM = "Paraphrase the text, keeping its meaning."
REPORT_SYSTEM = "Fill in the report template with the details from the visit note. Keep the headings."
SUBSTITUTE_SYSTEM = ("For each keyword in the list, answer one line 'keyword: substitute' with a neutral "
                     "substitute keyword.")

# Headings of the visit report template.
REPORT_TEMPLATE = ("Patient summary:\nPresenting complaint:\nHistory:\nMedications:\nExamination:\n"
                   "Plan:\nFollow-up:")


def template_column(template: str) -> Column:
    """A ``{column}`` template as a Column: literal parts concatenated with
    the named columns (NULL values become empty text)."""
    parts = re.split(r"\{(\w+)\}", template)
    cols = []
    for i, part in enumerate(parts):
        if i % 2:
            cols.append(F.coalesce(F.col(part).cast("string"), F.lit("")))
        elif part:
            cols.append(F.lit(part))
    return F.concat(*cols) if cols else F.lit("")


def batch_complete(df: DataFrame, system: str | Column, user: str | Column, model: Model,
                   output: str = "completion") -> DataFrame:
    """Append ``output``: the model's completion for each row's system and
    user message (templates use ``{column}`` placeholders).

    Should a call for a batch fail, its rows are asked one by one; a row that
    fails alone gets NULL, while an empty answer stays an empty text.
    """
    sys_col = system if isinstance(system, Column) else template_column(system)
    user_col = user if isinstance(user, Column) else template_column(user)
    staged = df.withColumn("_system", sys_col).withColumn("_user", user_col)
    names = staged.columns
    schema = StructType([*staged.schema.fields, StructField(output, StringType())])

    def ask(systems: list[str], users: list[str]) -> list[str | None]:
        try:
            answers = ["" if a is None else str(a) for a in model(systems, users)]
            if len(answers) != len(users):
                raise ValueError("model returned a different number of completions")
            return answers
        except Exception:
            if len(users) == 1:
                return [None]
            return [ask([s], [u])[0] for s, u in zip(systems, users)]

    def run(batches):
        for pdf in batches:
            out = pdf[names].copy()
            out[output] = ask(pdf["_system"].fillna("").tolist(), pdf["_user"].fillna("").tolist()) if len(pdf) else []
            yield out

    return staged.mapInPandas(run, schema).drop("_system", "_user")


def summarize_paraphrase(df: DataFrame, text: str, model: Model) -> DataFrame:
    """Summarise each text, then paraphrase the summary."""
    s = batch_complete(df, SUMMARY_SYSTEM, "{" + text + "}", model, "summary")
    return batch_complete(s, PARAPHRASE_SYSTEM, "{summary}", model, "paraphrase")


def template_reports(notes: DataFrame, note: str, model: Model, template: str = REPORT_TEMPLATE,
                     output: str = "report") -> DataFrame:
    """One filled report per note row: the fixed template plus the note."""
    user = F.concat(F.lit(template + "\n\nNote:\n"), F.coalesce(F.col(note), F.lit("")))
    return batch_complete(notes, REPORT_SYSTEM, user, model, output)


def keyword_substitutes(keywords: DataFrame, column: str, model: Model, batch_size: int = 50) -> DataFrame:
    """Old-to-new keyword pairs from the model, asking in bounded batches.

    Distinct keywords are hashed into ``ceil(n / batch_size)`` buckets; each
    bucket becomes one bullet-list prompt, and the answer lines are parsed
    into pairs. Only pairs whose old side is one of the asked keywords are
    kept; should an answer offer two substitutes, the smaller is taken, so
    reruns give the same pairs.
    """
    distinct = keywords.select(F.col(column).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
    n = distinct.count()
    buckets = max(1, -(-n // batch_size))
    grouped = distinct.groupBy(F.pmod(F.xxhash64("keyword"), F.lit(buckets)).alias("bucket")).agg(
        F.array_sort(F.collect_list("keyword")).alias("asked"))
    prompts = grouped.withColumn("_prompt", F.array_join(F.transform("asked", lambda k: F.concat(F.lit("- "), k)),
                                                         "\n"))
    answered = batch_complete(prompts, SUBSTITUTE_SYSTEM, F.col("_prompt"), model, "answer")
    pairs = answered.select("bucket", F.explode(parse_key_value_lines("answer")).alias("pair")) \
        .select("bucket", F.col("pair.key").alias("_key"), F.col("pair.value").alias("new"))
    asked = grouped.select("bucket", F.explode("asked").alias("old")) \
        .withColumn("_key", answer_field(F.col("old")))
    return asked.join(pairs, ["bucket", "_key"]).groupBy("old").agg(F.min("new").alias("new"))


def apply_substitutes(df: DataFrame, column: str, pairs: DataFrame, keep_unpaired: bool = True) -> DataFrame:
    """Replace whole values of ``column`` by their substitute, joining on the
    distinct old values. Values with no pair stay, or become NULL where
    ``keep_unpaired`` is false, as a masked copy needs."""
    mapping = pairs.groupBy("old").agg(F.min("new").alias("_new"))
    joined = df.join(mapping, df[column] == mapping["old"], "left")
    new = F.coalesce(F.col("_new"), df[column]) if keep_unpaired else F.col("_new")
    return joined.select(*[new.alias(c) if c == column else df[c] for c in df.columns])


def apply_replacements(df: DataFrame, column: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordered literal replacements of ``column``, in one projection."""
    return df.withColumn(column, replace_keywords(F.col(column), pairs))
