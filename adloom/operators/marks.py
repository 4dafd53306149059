"""Incremental-load rules: which incoming rows are new against a stored table.

* ``rows_after_channel_mark``: rows dated after the stored maximum of their
  table and channel; a channel with no stored rows keeps all its rows.
* ``rows_after_table_mark``: rows dated after the stored maximum of their
  table; a table with no stored rows yields nothing.
* ``partition_count_diff``: per (date, channel), ``skip`` when the stored
  and incoming row counts are equal, else ``replace``.
* ``latest_delivery``: of the files delivering a (date, channel), only the
  newest counts.

The stored side is always reduced to one row per key (a maximum or a count)
before it meets the incoming rows, so the join moves small aggregates, not
the stored table; adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_after_channel_mark(incoming: DataFrame, stored: DataFrame, keys: Sequence[str] = ("report_type",),
                            channel: str = "channel_id", date: str = "date", all_dated: bool = False) -> DataFrame:
    """Incoming rows dated strictly after the latest stored ``date`` of the
    same ``keys`` and ``channel`` (NULL channels match each other). A
    channel with no stored rows keeps all its rows; rows with no date are
    dropped once a mark exists.

    When every incoming row has a date, only stored rows dated on or after
    the delivery's earliest date are read: a channel whose mark is older
    keeps all its incoming rows either way, and any newer mark is among
    those rows. The bound is a scalar subquery that reaches the Parquet scan
    as a pushed filter, so a daily load skips the row groups of older
    history. Undated incoming rows need every channel's mark, so their
    presence (checked with a one-row probe) keeps the whole stored table;
    ``all_dated`` says the caller knows every row has a date, which skips
    the probe and its pass over ``incoming``.
    """
    if all_dated or not incoming.where(F.col(date).isNull()).take(1):
        stored = stored.where(F.col(date) >= incoming.agg(F.min(date)).scalar())
    marks = stored.groupBy(*[F.col(k).alias(f"_m_{k}") for k in keys], F.col(channel).alias("_m_ch")) \
        .agg(F.max(date).alias("_mark"))
    cond = F.col(channel).eqNullSafe(F.col("_m_ch"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_m_{k}"))
    joined = incoming.join(marks, cond, "left")
    keep = F.col("_mark").isNull() | (F.col(date) > F.col("_mark"))
    return joined.where(keep).select(*incoming.columns)


def rows_after_table_mark(incoming: DataFrame, stored: DataFrame, keys: Sequence[str] = ("report_type",),
                          date: str = "date") -> DataFrame:
    """Incoming rows dated strictly after the latest stored ``date`` of the
    same ``keys``. A table with no stored rows (or only undated ones) yields
    nothing, and rows with no date never pass."""
    marks = stored.groupBy(*keys).agg(F.max(date).alias("_mark")).where(F.col("_mark").isNotNull())
    return incoming.join(marks, list(keys), "inner").where(F.col(date) > F.col("_mark")) \
        .select(*incoming.columns)


def partition_count_diff(incoming: DataFrame, stored: DataFrame | None,
                         keys: Sequence[str] = ("date", "channel_id")) -> DataFrame:
    """One row per incoming key: ``stored_rows``, ``incoming_rows`` and
    ``action`` (``skip`` when the counts are equal, else ``replace``). An
    equal count is skipped even if values changed. NULL keys match."""
    in_counts = incoming.groupBy(*keys).agg(F.count(F.lit(1)).alias("incoming_rows"))
    if stored is None:
        out = in_counts.withColumn("stored_rows", F.lit(0).cast("long"))
    else:
        st_counts = stored.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]) \
            .agg(F.count(F.lit(1)).alias("_stored"))
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
            cond = c if cond is None else cond & c
        out = in_counts.join(st_counts, cond, "left") \
            .withColumn("stored_rows", F.coalesce("_stored", F.lit(0).cast("long")))
    return out.select(*keys, "stored_rows", "incoming_rows",
                      F.when(F.col("stored_rows") == F.col("incoming_rows"), "skip").otherwise("replace")
                      .alias("action"))


def latest_delivery(rows: DataFrame, keys: Sequence[str] = ("date", "channel_id")) -> DataFrame:
    """Keep, per ``keys`` (a channel-day), only the rows of the newest file
    (latest ``landed_at``, ties: greater ``file_name``).

    The choice is made on one row per (key, file) and then one row per key,
    so the rows themselves cross one join to a table of winners; a channel
    with very many rows is split by the adaptive skew join.
    """
    keys = list(keys)
    per_file = rows.groupBy(*keys, "file_name").agg(F.max("landed_at").alias("_landed"))
    newest = per_file.groupBy(*keys).agg(
        F.max_by("file_name", F.struct("_landed", "file_name")).alias("_newest"))
    cond = F.col("file_name") == F.col("_newest")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_w_{k}"))
    winners = newest.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "_newest")
    return rows.join(winners, cond, "left_semi")
