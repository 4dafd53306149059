"""Distributed numbering and per-group top-k.

Spark runs an unpartitioned window (``row_number().over(Window.orderBy(..))``)
in a single task. These helpers number rows in a global order and keep the
first rows per group without ever routing a whole table or a whole hot group
through one task; the only single-task windows run over one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.session import checkpointed


def with_global_position(df: DataFrame, order_cols: Sequence, name: str = "position",
                         total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in the order given by ``order_cols``.

    ``order_cols`` must give a total order (end with a unique key). Rows are
    range-partitioned on that order (Spark samples the boundaries, so the
    partitions are balanced whatever the key distribution) and sorted within
    each partition; a row's place in its partition comes from
    ``monotonically_increasing_id``, and each partition's offset from a table
    of per-partition counts, one row per partition, which is broadcast.
    ``total`` names an optional column holding the row count of ``df``.

    The range-partitioned rows are checkpointed to the shared folder before
    they are counted and numbered: sampled boundaries depend on the order in
    which shuffled rows arrive, so two evaluations could partition
    differently and the offsets would not match the rows. From one stored
    copy the counts and the numbering always agree, also when an executor
    is lost and work is recomputed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    ranged = checkpointed(df.repartitionByRange(n, *order_cols))
    tagged = ranged.sortWithinPartitions(*order_cols).select(
        "*", pid.alias("_pid"), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"))
    counts = ranged.select(pid.alias("_pid")).groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(name, F.col("_local") + F.col("_offset")))
    out = out.withColumnRenamed("_total", total) if total else out.drop("_total")
    return out.drop("_pid", "_local", "_offset")


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                    k: int, salt_cols: Sequence[str], salt_buckets: int = 16,
                    rank_name: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in the given order.

    Two stages: first the top ``k`` within (group, salt) slices, where the
    salt hashes ``salt_cols``, then the top ``k`` of the at most
    ``k * salt_buckets`` survivors per group. A group holding a third of all
    rows is thus split over ``salt_buckets`` tasks. Spark also plans each
    ``row_number() <= k`` filter with a partial window group limit before the
    exchange, so every map task sends at most ``k`` rows per slice: the hot
    group is cut down before it is shuffled. ``order_cols`` must give a
    total order (end with a unique key) for the result to be exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    stage1 = salted.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    out = stage1.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") <= k)
    out = out.drop("_salt")
    return out.withColumnRenamed("_rn", rank_name) if rank_name else out.drop("_rn")
