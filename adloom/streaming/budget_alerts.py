"""One alert per daily budget and day that its campaigns together exceed.

Ad stats arrive in any order, repeated and corrected, so an alert can change
with every row. The stream keeps all rows of the daily budgets; each
micro-batch adds its own and judges the activity days it touched anew. A later
judgement of a day replaces the earlier one. Both tables are partitioned by
batch, so a batch that is repeated after a stop replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.operators.budgets import BUDGET_KEYS
from adloom.operators.current_stats import VERSION_KEYS, spread_by_campaign_day
from adloom.sources.tables import tasks_for
from adloom.streaming.report_stream import overwrite_partitions

DAY = [*BUDGET_KEYS, "segments_date"]


def overspent_days(stats: DataFrame, budgets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every budget day of ``stats`` with its amount, final spend and first moment above the amount (or NULL).

    The spend at a moment counts the latest versions that had arrived by
    then. Each arrival of a newer version changes it by the difference to the
    one before; these changes are summed by moment before they are run up, so
    the running total of a day sees one row per moment. The stats are shuffled
    once, by ``tasks`` tasks; later shuffles carry these sums only.
    """
    watched = budgets.where((F.col("campaign_budget_period") == "DAILY") & (F.col("campaign_budget_amount_micros") > 0)) \
        .select(*BUDGET_KEYS, F.col("campaign_budget_amount_micros").alias("_amount"))
    versions = spread_by_campaign_day(stats, tasks).distinct().groupBy(*VERSION_KEYS, "ingest_ts").agg(F.sum("metrics_cost_micros").alias("_cost"))
    before = F.lag("_cost", 1, 0).over(Window.partitionBy(*VERSION_KEYS).orderBy("ingest_ts"))
    changes = versions.withColumn("_change", F.col("_cost") - before).groupBy(*DAY, "ingest_ts") \
        .agg(F.sum("_change").alias("_change")).join(watched, BUDGET_KEYS)
    spent = F.sum("_change").over(Window.partitionBy(*DAY).orderBy("ingest_ts"))
    return changes.withColumn("_spent", spent).groupBy(*DAY).agg(
        F.min(F.when(F.col("_spent") > F.col("_amount"), F.col("ingest_ts"))).alias("crossed_at"),
        (F.max("_amount") / 1e6).alias("budget"), (F.sum("_change") / 1e6).alias("spend"))


def alert_batch(budgets: DataFrame, state: str, alerts: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: keep the batch's rows and judge the days it touched."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        daily = budgets.where("campaign_budget_period = 'DAILY'").select(*BUDGET_KEYS)
        rows = batch.join(daily, BUDGET_KEYS, "left_semi").select(*batch.columns) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(rows.sortWithinPartitions("segments_date"), state, ["batch_id"])
        kept = spark.read.schema(rows.schema).parquet(state)
        # As many as the calendar has: the filter skips the row groups of all other days.
        days = [r[0] for r in kept.where(F.col("batch_id") == batch_id).select("segments_date").distinct().collect()]
        touched = kept.where(F.col("segments_date").isin(days)).drop("batch_id")
        judged = overspent_days(touched, budgets, tasks_for(touched)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(judged, alerts, ["batch_id"])
    return run


def start_budget_alerts(stats: DataFrame, budgets: DataFrame, state: str, alerts: str, checkpoint: str) -> StreamingQuery:
    """Start judging budgets on the stream ``stats`` until all that has arrived is read."""
    return stats.writeStream.foreachBatch(alert_batch(budgets, state, alerts)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def raised_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The budget days above their amount at any moment."""
    judged = spark.read.schema("campaign_budget_id long, customer_id long, segments_date date, crossed_at timestamp, "
                               "budget double, spend double, batch_id long").parquet(alerts)
    latest = judged.groupBy(*DAY).agg(F.max_by(F.struct("crossed_at", "budget", "spend"), "batch_id").alias("_found"))
    return latest.select(*DAY, "_found.*").where("crossed_at is not null")
