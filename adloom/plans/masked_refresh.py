"""The masked-copy refresh: extend the map, mask the window, append new rows.

Two writes, map first and facts second, so a retry after a failure between
them reuses the same surrogates. The difference against the target reads
only the target's rows of the same date window, not the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.dates import days_before
from adloom.operators import masking
from adloom.session import checkpointed

LEVELS = {
    # level: (look-back days, masking function)
    "campaign": (10, masking.mask_campaign_stats),
    "ad": (28, masking.mask_ad_stats),
}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def refresh_masked_stats(stats: DataFrame, map_path: str, target_path: str, level: str = "campaign",
                         as_of="2025-01-31", days: int | None = None) -> DataFrame:
    """Run one refresh and return its audit row:
    ``map_rows_added, rows_added, target_rows, target_columns``.

    Rerunning on the same day adds nothing: the map then covers every recent
    campaign and every masked window row is already stored.
    """
    spark = stats.sparkSession
    look_back, mask = LEVELS[level]
    days = look_back if days is None else days

    mapping = spark.read.parquet(map_path)
    extension = checkpointed(masking.extend_campaign_mapping(
        masking.unmapped_campaigns(stats, mapping, as_of, days), mapping))
    map_rows_added = extension.count()
    if map_rows_added:
        extension.write.mode("append").parquet(map_path)

    masked = mask(stats, spark.read.parquet(map_path), as_of, days)
    target = _read_or_none(spark, target_path)
    if target is None:
        existing = spark.createDataFrame([], masked.schema)
    else:
        existing = target.where(F.col("segments_date") >= days_before(as_of, days))
    new = checkpointed(masking.new_rows_only(masked, existing.select(*masked.columns)))
    rows_added = new.count()
    if rows_added or target is None:
        new.write.mode("append").parquet(target_path)
    stored = spark.read.parquet(target_path)
    return spark.createDataFrame(
        [(map_rows_added, rows_added, stored.count(), len(stored.columns))],
        "map_rows_added long, rows_added long, target_rows long, target_columns int")
