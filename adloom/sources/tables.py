"""Table scans and table sinks (Parquet folders or catalog tables)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, optionally only
    some columns (the projection reaches the scan's ReadSchema)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def tasks_for(stored: DataFrame, per_split: int = 16) -> int:
    """Number of shuffle tasks that grows with a stored table, so that each task's share stays small.

    ``stored`` is a plain scan; Parquet rows take many times their stored
    size in memory, hence several tasks for each split of the files.
    """
    return max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), per_split * stored.rdd.getNumPartitions())


def table_append(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` and return an audit row:
    rows added, total rows and columns of the table afterwards."""
    spark = df.sparkSession
    before = _count_or_zero(spark, path)
    df.write.mode("append").parquet(path)
    after = spark.read.parquet(path)
    total = after.count()
    return spark.createDataFrame(
        [(total - before, total, len(after.columns))],
        "rows_added long, target_rows long, target_columns int")


def table_overwrite(df: DataFrame, path: str) -> None:
    """Replace all rows of the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def table_create(df: DataFrame, path: str, schema: StructType) -> None:
    """Create a table with a declared schema and insert ``df``; fails if it exists."""
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("errorifexists").parquet(path)


def clone_table_schema(spark: SparkSession, source_path: str, target_path: str) -> StructType:
    """Create an empty table at ``target_path`` with the source's columns,
    types and column metadata (comments)."""
    schema = spark.read.parquet(source_path).schema
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(target_path)
    return schema


def _count_or_zero(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
