"""CSV and text file sources and sinks.

Readers use explicit schemas where the target fixes one; inference is
offered for exploration only (it costs an extra pass over the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from adloom.session import checkpointed

CORRUPT = "_corrupt_record"
# Marker for NULL in written CSV, so that NULL and empty text stay distinct.
NULL_MARK = "\\N"


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV whose first line is skipped and whose fields bind to ``schema`` by
    position; any malformed row fails the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST") \
        .option("enforceSchema", True).csv(path)


def csv_load_tolerant(spark: SparkSession, path: str, schema: StructType, max_bad: int = 100):
    """Read a CSV, setting malformed rows aside; return ``(good, rejected,
    bad_count, accepted)``. Above ``max_bad`` bad rows nothing is accepted and
    ``good`` is empty.

    The parsed frame is checkpointed before counting: Spark refuses queries
    that only touch the corrupt-record column of an unmaterialised scan.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    df = checkpointed(spark.read.schema(with_corrupt).option("header", True).option("mode", "PERMISSIVE")
                      .option("columnNameOfCorruptRecord", CORRUPT).csv(path)
                      .withColumn("_file", F.col("_metadata.file_path")))
    rejected = df.where(F.col(CORRUPT).isNotNull()).select("_file", CORRUPT)
    bad = rejected.count()
    good = df.where(F.col(CORRUPT).isNull() & F.lit(bad <= max_bad)).drop(CORRUPT, "_file")
    return good, rejected, bad, bad <= max_bad


def csv_export(df: DataFrame, path: str) -> None:
    """Write CSV with a header line, quoting with doubled quotes as needed."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_list_csv(df: DataFrame, path: str) -> None:
    """Write a frame with list or map columns to CSV: those columns become
    JSON text, multi-line text is quoted so it reads back whole, and NULL
    is written as ``\\N`` so it stays distinct from empty text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("errorifexists").option("header", True).option("escape", '"') \
        .option("quoteAll", True).option("nullValue", NULL_MARK).csv(path)


def read_list_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``write_list_csv`` back into ``schema``."""
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", True).option("multiLine", True) \
        .option("escape", '"').option("nullValue", NULL_MARK).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
