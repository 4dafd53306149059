"""Tier labels and result rendering."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def performance_tier(c, good: float, moderate: float, lower_is_better: bool = False) -> Column:
    """``Good``, ``Moderate`` or ``Poor`` with inclusive bounds; NULL is ``Poor``."""
    x = F.col(c) if isinstance(c, str) else c
    if lower_is_better:
        return (F.when(x <= good, "Good").when(x <= moderate, "Moderate").otherwise("Poor"))
    return (F.when(x >= good, "Good").when(x >= moderate, "Moderate").otherwise("Poor"))


def _json_value(c: Column) -> Column:
    """A single value as JSON text: ``{"v":...}`` without what is around the value."""
    record = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.substring(record, F.lit(6), F.length(record) - 6)


def result_to_json(df: DataFrame, dash_for: float | None = None, column: str = "json") -> DataFrame:
    """One JSON object per row with every field in order: NULL is null and numbers stay numbers.

    Numbers equal to ``dash_for``, which stands for an undefined ratio, are
    written as the text ``"-"``.
    """
    if dash_for is None:
        return df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(column))
    fields = []
    for f in df.schema.fields:
        value = _json_value(F.col(f.name))
        if isinstance(f.dataType, NumericType):
            value = F.when(F.col(f.name) == F.lit(dash_for), F.lit('"-"')).otherwise(value)
        fields.append(F.concat(F.lit(json.dumps(f.name, ensure_ascii=False) + ":"), value))
    return df.select(F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")).alias(column))
