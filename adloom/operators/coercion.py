"""Typing of loosely typed exports: metrics to numbers, gaps to zero.

Exports arrive with numbers as text, blanks and stray words in metric
columns. ``cast_by_prefix`` types a frame by column name; ``coerce_numeric_fill``
turns unparseable numbers into gaps and then fills every gap with zero, so
sums and ratios over the result never meet NULL or NaN. Both are single
projections that stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column) -> Column:
    """Decimal text to double; anything else (blank, words) to NULL."""
    return F.when(c.rlike(NUMBER_TEXT), F.trim(c).try_cast("double"))


def coerce_numeric_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns among ``columns`` become double (unparseable values
    become gaps); then every gap in the frame becomes zero: NULL and NaN
    in numeric columns become 0 of the column's type, NULL text becomes
    ``'0'``. Other types are left as they are."""
    wanted = set(columns)
    out = []
    for f in df.schema.fields:
        c, t = F.col(f.name), f.dataType
        if f.name in wanted and isinstance(t, StringType):
            c = F.coalesce(parse_number(c), F.lit(0.0))
        elif isinstance(t, (DoubleType, FloatType)):
            c = F.coalesce(F.nanvl(c, F.lit(None).cast(t)), F.lit(0).cast(t))
        elif isinstance(t, NumericType):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif isinstance(t, StringType):
            c = F.coalesce(c, F.lit("0"))
        out.append(c.alias(f.name))
    return df.select(*out)


def cast_by_prefix(df: DataFrame, prefix: str = "metrics", date_col: str = "segments_date",
                   date_format: str | None = None) -> DataFrame:
    """Columns named ``<prefix>...`` become double, ``date_col`` becomes a
    date (text in ``date_format``, ISO by default; unparseable gives NULL)
    and every other column becomes text, in the frame's column order."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name.startswith(prefix):
            c = parse_number(c) if isinstance(f.dataType, StringType) else c.cast("double")
        elif f.name == date_col:
            if isinstance(f.dataType, StringType):
                c = F.try_to_date(F.trim(c), date_format or "yyyy-MM-dd")
            else:
                c = c.cast("date")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)
