"""Fit incoming rows to a declared table schema.

Columns bind by position, values are cast with ANSI rules (a value that does not
fit its type fails), text is right-trimmed of blanks and must then fit its
declared width.  A too-wide value raises inside the write job itself, so a
failing load stops before anything is committed and needs no separate
validation pass over the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import rtrim_blanks


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """``df``'s columns, by position, as the fields of ``schema``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{table}: source has {len(df.columns)} columns, "
                         f"the table {len(schema.fields)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        value = F.col(f"`{src}`").cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            value = rtrim_blanks(value)
            width = field.metadata.get("width")
            if width:
                value = F.when(
                    F.length(value) > width,
                    F.raise_error(F.concat(
                        F.lit(f"{table}.{field.name} is wider than {width}: "), value)),
                ).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)
