"""Text expressions: fixed-width codes, row fingerprints and hash buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rtrim_blanks(col: str | Column) -> Column:
    """Remove trailing blanks, the padding of fixed-width codes.

    Only the blank character is removed; case and all other characters are kept,
    so codes compare case-sensitively after this.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.rtrim(col)


def _as_text(field: T.StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(field.dataType, T.DecimalType):
        return F.format_string("%.2f", col) if field.dataType.scale != 2 else col.cast("string")
    return col.cast("string")


def row_text(df: DataFrame, sep: str = "|") -> Column:
    """The row's values joined by ``sep`` in column order, NULL as empty text.

    Dates print as ``yyyy-MM-dd`` and two-place decimals with both places.
    """
    parts = [F.coalesce(_as_text(f), F.lit("")) for f in df.schema.fields]
    return F.concat_ws(sep, *parts)


def hash_bucket(key_text: Column, n: int) -> Column:
    """Bucket of a key's text: the first 8 hex digits of its md5, unsigned, mod n.

    The same rule is easy to state in any SQL engine, so the spread it reports is
    reproducible outside Spark.  NULL keys give NULL.
    """
    word = F.conv(F.substring(F.md5(key_text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, F.lit(n)).cast("int")
