"""Source readers: delimited text files, JDBC tables and Parquet sources.

Text sources follow the shipped files: ``;`` as delimiter, ``"`` as quote and
escape, UTF-8.  An unquoted empty field is NULL while a quoted ``""`` stays empty
text.  Columns are never inferred; they bind by position to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import rtrim_blanks

CORRUPT = "_corrupt_record"
# A text that never occurs in the sources: with it as the NULL marker, a quoted
# empty field stays empty text while an unquoted empty field still reads as NULL.
NULL_MARKER = "\u0000null\u0000"


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ";", mode: str = "FAILFAST", multiline: bool = False) -> DataFrame:
    """Read a delimited file with ``schema``; with ``header`` the first line is
    skipped whatever its names are (columns bind by position).  ``multiline`` allows
    line breaks inside quoted text; each file is then read by one task."""
    return (
        spark.read.schema(_as_text_schema(schema))
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("nullValue", NULL_MARKER)
        .option("mode", mode)
        .option("multiLine", multiline)
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a folder of delimited files that ``read_delimited`` reads back unchanged:
    with a header, NULL as an empty field and empty text as ``""``."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_with_faults(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                     sep: str = ";", multiline: bool = False) -> DataFrame:
    """Every row of a delimited file as text, with ``fault``, ``raw_text`` and ``file``.

    ``fault`` is NULL for a row that fits ``schema``; otherwise it says that the row has
    the wrong number of fields, or names the first column whose value doesn't fit its type
    or, trailing blanks aside, its width.  ``raw_text`` is the row as the file has it; a
    row with the right number of fields is written anew, without needless quotes.
    """
    names = schema.fieldNames()
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, CORRUPT]])
    rows = (
        spark.read.schema(text)
        .option("header", header).option("enforceSchema", True).option("sep", sep)
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
        .option("emptyValue", "").option("nullValue", NULL_MARKER).option("multiLine", multiline)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    faults = [F.when(F.col(CORRUPT).isNotNull(), F.lit("wrong number of fields"))]
    for field in schema.fields:
        value, width = F.col(field.name), field.metadata.get("width")
        if not isinstance(field.dataType, T.StringType):
            faults.append(F.when(value.isNotNull() & value.try_cast(field.dataType).isNull(),
                                 F.lit(f"{field.name} is not of type {field.dataType.simpleString()}")))
        elif width:
            faults.append(F.when(F.length(rtrim_blanks(value)) > width, F.lit(f"{field.name} is wider than {width}")))
    again = F.to_csv(F.struct(*names), {
        "sep": sep, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return rows.select(*names, F.coalesce(*faults).alias("fault"), F.coalesce(F.col(CORRUPT), again).alias("raw_text"),
                       F.col("_metadata.file_path").alias("file"))


def read_delimited_with_rejects(spark: SparkSession, path: str, schema: T.StructType,
                                reject_limit: int = 10, header: bool = False,
                                sep: str = ";") -> DataFrame:
    """Read a delimited file, dropping malformed rows while there are fewer than
    ``reject_limit`` of them; at the limit the read fails."""
    rows = read_with_faults(spark, path, schema, header, sep)
    rejects = rows.where(F.col("fault").isNotNull()).count()
    if rejects >= reject_limit:
        raise ValueError(f"{path}: {rejects} malformed rows reach the reject limit {reject_limit}")
    return rows.where(F.col("fault").isNull()).select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower: str | None = None, upper: str | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a remote table over JDBC, optionally split on a column into
    ``partitions`` parallel range queries.  Connection settings come from the
    caller; nothing is hard-wired."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A source file or folder: delimited text for ``.csv``, otherwise Parquet.

    Parquet sources are read as stored, with the columns they carry; binding to
    the target's columns happens in ``conform``.
    """
    if path.lower().endswith(".csv"):
        return read_delimited(spark, path, schema)
    return spark.read.parquet(path)
