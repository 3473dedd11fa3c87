"""Removing passages that repeat across documents, found by three-line windows.

Every run of three consecutive lines is hashed.  The first place of a window, by
document id and line, keeps its lines; the lines under later places are removed.
Overlapping windows merge, so a long repeated passage goes as a whole and a single
common line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import keep, let, read_corpus, text_of

WINDOW = 3


def _document_key(row: Column) -> Column:
    """Orders documents by id (NULL last) and tells texts with one id apart."""
    return F.struct(row["doc_id"].isNull().alias("no_id"), row["doc_id"].cast("long").alias("doc_id"),
                    F.xxhash64(text_of(row["text"])).alias("text_hash"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove, one row per document that has any: key, removed (sorted).

    Lines are compared without surrounding white space; blank lines do not count and
    are numbered all the same.
    """
    space = F.lit(" \t\x0b\f\r")
    rows = docs.select(F.struct("doc_id", "text").alias("row")).select(
        _document_key(F.col("row")).alias("key"),
        F.filter(F.transform(F.split(text_of("row.text"), "\n"),
                             lambda line, i: F.struct(i.alias("at"), F.btrim(line, space).alias("line"))),
                 lambda x: x["line"] != "").alias("lines"))
    # Two hashes with different seeds make a 128-bit window key.
    def window(lines: Column, i: Column) -> Column:
        own = [F.get(lines, i + k) for k in range(WINDOW)]
        return F.struct(F.array(*(x["at"] for x in own)).alias("at"), F.xxhash64(*(x["line"] for x in own)).alias("a"),
                        F.xxhash64(F.lit(1), *(x["line"] for x in own)).alias("b"))

    windows = rows.filter(F.size("lines") >= WINDOW).select("key", F.posexplode(let(F.col("lines"), lambda lines: F.transform(
        F.sequence(F.lit(0), F.size(lines) - WINDOW), lambda i: window(lines, i))))).select("key", "pos", "col.*")
    windows = keep(windows, "line_dedup")
    # Stored first, so that the join shuffles both sides and Spark can split a very common window.
    first = keep(windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct("key", "pos")).alias("first"))
                 .filter("n > 1").drop("n"), "line_dedup")
    # Where a later place overlaps the first in the same text, the shared lines stay.
    inside = F.when(F.col("key") == F.col("first.key"),
                    F.greatest(F.lit(0), F.col("first.pos") + WINDOW - F.col("pos"))).otherwise(0)
    later = (windows.join(first, ["a", "b"]).filter("key > first.key OR key = first.key AND pos > first.pos")
             .select("key", F.explode(F.slice("at", inside + 1, F.greatest(F.lit(0), WINDOW - inside))).alias("at")))
    return (later.groupBy("key", "at").agg(F.lit(1).alias("one"))
            .groupBy("key").agg(F.array_sort(F.collect_list("at")).alias("removed")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out, plus ``n_lines_removed`` (long).

    All columns of ``docs`` stay, in order; only ``text`` changes, and ``n_chars`` where
    there is one.  NULL texts stay NULL, documents of fewer than three lines stay as
    they are, and rows that repeat both id and text are treated as one document.  An
    ``n_lines_removed`` that ``docs`` already has is replaced.
    """
    named = {name.lower(): name for name in docs.columns}
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = rows.withColumn("key", _document_key(F.col("row"))).join(
        repeated_lines(docs).withColumnRenamed("key", "found"),
        (F.col("key.text_hash") == F.col("found.text_hash")) & F.col("key.doc_id").eqNullSafe(F.col("found.doc_id")), "left")

    # The lines between removed ones, as slices: from each removed line to the next.
    def parts(lines: Column) -> Column:
        return let(F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size(lines))), lambda edges: F.transform(
            F.slice(edges, 1, F.size(edges) - 1), lambda start, i: F.slice(lines, start + 2, F.get(edges, i + 1) - start - 1)))

    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.flatten(let(F.split(F.col("row.text"), "\n"), parts)), "\n"))
    changed = {"text": text}
    if "n_chars" in named:
        changed["n_chars"] = F.when(F.col("removed").isNull(), F.col("row.n_chars")).otherwise(
            F.length("new").cast("long"))
    return found.withColumn("new", text).select(
        *((F.col("new") if c.lower() == "text" else changed.get(c.lower(), F.col(f"row.`{c}`"))).alias(c)
          for c in docs.columns if c.lower() != "n_lines_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_lines_removed"))


def run_remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table without repeated passages."""
    return remove_repeated_passages(read_corpus(spark, source_dir)).select("doc_id", "text", "n_lines_removed")
