"""Preparing a training corpus: from raw documents to mixed, tokenised text.

Each stage takes (spark, docs, source_dir) and returns documents; the last returns
their tokens.  ``run`` writes the result of every stage to the shared checkpoint folder
and hands the stored rows to the next one, so a lost executor costs one stage's tasks
and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import keep, read_corpus
from tillroll.llm.line_dedup import remove_repeated_passages
from tillroll.llm.mixing import mix_documents
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.pieces import encode_documents, read_model
from tillroll.llm.toxicity import drop_toxic


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, lets pass."""
    return drop_toxic(docs, read_corpus(spark, source_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return remove_repeated_passages(docs).drop("n_lines_removed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents and parts of them, repeated or thinned to the sources' target weights."""
    return mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every row of the mix."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table under ``source_dir``."""
    docs = read_corpus(spark, source_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
