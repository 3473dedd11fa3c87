"""Linking similar texts into groups without listing pairs.

Texts carry buckets: two texts that may be similar share one.  Texts of a bucket meet in
tasks, in blocks of bounded size, and a task reports only who belongs together.  The first
round splits large buckets at random; it joins most groups.  In the second round every two
texts of a bucket that are not yet in one group meet, so no link is lost to the split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import keep, slices

#: Texts that one task compares with each other at a time, and how many elements they have
#: together at most, unless one text has more.
BLOCK, BLOCK_ELEMENTS = 256, 1 << 22


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[places] > 1
    owners, places = owners[shared], np.unique(places[shared], return_inverse=True)[1]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(places[-1]) + 1 if len(places) else 0, 8192):
        here = slice(*np.searchsorted(places, [start, start + 8192]))
        held = np.zeros((len(sets), 8192), np.float32)
        held[owners[here], places[here] - start] = 1
        common += held @ held.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def first_of_group(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    group = np.arange(len(linked))
    np.fill_diagonal(linked, True)
    while True:
        lowest = np.where(linked, group, len(linked)).min(1)
        lowest = np.minimum(group, lowest)[np.minimum(group, lowest)]
        if (lowest == group).all():
            return group
        group = lowest


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest text each linked text is connected to: text, group.

    Links are rewired towards smaller texts, in turn from each text's larger and
    smaller neighbours, until every text links to the smallest of its group.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))).distinct()
        edges = keep(small, "links")
    return edges.select(F.col("a").alias("text"), F.col("b").alias("group"))


def _blocks(count: Column, elements: Column) -> Column:
    return F.greatest(F.ceil(count / BLOCK), F.ceil(elements / BLOCK_ELEMENTS)).cast("int")


def first_tasks(texts: DataFrame, first_buckets: int) -> DataFrame:
    """The first buckets of each text, split at random into blocks.

    ``texts`` has text, size (its number of elements) and buckets.
    """
    members = texts.select("text", "size", F.explode(F.slice("buckets", 1, first_buckets)).alias("bucket"))
    buckets = _distinct_buckets(members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("elements"), F.bit_xor(F.xxhash64("text")).alias("content")).filter("n > 1"))
    return members.join(buckets, "bucket").select(
        "text", F.xxhash64("bucket", F.pmod(F.xxhash64("text", "bucket"), _blocks(F.col("n"), F.col("elements")))).alias("task"))


def _distinct_buckets(buckets: DataFrame) -> DataFrame:
    """One of the buckets that hold the same texts."""
    return buckets.groupBy("n", "content").agg(F.min_by(F.struct(*buckets.columns), "bucket").alias("b")).select("b.*")


def second_tasks(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two texts of a bucket that are in different groups meet in a task.

    Members of the bucket's largest group need not meet each other.  They are cut into
    blocks, the rest into blocks of its own, and each of the latter meets all blocks.
    """
    members = (texts.join(groups, "text", "left").select(
        "text", "size", F.xxhash64(F.coalesce("group", "text")).alias("group"), F.explode("buckets").alias("bucket")))
    by_group = members.groupBy("bucket", "group").agg(
        F.count("*").alias("n"), F.sum("size").alias("elements"), F.bit_xor(F.xxhash64("text")).alias("content"))
    buckets = _distinct_buckets(by_group.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("elements").alias("elements"), F.bit_xor("content").alias("content"), F.count("*").alias("groups"),
        F.max(F.struct("n", "group", "elements")).alias("main")).filter("groups > 1"))
    placed = members.join(buckets, "bucket").withColumn("is_main", F.col("group") == F.col("main.group")).withColumn(
        "main_blocks", _blocks(F.col("main.n"), F.col("main.elements"))).withColumn(
        "other_blocks", _blocks(F.col("n") - F.col("main.n"), F.col("elements") - F.col("main.elements"))).withColumn(
        "block", F.pmod(F.xxhash64("text", "bucket"), F.when(F.col("is_main"), F.col("main_blocks")).otherwise(F.col("other_blocks"))))
    block = F.col("block").cast("int")
    with_main = F.transform(F.sequence(F.lit(0), F.when(F.col("is_main"), F.col("other_blocks")).otherwise(F.col("main_blocks")) - 1),
                            lambda i: F.when(F.col("is_main"), F.struct(i.alias("i"), block.alias("j"), F.lit(0).alias("k")))
                            .otherwise(F.struct(block.alias("i"), i.alias("j"), F.lit(0).alias("k"))))
    # Two blocks of the rest meet in a task of their own; a single one has met itself.
    others = F.when(~F.col("is_main") & (F.col("other_blocks") > 1), F.transform(
        F.filter(F.sequence(F.lit(0), F.col("other_blocks") - 1), lambda i: i != block),
        lambda i: F.struct(F.least(i, block).alias("i"), F.greatest(i, block).alias("j"), F.lit(1).alias("k"))))
    return placed.select("text", "bucket", F.explode(F.concat(with_main, F.coalesce(others, F.slice(with_main, 1, 0)))).alias("t")).select(
        "text", F.xxhash64("bucket", "t.i", "t.j", "t.k").alias("task"))


def links(tasks: DataFrame, sketches: DataFrame, groups: Callable[[list[np.ndarray]], np.ndarray], element: type) -> DataFrame:
    """Compare the texts of each task; (a, b) says that a belongs to b's group.

    ``sketches`` has text and set, the bytes of an array of ``element``; ``groups`` returns
    the place of the first member of each set's group.
    """
    sets = (sketches.filter("set IS NOT NULL").select("text", "set").join(tasks.select("text").distinct(), "text", "left_semi")
            .groupBy("text").agg(F.first("set").alias("set")))

    def rows(batches) -> Iterator[tuple]:
        for batch in slices(batches, "set", limit=4 << 20):
            yield from zip(*(batch[c].to_pylist() for c in ("task", "text", "set")))

    def compare(batches):
        for _, members in groupby(rows(batches), key=lambda r: r[0]):
            _, texts, own = zip(*members)
            group = groups([np.frombuffer(s, element) for s in own])
            joined = np.flatnonzero(group != np.arange(len(group))).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([texts[i] for i in joined], pa.binary()),
                                              pa.array([texts[group[i]] for i in joined], pa.binary())], ["a", "b"])

    return tasks.join(sets, "text").select("task", "text", "set").repartition("task").sortWithinPartitions("task").mapInArrow(
        compare, "a binary, b binary")
