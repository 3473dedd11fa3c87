"""Mixing sources to target weights.

The words of each source are packed into fixed-length blocks.  The mix is a list of
slots, dealt out in shards: each shard draws how many of its slots go to each source,
and the n-th slot of a source takes the n-th block of a pseudorandom permutation of
that source's blocks, with a new permutation for each pass.  Slots and documents then
meet in a join on (source, block).  Everything derives from a seed and from counts, so
reruns and repeated tasks give the same mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.corpus import SPACE, keep, read_corpus, text_of, word_count

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Most times that a source, and so any of its documents, may be repeated.
MAX_REPEATS = 3
#: Words that one task packs in order; larger sources are packed in several lanes.
LANE_WORDS = 1 << 20
#: Sizes and targets of the sources are held by the driver and sent to tasks, a few ten bytes
#: for each; more sources are an error.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Source:
    """One source: its words, the words it should give, and its blocks and slots."""

    name: str | None
    size: int
    target: float
    lanes: int
    blocks: int = 0
    slots: int = 0


def share_out(sizes: list[int], weights: list[float], total: float, repeats: int = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight, no share above ``repeats`` times its size.

    What a full source cannot take goes to the others by weight, until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        scale = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * scale > repeats * sizes[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * scale
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def draw_counts(rng: np.random.Generator, slots: int, room: np.ndarray) -> np.ndarray:
    """A multinomial draw of ``slots`` by the room left, never more than the room."""
    counts = np.zeros_like(room)
    while slots:
        left = room - counts
        drawn = np.minimum(rng.multinomial(slots, left / left.sum()), left)
        counts += drawn
        slots -= int(drawn.sum())
    return counts


def shard_counts(shard: int, shards: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in one shard, and how many of them earlier shards hold.

    The range of shards is halved down to the one asked for, with a draw at each cut.
    So shards need not know each other, and their draws add up to each source's slots.
    """
    low, high, before = 0, shards, np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(np.random.default_rng([seed, low, high]), min((middle - low) * SHARD_SLOTS, int(slots.sum())), slots)
        if shard < middle:
            slots, high = left, middle
        else:
            before, slots, low = before + left, slots - left, middle
    return slots, before


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """The places of ``index`` in a pseudorandom permutation of range(size).

    A Feistel network permutes the next power of four; places outside the range walk on
    until they are inside.
    """
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for step in range(4):
            mixed = (right + key[todo] + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def _sources(sized: DataFrame, weights: tuple[float, ...]) -> list[Source]:
    """Sources by code point, NULL last, with their targets."""
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; mix by a coarser column")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    cycle = [weights[i % len(weights)] for i in range(len(found))]
    targets = share_out(sizes, cycle, sum(sizes))
    return [Source(r["source"], size, target, max(1, -(-size // LANE_WORDS)))
            for r, size, target in zip(found, sizes, targets)]


def _pieces(sized: DataFrame, sources: list[Source], block_words: int) -> DataFrame:
    """The part of each document in each block: row, s, lane, local block, start, words."""
    lanes = F.broadcast(sized.sparkSession.createDataFrame(
        [(s.name, i, s.lanes) for i, s in enumerate(sources)], "source string, s int, lanes int"))
    in_lane = Window.partitionBy("s", "lane").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.filter("size > 0").alias("d")
              .join(lanes.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")))
              .select("row", "size", "s", "key", F.pmod("key", F.col("lanes")).alias("lane"))
              .withColumn("at", F.coalesce(F.sum("size").over(in_lane), F.lit(0))))
    block = F.explode(F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)))
    start = F.greatest(F.lit(0), F.col("local") * block_words - F.col("at"))
    end = F.least(F.col("size"), (F.col("local") + 1) * block_words - F.col("at"))
    return (placed.withColumn("local", block)
            .select("row", "s", "lane", "local", start.alias("start"), (end - start).alias("words")))


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
             seed: int = 1) -> tuple[list[Source], DataFrame]:
    """The sources, and which part of which document each slot takes.

    ``sized`` has row (unique), key (a hash of the document), source and size in words.
    Documents are packed in the order of their keys, so the mix doesn't depend on how the
    input is split.  The plan has row, start and
    words (the part), pass (0 for a block's first use), shard and slot.
    """
    spark = sized.sparkSession
    sources = _sources(sized, weights)
    pieces = keep(_pieces(sized, sources, block_words), "mix_pieces")
    by_lane = Window.partitionBy("s").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (pieces.groupBy("s", "lane").agg((F.max("local") + 1).alias("blocks"))
             .withColumn("before", F.coalesce(F.sum("blocks").over(by_lane), F.lit(0))))
    blocks = {r["s"]: r["n"] for r in lanes.groupBy("s").agg(F.sum("blocks").alias("n")).collect()}
    counts = np.array([blocks.get(i, 0) for i in range(len(sources))], np.int64)
    slots = np.array([min(MAX_REPEATS * n, round(s.target * n / s.size)) if n else 0
                      for s, n in zip(sources, counts.tolist())], np.int64)
    shards = -(-int(slots.sum()) // SHARD_SLOTS)

    def deal(batches):
        for batch in batches:
            for shard in batch["id"].to_pylist():
                drawn, before = shard_counts(shard, shards, slots, seed)
                source = np.repeat(np.arange(len(drawn)), drawn)
                order = np.concatenate([b + np.arange(n) for b, n in zip(before, drawn)])
                taken, uses = np.empty_like(order), order // np.maximum(counts[source], 1)
                for s in np.unique(source):
                    own = source == s
                    key = np.uint64(seed * 1_000_003 + int(s) * 8191) + uses[own].astype(np.uint64) * np.uint64(0x5851F42D4C957F2D)
                    taken[own] = permuted(order[own] % counts[s], int(counts[s]), key)
                slot = np.random.default_rng([seed, shard]).permutation(len(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(source.astype(np.int32)), pa.array(taken), pa.array(uses),
                     pa.array(np.full(len(order), shard)), pa.array(slot)], ["s", "block", "pass", "shard", "slot"])

    dealt = spark.range(shards).mapInArrow(deal, "s int, block long, pass long, shard long, slot long")
    numbered = (pieces.join(lanes.select("s", "lane", "before"), ["s", "lane"])
                .withColumn("block", F.col("local") + F.col("before")))
    # Slots grow with the corpus, but Spark takes the few rows of shards for their size
    # and would broadcast them.
    return sources, numbered.join(dealt.hint("merge"), ["s", "block"]).select("row", "start", "words", "pass", "shard", "slot")


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return keep(docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("key"), F.col("source").cast("string").alias("source"),
                            word_count(text_of()).cast("long").alias("size"), *more), "mix_documents")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, in words.

    NULL texts have size 0 and give nothing; repeated rows count as documents of their
    own.  An empty table gives no rows.
    """
    sized = _sized(docs, F.col("doc_id"))
    sources, plan = mix_plan(sized.select("row", "key", "source", "size"), weights)
    totals = F.broadcast(sized.sparkSession.createDataFrame(
        [(s.name, s.size, s.target) for s in sources], "source string, source_size long, target double"))
    taken = plan.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "row", "left").alias("d")
            .join(totals.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document comes once per pass over its source.  Where a pass takes only some of
    its blocks, the row holds those parts, in order and with the white space between their words.
    ``n_chars``, where there is one, is set to the new length.
    """
    stored = _sized(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    _, plan = mix_plan(stored.select("row", "key", "source", "size"), weights)
    parts = plan.groupBy("row", "pass").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("start", "words"))).alias("parts"))
    # Cut where a word begins, so white space stays with the word before it.
    text = F.regexp_replace("doc.text", f"^{SPACE}+", "")
    words = F.split(text, f"(?<={SPACE})(?!{SPACE}|$)")
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        "words", p["start"].cast("int") + 1, p["words"].cast("int")))), "")
    mixed = (stored.join(parts, "row").withColumn("words", F.when(F.col("taken") < F.col("size"), words))
             .withColumn("text", F.when(F.col("taken") < F.col("size"), cut).otherwise(F.col("doc.text"))))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*(changed.get(c.lower(), F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def run_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the mix of the documents table takes from each document."""
    return mix_report(read_corpus(spark, source_dir))
