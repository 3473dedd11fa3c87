"""Joining documents that share most of their word n-grams, by adaptive multi-match prefixes.

A document is the set of its four-word shingles, in the order of their hashes.  Two sets
with a Jaccard similarity of 0.85 or more differ in few shingles, so of the first of them,
the prefixes, they must share some; and the longer the prefixes, the more.  Prefixes start
short.  Where they leave a document with candidates that would be dear to verify, they grow
and more matches are asked for:

1. A short prefix of every document.  One with too many shingles that no other document
   has there can't be linked to any; these are most.
2. All shingles of the documents that are left, in the same way.  This also tells which
   shingles are common.  They go last from here on, as a passage that many documents quote
   would otherwise bring all of these together.
3. Documents that share a shingle of their shortest prefixes meet in tasks.  There each
   one's prefix grows while its candidates would cost more than that to verify.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import keep, mixed, read_corpus, slices, text_of
from tillroll.llm.linking import common_elements, connected_groups, first_of_group, first_tasks, links, second_tasks

SHINGLE_WORDS = 4
#: Two documents are linked when they share this many percent of their shingles together.
PERCENT = 85
#: Shingles that the first prefixes must share, in percent of a document's.
FIRST_MATCHES = 5
FIRST_BUCKETS = 5
#: Bits of a bitmap that marks texts or shingles, as a power of two.
MARK_BITS = 26
#: Shingles of fewer texts than this aren't common, and at most so many are marked as common.
COMMON_TEXTS, COMMON_SHINGLES = 16, 1 << 23
#: Words whose hashes a task remembers.
KNOWN_WORDS = 1 << 20


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


def shingle_sets(texts: list[list[bytes]], hashes: dict[bytes, int]) -> list[np.ndarray]:
    """The sorted hashes of each text's shingles; fewer words are one shingle, none are none.

    All texts are hashed in one go, as if they were one; shingles across their ends are left out.
    """
    sizes = [len(words) for words in texts]
    own = np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), np.uint64, sum(sizes))
    own = np.concatenate([own, np.zeros(SHINGLE_WORDS, np.uint64)])
    rolled = np.zeros(len(own) - SHINGLE_WORDS, np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(rolled)]
    rolled, sets, start = mixed(rolled), [], 0
    for size in sizes:
        if size >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[start:start + size - SHINGLE_WORDS + 1]))
        else:
            short = np.full(1, size, np.uint64)
            for value in own[start:start + size]:
                short = mixed(short) * np.uint64(0x9E3779B97F4A7C15) + value
            sets.append(short[:size])
        start += size
    return sets


def spare(size):
    """How many shingles of a document a linked one may lack."""
    return size * (100 - PERCENT) // 100


def _sets(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """doc_id, text (a key of its words, NULL if it has none), size, and its first prefix.

    With ``wanted``, only texts that may be among these are given, with their whole sets.
    A task gives each text's shingles once.
    """
    def sketch(batches):
        hashes, known = _WordHashes(), {}
        for batch in slices(batches, limit=4 << 20):
            texts, keys, new = [t.lower().split() for t in batch["text"].to_pylist()], [], []
            for words in texts:
                key = hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None
                new.append(key is not None and key not in known and (wanted is None or _is_marked(wanted, key)))
                if new[-1]:
                    known[key] = 0
                keys.append(key)
            sets = shingle_sets([words for words, own in zip(texts, new) if own], hashes)
            known.update((key, len(own)) for key, own in zip([k for k, own in zip(keys, new) if own], sets))
            if wanted is None:
                sets = [own[:spare(len(own)) + max(1, len(own) * FIRST_MATCHES // 100)] for own in sets]
            left = iter(sets)
            out = pa.table({"doc_id": batch["doc_id"], "text": pa.array(keys, pa.binary()),
                            "size": pa.array([known.get(key, 0) for key in keys], pa.int64()),
                            "set": pa.array([next(left).tobytes() if own else None for own in new], pa.binary())})
            yield from (out if wanted is None else out.filter(pa.array(new, pa.bool_()))).to_batches()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, text binary, size long, set binary")


def _marks(rows: DataFrame, bit: Column) -> np.ndarray:
    """A bitmap of 8 MB, whatever the number of rows, in which each one's bit is set.

    Tasks use it to pass over most other texts before anything is shuffled, and to order
    shingles.  Rows may share a bit, which costs time but changes no result.
    """
    bit = bit + 1
    parts = rows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in parts:
        own = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(own):row["part"] * len(own)] = own
    return marks


def _text_marks(texts: DataFrame) -> np.ndarray:
    return _marks(texts, F.shiftright(F.conv(F.hex(F.substring("text", 1, 4)), 16, 10).cast("long"), 32 - MARK_BITS))


def _common_marks(counts: DataFrame) -> np.ndarray:
    """Marks of the most common shingles, as many as leave most of the bitmap empty."""
    common, level = counts.filter("shingle IS NOT NULL"), F.floor(F.log2("n"))
    lowest, total = 64, 0
    for row in sorted(common.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON_SHINGLES:
            break
        lowest = row["level"]
    return _marks(common.filter(level >= lowest), F.shiftrightunsigned("shingle", 64 - MARK_BITS))


def _is_marked(marks: np.ndarray, key: bytes) -> bool:
    bit = int.from_bytes(key[:4], "big") >> (32 - MARK_BITS)
    return bool(marks[bit >> 3] >> (bit & 7) & 1)


def common_last(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles in their order, but with those marked as common after the others."""
    bits = (shingles >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return shingles[np.argsort(common[bits >> 3] >> (bits & 7).astype(np.uint8) & 1, kind="stable")]


def _ordered(sets: DataFrame, wanted: np.ndarray, common: np.ndarray) -> DataFrame:
    """The sets of texts that may be among those wanted, common shingles last."""
    def order(batches):
        for batch in batches:
            batch = batch.filter(pa.array([_is_marked(wanted, key) for key in batch["text"].to_pylist()], pa.bool_()))
            own = [common_last(np.frombuffer(s, np.uint64), common).tobytes() for s in batch["set"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("set"), "set", pa.array(own, pa.binary()))

    return sets.mapInArrow(order, sets.schema)


def _shingles(sets: DataFrame, shortest: bool = False) -> DataFrame:
    """A row for each shingle of each set, or of the prefix that must share one: id, shingle."""
    def spread(batches):
        for batch in batches:
            own = [np.frombuffer(s, np.int64) for s in batch["set"].to_pylist()]
            if shortest:
                own = [s[:spare(size) + 1] for s, size in zip(own, batch["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["id"].to_numpy(), [len(s) for s in own])),
                                              pa.array(np.concatenate(own))], ["id", "shingle"])

    return sets.filter("set IS NOT NULL").select(F.xxhash64("text").alias("id"), "size", "set").mapInArrow(
        spread, "id long, shingle long")


def _counts(sets: DataFrame) -> DataFrame:
    """How many shingles each text has alone (id, n), and how many texts have each common one (shingle, n)."""
    alone = F.col("id") == F.col("last")
    return keep(_shingles(sets).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.count("*").alias("n"))
                .filter(alone | (F.col("n") >= COMMON_TEXTS))
                .groupBy(F.when(alone, F.col("id")).alias("id"), F.when(~alone, F.col("shingle")).alias("shingle"))
                .agg(F.sum(F.when(alone, 1).otherwise(F.col("n"))).alias("n")), "ngram_join")


def _with_company(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """The texts whose shingles here are not too often theirs alone: text."""
    alone = counts.filter("id IS NOT NULL").select("id", F.col("n").alias("alone"))
    texts = sets.filter("set IS NOT NULL").select("text", "size", F.xxhash64("text").alias("id")).distinct()
    return keep(texts.join(alone, "id", "left").filter(
        F.coalesce("alone", F.lit(0)) <= F.floor(F.col("size") * (100 - PERCENT) / 100)).select("text"), "ngram_join")


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one of its group.

    Every set starts with the prefix that must share one shingle.  A set whose candidates
    hold more shingles than its prefix would gain must share eight times as many, up to
    its whole set.  Two sets are verified when they share as many as the lesser asks for.
    """
    sizes = np.array([len(s) for s in sets])
    most = sizes - spare(sizes)
    matches = np.ones(len(sets), int)
    while True:
        shared = common_elements([s[:spare(len(s)) + m] for s, m in zip(sets, matches.tolist())])
        candidates = shared >= np.minimum.outer(matches, matches)
        np.fill_diagonal(candidates, False)
        dear = (candidates @ sizes > len(sets) * matches) & (matches < most)
        if not dear.any():
            break
        matches = np.where(dear, np.minimum(matches * 8, most), matches)
    checked = np.flatnonzero(candidates.any(1))
    linked = np.zeros(candidates.shape, bool)
    if len(checked):
        common = common_elements([sets[i] for i in checked]).astype(np.int64)
        own = sizes[checked]
        linked[np.ix_(checked, checked)] = 100 * common >= PERCENT * (own[:, None] + own - common)
    return first_of_group(linked & candidates)


def _buckets(sets: DataFrame) -> DataFrame:
    """Texts with the buckets in which they meet all that share a shingle of the shortest prefix.

    A shingle's bucket is the first text that has it, so that the many shingles which two
    similar texts share bring them together only a few times.
    """
    postings = keep(_shingles(sets, shortest=True).distinct(), "ngram_join")
    first = keep(postings.groupBy("shingle").agg(F.min("id").alias("bucket"), F.max("id").alias("last")).filter(
        "bucket < last").select("shingle", "bucket"), "ngram_join")
    meet = postings.join(first, "shingle").groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    return keep(sets.select("text", "size", F.xxhash64("text").alias("id")).distinct().join(meet, "id").select(
        "text", "size", "buckets"), "ngram_join")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  Words are in lower case (A-Z).  A document
    of one to three words is one shingle.  Without words, or with a NULL text, it has none
    and is linked with nothing.  A NULL doc_id counts only where a component has no other.
    """
    rows = keep(_sets(docs), "ngram_join")
    sets = keep(_sets(docs, _text_marks(_with_company(rows, _counts(rows)))), "ngram_join")
    counts = _counts(sets)
    left = _with_company(sets, counts)
    sets = keep(_ordered(sets, _text_marks(left), _common_marks(counts)).join(left, "text", "left_semi"), "ngram_join")
    texts = _buckets(sets)
    first = keep(links(first_tasks(texts, FIRST_BUCKETS), sets, linked_groups, np.uint64), "links")
    second = links(second_tasks(texts, connected_groups(first)), sets, linked_groups, np.uint64)
    groups = connected_groups(reduce(DataFrame.union, (first, second)))
    members = rows.select("doc_id", "text", "size").join(groups, "text", "left").select(
        "doc_id", "size", F.coalesce("group", "text").alias("group"))
    component = members.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return members.join(component, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of the documents table's n-gram join."""
    return similar_documents(read_corpus(spark, source_dir))
