"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Texts are sets of five-word shingles, which weigh a little more where they repeat.  A ProbMinHash
signature samples shingles so that two texts agree in each place with their probability
Jaccard similarity.  Texts that agree in a whole band of places become candidates, and
candidates are linked when the Jaccard similarity of their shingle sets is 0.8 or more.
Linked texts form groups.

Copies of one text are sketched and compared once, and candidates meet in tasks that report
only who belongs together, never all pairs.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import keep, mixed, read_corpus, slices, text_of
from tillroll.llm.linking import common_elements, connected_groups, first_of_group, first_tasks, links, second_tasks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A shingle weighs 1, and up to this much more the more often its text repeats it.
REPEATS_WEIGH = 0.05
#: 25 bands of 5 places.  Two texts of similarity 0.8 agree in a place with a probability of 0.78
#: or more, whatever they repeat, and so share a band with 0.9998 or more.
BANDS, ROWS = 25, 5
FIRST_BANDS = 5

_U, _MASK = np.uint64, (1 << 64) - 1


def shingles(words: list[bytes]) -> np.ndarray:
    """A hash for each run of five words; shorter texts are one shingle, empty ones none."""
    hashes = np.fromiter(map(crc32, words), _U, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1 if words else 0, width, _U)
    for i in range(width):
        out = mixed(out * _U(0x9E3779B97F4A7C15) + hashes[i:i + len(out)])
    return out


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures of many weighted sets at once, one row per set.

    Each element arrives at random places of its set's signature, at exponential
    intervals that are shorter the more it weighs.  A place keeps its first arrival.
    An element stops once its time is past the latest place to be taken.
    """
    size = BANDS * ROWS
    first = np.full(texts * size, np.inf)
    chosen = np.zeros(texts * size, _U)
    times, step = np.zeros(len(elements)), 0
    while len(elements):
        random = mixed(elements + _U((2 * step + 1) * 0xD1342543DE82EF95 & _MASK))
        times = times - np.log(((random >> _U(11)).astype(float) + 1) / 2.0**53) / weights
        place = owners * size + (mixed(random + _U(0x632BE59BD9B4E019)) % _U(size)).astype(np.int64)
        np.minimum.at(first, place, times)
        won = first[place] == times
        chosen[place[won]] = elements[won]
        going = times < first.reshape(texts, size).max(1)[owners]
        elements, weights, owners, times = elements[going], weights[going], owners[going], times[going]
        step += 1
    return chosen.reshape(texts, size)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal places."""
    keys = np.tile(np.arange(BANDS, dtype=_U), (len(signature), 1))
    for i in range(ROWS):
        keys = mixed(keys * _U(0x9E3779B97F4A7C15) + signature[:, i::ROWS])
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: row, doc_id and text (a key of its words); with bands and set once per task and text."""
    def sketch(batches):
        known: set[bytes] = set()
        for batch in slices(batches, limit=4 << 20):
            keys, sets, weights, new = [], [], [], []
            for text in batch["text"].to_pylist():
                words = text.split()
                key = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                new.append(key not in known and bool(words))
                keys.append(key)
                if new[-1]:
                    known.add(key)
                    found, times = np.unique(shingles(words), return_counts=True)
                    sets.append(found)
                    weights.append(1 + REPEATS_WEIGH * (1 - 1 / times))
            bands = iter(())
            if sets:
                owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                bands = iter(_band_keys(signatures(np.concatenate(sets), np.concatenate(weights), owners, len(sets))))
            sets = iter(sets)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["text_hash"], pa.array(keys, pa.binary()),
                 pa.array([next(bands) if n else None for n in new], pa.list_(pa.int64())),
                 pa.array([np.unique(next(sets).astype(np.uint32)).tobytes() if n else None for n in new], pa.binary())],
                ["row", "doc_id", "text_hash", "text", "bands", "set"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text_of()).alias("text_hash"), text_of().cast("binary").alias("text"))
    return keep(rows.mapInArrow(sketch, "row long, doc_id long, text_hash long, text binary, bands array<long>, set binary"), "near_dedup")


def similar_groups(sets: list[np.ndarray], least: float = SIMILARITY) -> np.ndarray:
    """For each set the first one of its group, linked by Jaccard similarity."""
    common, sizes = common_elements(sets), np.array([len(s) for s in sets])
    return first_of_group(common >= least * (sizes[:, None] + sizes - common) - 1e-3)


def _grouped(docs: DataFrame) -> DataFrame:
    sketches = _sketches(docs)
    texts = keep(sketches.filter("bands IS NOT NULL").groupBy("text").agg(F.first("bands").alias("buckets"), F.first(F.octet_length("set") / 4).alias("size")), "near_dedup")
    first = keep(links(first_tasks(texts, FIRST_BANDS), sketches, similar_groups, np.uint32), "links")
    second = links(second_tasks(texts, connected_groups(first)), sketches, similar_groups, np.uint32)
    groups = connected_groups(reduce(DataFrame.union, (first, second)))
    members = sketches.select("row", "doc_id", "text_hash", "text").join(groups, "text", "left").select(
        "row", "doc_id", "text_hash", F.coalesce("group", "text").alias("group"))
    kept = members.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return members.join(kept, "group")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, group_id, group_size and kept.

    ``group_id`` is the smallest doc_id of the group, whose row is kept (NULL comes
    last; of rows that repeat an id one is kept).  Documents without a near duplicate
    are groups of one.  Texts under five words, and empty or NULL ones, only match
    texts of the same words.
    """
    return _grouped(docs).select("doc_id", F.col("keep.doc_id").alias("group_id"), "group_size",
                                 (F.col("row") == F.col("keep.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one of each group of near duplicates."""
    same = (F.col("id").eqNullSafe(F.col("doc_id"))) & (F.col("hash") == F.col("text_hash"))
    kept = _grouped(docs).filter("row = keep.row").select("doc_id", "text_hash")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).select(
        "doc", F.col("doc.doc_id").cast("long").alias("id"), F.xxhash64(text_of("doc.text")).alias("hash"))
    # Rows that repeat both id and text all find their kept row; one of them stays.
    return rows.join(kept, same, "left_semi").groupBy("id", "hash").agg(F.first("doc").alias("doc")).select("doc.*")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates in the documents table."""
    return near_duplicates(read_corpus(spark, source_dir))
