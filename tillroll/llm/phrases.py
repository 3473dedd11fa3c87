"""Mining collocations: phrases of two to five words that occur together far more often
than their parts would by chance.

A phrase can't be more frequent than any part of it, so the search narrows.  First only
frequent words get ids.  Then pairs of these are counted, and longer phrases only where
every pair in them is frequent.  Each shard of the corpus counts its n-grams in a quotient
filter, cut by quotient, and the sorted filters of all shards are merged part by part.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.corpus import keep, numbered, read_corpus, slices, text_of
from tillroll.llm.quotient_filter import SORTED_GRAMS, QuotientFilter, half_width, pack, unpack

MOST_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
#: Words that a shard holds before it is written.
SHARD_WORDS = 1 << 21
#: N-grams that one task merges, about.
PART_GRAMS = 1 << 22

#: Characters that end a piece of text; a phrase lies within one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ZSTD = pa.Codec("zstd")
_TO_STOP = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop for each end of a piece and of the text."""
    return text.lower().translate(_TO_STOP).replace(b".", b" . ").split() + [b"."]


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits in little space.

    Most are small, so all the first bytes, all the second ones and so on are compressed
    one after the other.
    """
    return _ZSTD.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T), asbytes=True)


def expand(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``squeeze`` was given."""
    planes = np.frombuffer(_ZSTD.decompress(data, 4 * count), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(count)


def _shards(docs: DataFrame) -> DataFrame:
    """The corpus as numbers: shard, lang, words, their counts, and ``length`` squeezed
    tokens, which are places in ``words`` from 1, or 0 for the end of a piece."""
    def code(batches):
        task, number = TaskContext.get().partitionId(), count()
        held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}

        def flush(lang: str) -> pa.RecordBatch:
            places, tokens = held.pop(lang)
            own = np.concatenate(tokens)
            times = np.bincount(own, minlength=len(places))
            return pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | next(number)]), pa.array([lang]), pa.array([list(places)[1:]], pa.list_(pa.binary())),
                 pa.array([times[1:]], pa.list_(pa.int64())), pa.array([len(own)]), pa.array([squeeze(own)], pa.binary())],
                ["shard", "lang", "words", "counts", "length", "tokens"])

        size: defaultdict[str, int] = defaultdict(int)
        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if lang not in held:
                    held[lang] = defaultdict(count().__next__), []
                    size[lang] = held[lang][0][b"."]  # the first place, 0
                words = split_words(text)
                held[lang][1].append(np.fromiter(map(held[lang][0].__getitem__, words), np.int32, len(words)))
                size[lang] += len(words)
                if size[lang] > SHARD_WORDS:
                    yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_of().cast("binary").alias("text"))
    return keep(rows.mapInArrow(code, "shard long, lang string, words array<binary>, counts array<long>, length long, tokens binary"),
                "phrase_shards", large_rows=True)


def _coded(shards: DataFrame, local: DataFrame, words: DataFrame) -> DataFrame:
    """Each shard's tokens as ids of frequent words; a 0 stands for any others between them."""
    known = local.join(words, ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known"))

    def code(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                known = batch["known"][i].values
                ids = np.zeros(batch["size"][i].as_py() + 1, np.int32)
                ids[np.asarray(known.field("place")) + 1] = np.asarray(known.field("id"))
                own = ids[expand(batch["tokens"][i].as_py(), batch["length"][i].as_py())]
                own = own[(own > 0) | (np.concatenate([[0], own[:-1]]) > 0)]
                yield pa.RecordBatch.from_arrays([pa.array([batch["shard"][i].as_py()]), pa.array([batch["lang"][i].as_py()]),
                                                  pa.array([len(own)]), pa.array([squeeze(own)], pa.binary())],
                                                 ["shard", "lang", "length", "ids"])

    return keep(shards.select("shard", "lang", "length", "tokens", F.size("words").alias("size")).join(known, "shard")
                .mapInArrow(code, "shard long, lang string, length long, ids binary"), "phrase_ids", large_rows=True)


FILTERS = "shard long, lang string, size int, part int, entries int, runs binary, low binary, right binary, counts binary"


def _count(coded: DataFrame, sizes: range, id_bits: int, part_bits: int) -> DataFrame:
    """Filters of each shard's n-grams.  A shard with ``pairs`` counts only n-grams in
    which every two neighbours are one of them."""
    def tally(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids = expand(batch["ids"][i].as_py(), batch["length"][i].as_py()).astype(np.int64)
                linked = (ids[:-1] > 0) & (ids[1:] > 0)
                if "pairs" in batch.schema.names:
                    pairs = np.sort(np.concatenate([np.frombuffer(p, np.int64) for p in batch["pairs"][i].as_py()]))
                    own = ids[:-1] << 32 | ids[1:]
                    linked &= pairs[np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)] == own
                for size in (s for s in sizes if s <= len(ids)):
                    start = np.flatnonzero(np.all([linked[k:len(ids) - size + 1 + k] for k in range(size - 1)], axis=0))
                    half = half_width(size, id_bits)
                    cut = min(part_bits, half)
                    grams = QuotientFilter.merged([
                        QuotientFilter.of(*pack([ids[some + k] for k in range(size)], id_bits))
                        for some in np.split(start, range(SORTED_GRAMS, len(start), SORTED_GRAMS))])
                    rows = [(batch["shard"][i].as_py(), batch["lang"][i].as_py(), size, part, *held.encode(half, cut))
                            for part, held in grams.parts(cut, half)]
                    yield from pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema).to_batches()

    names = [f.split()[0] for f in FILTERS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()] + [pa.binary()] * 4)))
    return coded.mapInArrow(tally, FILTERS)


def _merge(filters: DataFrame, id_bits: int, part_bits: int, least: int) -> DataFrame:
    """The n-grams found ``least`` times or more: ids and f, in rows without a shard.  A
    row for each shard lists the frequent pairs that it holds."""
    def merge(table: pa.Table) -> pa.Table:
        size, part, lang = (table[c][0].as_py() for c in ("size", "part", "lang"))
        half = half_width(size, id_bits)
        cut = min(part_bits, half)
        own = [QuotientFilter.decode(half, cut, part, *(table[c][i].as_py() for c in ("entries", "runs", "low", "right", "counts")))
               for i in range(table.num_rows)]
        whole = QuotientFilter.merged(own, least)
        grams = unpack(whole.left, whole.right, size, id_bits)
        rows = [{"shard": None, "lang": lang, "pairs": None,
                 "grams": [{"ids": ids, "f": f} for ids, f in zip(grams.tolist(), whole.counts.tolist())]}]
        if size == 2 and len(grams):
            frequent = np.sort(grams[:, 0] << 32 | grams[:, 1])
            for shard, held in zip(table["shard"].to_pylist(), own):
                pairs = unpack(held.left, held.right, size, id_bits)
                pairs = pairs[:, 0] << 32 | pairs[:, 1]
                pairs = pairs[frequent[np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)] == pairs]
                if len(pairs):
                    rows.append({"shard": shard, "lang": lang, "pairs": pairs.tobytes(), "grams": None})
        return pa.Table.from_pylist(rows, pa.schema([
            ("shard", pa.int64()), ("lang", pa.string()), ("pairs", pa.binary()),
            ("grams", pa.list_(pa.struct([("ids", pa.list_(pa.int64())), ("f", pa.int64())])))]))

    return keep(filters.groupBy("lang", "size", "part").applyInArrow(
        merge, "shard long, lang string, pairs binary, grams array<struct<ids: array<long>, f: long>>"), "phrase_counts", large_rows=True)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, part_grams: int = PART_GRAMS) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words found ``least`` times or more in a language (lang,
    phrase, size and f), and the number of words of each language (lang and n)."""
    shards = _shards(docs)
    local = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "shard", "lang", F.col("pos").alias("place"), F.col("col.words").cast("string").alias("word"), F.col("col.counts").alias("f"))
    totals = keep(local.groupBy("lang", "word").agg(F.sum("f").alias("f")), "phrase_words")
    sizes = totals.groupBy("lang").agg(F.sum("f").alias("n"))
    words = keep(numbered(totals.filter(F.col("f") >= least).sortWithinPartitions("lang"), "lang", "phrase_words")
                 .select("lang", "word", "f", (F.col("at") + 1).alias("id")), "phrase_words")
    id_bits = int(words.agg(F.coalesce(F.max("id"), F.lit(1))).first()[0]).bit_length()
    part_bits = max(0, (sizes.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0] // part_grams).bit_length())

    coded = _coded(shards, local, words.select("lang", "word", "id"))
    pairs = _merge(_count(coded, range(2, 3), id_bits, part_bits), id_bits, part_bits, least)
    held = pairs.filter("shard IS NOT NULL").groupBy("shard").agg(F.collect_list("pairs").alias("pairs"))
    longer = _merge(_count(coded.join(held, "shard"), range(3, MOST_WORDS + 1), id_bits, part_bits), id_bits, part_bits, least)

    grams = pairs.select("lang", "grams").union(longer.select("lang", "grams")).select("lang", F.inline("grams"))
    named = (grams.select("lang", "ids", "f", F.posexplode("ids").alias("place", "id")).join(words.drop("f"), ["lang", "id"])
             .groupBy("lang", "ids", "f").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
             .select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("ids").alias("size"), "f"))
    one = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f")
    return keep(named.union(one), "phrases"), sizes


def _run(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, part_grams: int = PART_GRAMS) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    Words are what blanks, tabs and the ends of pieces separate, with A-Z in lower case.
    ``a`` counts the phrase, ``l`` and ``r`` its parts before and after the cut where the
    score is lowest (the first of equal ones), and ``n`` the words of the language.  The
    score is 1000 * a * n / (l * r), rounded down.  A phrase that lies inside a longer one
    of the same count is left out.  A NULL language is ``und``; NULL and empty texts have
    no words; repeated rows count each time.  Ties in score go to the higher count, then
    to the first phrase in byte order.
    """
    phrases, sizes = frequent_phrases(docs, least, part_grams)
    long = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    inner = (long.filter("size > 2").select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("own"))
             .select("lang", "f", "words", "own", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("own") + 1)).alias("first"))
             .groupBy("lang", _run(F.col("words"), F.col("first"), F.col("own")).alias("phrase")).agg(F.max("f").alias("longer")))
    whole = long.join(inner, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < f")
    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size").select(
        "lang", "phrase", "a", "k", _run(F.col("words"), F.lit(1), F.col("k")).alias("head"),
        _run(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
              .join(sizes, "lang")
              .withColumn("score", F.expr("(CAST(a AS DECIMAL(18,0)) * CAST(n AS DECIMAL(16,0)) * 1000BD) "
                                          "div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language in the documents table."""
    return collocations(read_corpus(spark, source_dir))
