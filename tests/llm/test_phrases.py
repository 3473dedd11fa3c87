"""Collocations against counting every phrase in a dictionary, and filters against exact counts."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.llm import phrases
from tillroll.llm.corpus import keep
from tillroll.llm.phrases import collocations
from tillroll.llm.quotient_filter import QuotientFilter, half_width, pack, unpack

DDL = "doc_id long, text string, lang string, f string, n string, size string"


@pytest.mark.parametrize("size, id_bits", [(2, 1), (2, 14), (3, 7), (5, 12), (5, 25), (2, 31)])
def test_filters_are_lossless(size, id_bits):
    rng = np.random.default_rng(size * id_bits)
    grams = rng.integers(0, 1 << id_bits, (size, 2000)) >> rng.integers(0, id_bits, 2000)
    half, shards = half_width(size, id_bits), []
    for own in np.split(grams, 4, axis=1):
        whole = QuotientFilter.of(*pack(list(own), id_bits))
        for cut in (0, min(3, half)):
            parts = [QuotientFilter.decode(half, cut, part, *held.encode(half, cut)) for part, held in whole.parts(cut, half)]
            assert all((getattr(QuotientFilter.merged(parts), name) == getattr(whole, name)).all() for name in ("left", "right", "counts"))
        shards.append(whole)
    merged = QuotientFilter.merged(shards)
    found = zip(map(tuple, unpack(merged.left, merged.right, size, id_bits).tolist()), merged.counts.tolist())
    assert dict(found) == collections.Counter(map(tuple, grams.T.tolist()))


def test_merging_takes_little_memory():
    """Merging needs little beside the filters and its result, however many n-grams there are."""
    rng = np.random.default_rng(3)
    grams = rng.integers(0, 3000, (2, 1 << 21))
    shards = [QuotientFilter.of(*pack(list(own), 20)) for own in np.split(grams, 4, axis=1)]
    tracemalloc.start()
    merged = QuotientFilter.merged(shards, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    ids, counts = np.unique(grams[0] << 20 | grams[1], return_counts=True)
    found = unpack(merged.left, merged.right, 2, 20)
    order = np.lexsort(found.T[::-1])
    assert (found[order, 0] << 20 | found[order, 1]).tolist() == ids[counts > 1].tolist()
    assert merged.counts[order].tolist() == counts[counts > 1].tolist()
    assert peak < sum(f.left.nbytes + f.right.nbytes + f.counts.nbytes for f in shards)


def brute_force(rows, least, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {long[i:i + k] for long in frequent for k in range(2, len(long)) for i in range(len(long) - k + 1)
                  if f[long] >= f[long[i:i + k]]}
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows():
    """Made-up texts in which some phrases return, with NULLs, repeated rows and odd characters."""
    rng = random.Random(5)
    fixed = ["New York City", "as far as I know", "la la la la la la", "É é É é", "a b c d e f g"]
    out = [(1, None, "en"), (2, "", None), (3, " ,.\n", "en"), (4, "Été\tx y;x\x0by", None)] * 2
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < .2 else f"w{int(rng.paretovariate(.6)) % 500}" for _ in range(60)]
        out.append((i, rng.choice([" ", ", ", "  ", "\t", "\n"]).join(" ".join(words[k:k + 6]) for k in range(0, 60, 6)),
                    rng.choice(["en", "en", "en", "de", None])))
    return out


@pytest.mark.parametrize("least, top, part_grams", [(5, 2000, 1 << 22), (12, 20, 64)])
def test_collocations(spark, least, top, part_grams):
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows()], DDL).repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least, top, part_grams).collect())
    expected = brute_force(rows(), least, top)
    assert len(expected) > 20 and got == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows()], DDL)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("doc_id < 5"), least=1000).count() == 0


def test_shards_take_little_space(spark):
    """A word of ordinary text takes less than two bytes, and all numbers return as they were."""
    rng = np.random.default_rng(4)
    places = rng.zipf(1.3, 200_000) % 50_000
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in own), "en") for own in places.reshape(100, -1).tolist()], "text string, lang string")
    [shard] = phrases._shards(docs.coalesce(1)).collect()
    assert len(shard["tokens"]) < 2 * len(places)
    tokens = phrases.expand(shard["tokens"], shard["length"])
    assert [shard["words"][t - 1].decode() for t in tokens[tokens > 0]] == [f"w{i}" for i in places]
    for numbers in ([], [0], [1, 255, 256, 1 << 25, (1 << 31) - 1]):
        assert phrases.expand(phrases.squeeze(np.array(numbers, np.int32)), len(numbers)).tolist() == numbers


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(0, 6, 1, 1).select(F.randstr(F.lit(8_000_000), F.lit(1)).cast("binary").alias("tokens"))
    stored = keep(rows, "large_rows", large_rows=True)
    [file] = stored.inputFiles()
    assert pq.read_metadata(file.removeprefix("file:")).num_row_groups > 1
    assert stored.count() == 6
