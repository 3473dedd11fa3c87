"""The n-gram join against comparing every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tillroll.llm import linking, ngram_join

DDL = "doc_id long, text string, size string, id string, component_id string"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3)))


def brute_force(rows) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((doc_id or 0, len(own), min((r[0] for r, g in zip(rows, group) if g == mine and r[0] is not None), default=0))
                  for (doc_id, _), own, mine in zip(rows, sets, group))


def documents():
    """Made-up texts: chains of edited copies, a passage that most share, short and odd ones."""
    rng = random.Random(8)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    common, rows = prose(40), []
    for _ in range(40):
        base = prose(rng.choice([20, 100, 300])) + common * rng.randrange(2)
        for _ in range(rng.choice([1, 1, 2, 12])):
            rows.append(" ".join(base))
            for _ in range(rng.choice([0, 1, 2, 4])):
                base[rng.randrange(len(base))] = f"x{rng.randrange(10**6)}"
    # Texts of 103 words have 100 shingles: a tail of 8 others leaves 92 of 108, 9 leave 91 of 109.
    exact = prose(103)
    rows += [" ".join(exact), " ".join(exact[:95] + prose(8)), " ".join(exact[:94] + prose(9)), "One two", "one TWO", "one two three", "É", "é", "", " \t", None]
    odd = [(None, "no id at all here"), (None, None), (3, rows[0]), (3, rows[0])]
    return list(enumerate(rows, 1)) + odd


@pytest.mark.parametrize("block", [256, 3])
def test_components(spark, monkeypatch, block):
    monkeypatch.setattr(linking, "BLOCK", block)
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in documents()], DDL).repartition(3)
    got = sorted(tuple(v or 0 for v in r) for r in ngram_join.similar_documents(docs).collect())
    assert got == brute_force(documents())
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_dear_candidates_need_more_matches():
    """Many sets that share a tenth of their elements, and two that are alike."""
    rng = np.random.default_rng(2)
    common = rng.integers(0, 1 << 62, 30)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 62, 270)])).astype(np.uint64) for _ in range(60)]
    sets.append(np.unique(np.concatenate([sets[7][:280], sets[8][:5]])))
    group = ngram_join.linked_groups(sets)
    assert group[60] == 7 and (group[:60] == np.arange(60)).all()


def test_common_shingles_go_last():
    """Shingles are marked by their highest bits; the order is otherwise kept."""
    shift = np.uint64(64 - ngram_join.MARK_BITS)
    own = np.arange(1, 20, dtype=np.uint64) << shift
    marks = np.zeros((1 << ngram_join.MARK_BITS) // 8, np.uint8)
    marks[0], marks[1] = 0b00001010, 0b00000001  # 1, 3 and 8
    got = (ngram_join.common_last(own, marks) >> shift).tolist()
    assert got == [i for i in range(1, 20) if i not in (1, 3, 8)] + [1, 3, 8]


@pytest.mark.parametrize("most", [1 << 23, 20, 0])
def test_quoted_passage(spark, monkeypatch, most):
    """Made-up texts of which most quote one passage, with any number of common shingles marked."""
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", 3)
    monkeypatch.setattr(ngram_join, "COMMON_SHINGLES", most)
    rng = random.Random(3)
    passage, rows = [f"p{i}" for i in range(60)], []
    for i in range(40):
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 8, 60, 90]))]
        rows += [" ".join(own + passage), " ".join(own[:-1] + passage)] if i % 3 else [" ".join(passage + own)]
    rows = list(enumerate(rows, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == brute_force(rows)
