"""Merkle proofs against a tree built level by level."""

from __future__ import annotations

import hashlib

import pytest

from tillroll.llm.merkle import append_log, dataset_proofs, fold, leaf_digest, node_place, siblings

DDL = "doc_id long, text string, source string, lang string, n_chars long, proof string, at string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (row[0], row[2], row[3], row[4], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            other = place ^ 1
            proofs[i].append(nodes[other] if other < len(nodes) else "")
        places = [p // 2 for p in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def test_log_places():
    """Every node of trees of 1 to 40 leaves lies where its closed form says."""
    for n in range(1, 41):
        levels = (n - 1).bit_length()
        leaves = [hashlib.sha256(bytes([i])).digest() for i in range(n)]
        log = append_log(leaves, levels)
        root, proofs = tree([d.hex() for d in leaves])
        assert log[-32:].hex() == root and len(log) == 32 * (node_place(levels, 0, n) + 1)
        assert [siblings(log, i, n, levels) for i in range(n)] == proofs


# Made-up rows: NULLs, an empty text, repeated rows and ids, and one dominant language.
ROWS = ([(i, f"text {i}", "web", "en", i, "x", "x") for i in range(75, 5, -1)]
        + [(1, None, None, None, None, "x", "x"), (2, "", "a", "", 0, "x", "x"), (3, "é😀", "a", "de", 2, "x", "x"),
           (None, "no id", "a", "de", 5, "x", "x"), (3, "é😀", "a", "de", 2, "x", "x"), (3, "other", "a", "de", 5, "x", "x")])


@pytest.mark.parametrize("height", [2, 12])
def test_proofs(spark, height):
    docs = spark.createDataFrame(ROWS, DDL).repartition(5).withColumn("received", leaf_digest())
    by_lang = {}
    for row in ROWS:
        by_lang.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(by_lang[lang])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    expected = sorted((str(lang), x[2], trees[lang][0], root, proof + above[i]) for i, lang in enumerate(langs)
                      for x, proof in zip(sorted(by_lang[lang]), trees[lang][1]))
    proofs = dataset_proofs(docs, "received", height=height)
    got = proofs.withColumn("folded", fold(proofs["received"], proofs["proof"], proofs["path"])).collect()
    assert sorted((str(r["lang"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == expected
    assert all(r["folded"] == root and r["received"] == r["leaf"] for r in got)


def test_altered_row_and_empty_table(spark):
    docs = spark.createDataFrame(ROWS, DDL)
    assert dataset_proofs(docs.limit(0)).count() == 0
    proofs = dataset_proofs(docs.filter("doc_id > 70"))
    altered = proofs.withColumn("folded", fold(leaf_digest(("doc_id",)), proofs["proof"], proofs["path"]))
    assert altered.filter("folded = root").count() == 0
    alone = dataset_proofs(docs.filter("doc_id = 70")).first()
    assert alone["leaf"] == alone["root"] and alone["proof"] == []
