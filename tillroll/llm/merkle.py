"""A Merkle manifest of a dataset: one root for all documents, and a proof for each.

Every document is a leaf.  The leaves of a language form a binary tree, and the roots of
these trees, in the order of languages, form one more.  Trees are built by builders that
each own an aligned run of leaves.  A builder appends a node to its log as soon as the
node is complete, which is postorder.  The place of any node in the log follows from the
sizes of the subtrees before it, so proofs find siblings without an index.  The roots of
the builders' subtrees are the leaves of the next tier of builders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import keep, numbered

#: A builder owns 2 ** BUILDER_LEVELS leaves, 4096.
BUILDER_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32


def leaf_digest(fields: Iterable[str | Column] = FIELDS) -> Column:
    """SHA-256 of a row in lowercase hex: each field as ``<bytes>:<value>``, NULL as ``-``."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def leaf_place(leaf: int) -> int:
    """Where a log holds its n-th leaf: after the complete subtrees to the left, of
    2 ** (level + 1) - 1 nodes for each bit of n."""
    return 2 * leaf - leaf.bit_count()


def node_place(level: int, index: int, leaves: int) -> int:
    """Where a log of ``leaves`` leaves holds a node: ``level`` places after its last leaf,
    because all nodes that end with one leaf are completed in a row."""
    return leaf_place(min((index + 1) << level, leaves) - 1) + level


def levels_above(leaves: int) -> int:
    return (leaves - 1).bit_length()


def append_log(leaves: list[bytes], levels: int) -> bytes:
    """The digests of a tree ``levels`` high, in the order in which its nodes complete."""
    log, waiting = [], []
    for number, digest in enumerate(leaves):
        log.append(digest)
        waiting.append(digest)
        last = number == len(leaves) - 1
        for level in range(levels):
            right = number >> level & 1
            if not (right or last):
                break
            children = waiting[-2:] if right else waiting[-1:]
            del waiting[-len(children):]
            log.append(hashlib.sha256("".join(c.hex() for c in children).encode()).digest())
            waiting.append(log[-1])
    return b"".join(log)


def siblings(log: bytes, leaf: int, leaves: int, levels: int) -> list[str]:
    """The sibling of each node from a leaf to the top, in hex; empty where there is none."""
    found = []
    for level in range(levels):
        other = leaf >> level ^ 1
        at = DIGEST * node_place(level, other, leaves) if other << level < leaves else None
        found.append("" if at is None else log[at:at + DIGEST].hex())
    return found


def _own_levels(n: int, height: int) -> int:
    """Levels that a builder adds in a tree whose tier has n nodes."""
    return min(height, levels_above(n))


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The logs of all builders, tier by tier: tree, at (the builder), n (nodes of the
    tree in the tier), log and top.  ``nodes`` has tree, at, n and digest (hex)."""
    def build(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["at"].to_pylist(), table["digest"].to_pylist()))
        n = table["n"][0].as_py()
        log = append_log([bytes.fromhex(digest) for _, digest in rows], _own_levels(n, height))
        return pa.table({"tree": table["tree"][:1], "at": pa.array([rows[0][0] >> height], pa.int64()),
                         "n": pa.array([n], pa.int64()), "log": pa.array([log], pa.binary()), "top": [log[-DIGEST:].hex()]})

    tiers: list[DataFrame] = []
    while True:
        logs = nodes.select("tree", "at", "n", "digest").groupBy("tree", _builder("at", height)).applyInArrow(
            build, "tree string, at long, n long, log binary, top string")
        tiers.append(keep(logs, "merkle_logs"))
        unfinished = tiers[-1].filter(F.col("n") > 1 << height)
        if unfinished.isEmpty():
            return tiers
        nodes = unfinished.select("tree", "at", F.ceil(F.col("n") / (1 << height)).alias("n"),
                                  F.col("top").alias("digest"))


def _builder(at: str, height: int) -> Column:
    return F.shiftright(at, height).alias("builder")


def _prove(rows: DataFrame, logs: DataFrame, height: int) -> DataFrame:
    """``rows`` (with tree and at) with ``proof`` and ``path`` up to the root.

    ``logs`` are the builders above them, with their own proof and path.  A builder
    meets its rows only, at most 2 ** height of them.
    """
    schema = rows.withColumns({"proof": F.array().cast("array<string>"), "path": F.array().cast("array<boolean>")}).schema

    def extract(own: pa.Table, above: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.append_column("proof", pa.array([], pa.list_(pa.string()))).append_column(
                "path", pa.array([], pa.list_(pa.bool_())))
        builder = above.to_pylist()[0]
        first, levels = builder["at"] << height, _own_levels(builder["n"], height)
        leaves = min(1 << height, builder["n"] - first)
        places = [at - first for at in own["at"].to_pylist()]
        proofs = [siblings(builder["log"], place, leaves, levels) + builder["proof"] for place in places]
        paths = [[bool(place >> level & 1) for level in range(levels)] + builder["path"] for place in places]
        return own.append_column("proof", pa.array(proofs, pa.list_(pa.string()))).append_column(
            "path", pa.array(paths, pa.list_(pa.bool_())))

    return rows.groupBy("tree", _builder("at", height)).cogroup(logs.groupBy("tree", F.col("at").alias("builder"))).applyInArrow(
        extract, schema)


def _descend(tiers: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The lowest tier's logs with their proofs; ``roots`` has those of each whole tree."""
    proved = None
    for tier in reversed(tiers):
        top = tier.filter(F.col("n") <= 1 << height).alias("t").join(
            roots.alias("r"), F.col("t.tree").eqNullSafe(F.col("r.tree"))).select("t.*", "r.proof", "r.path")
        if proved is not None:
            inner = _prove(tier.filter(F.col("n") > 1 << height).select("tree", "at"), proved, height)
            top = top.unionByName(tier.alias("t").join(
                inner.alias("i"), F.col("t.tree").eqNullSafe(F.col("i.tree")) & (F.col("t.at") == F.col("i.at")))
                .select("t.*", "i.proof", "i.path"))
        proved = top
    return proved


def fold(leaf: Column, proof: Column, path: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    steps = F.arrays_zip(proof.alias("other"), path.alias("right"))
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(
        F.when(step["right"], F.concat(step["other"], digest)).otherwise(F.concat(digest, step["other"])), 256))


def dataset_proofs(docs: DataFrame, *carried: str, height: int = BUILDER_LEVELS) -> DataFrame:
    """Per document: doc_id, lang, leaf, subroot (of its language), root, proof and path.

    ``proof`` lists the siblings from the leaf to the root, empty where a node has none,
    and ``path`` says whether the node is the right one of its pair; ``fold`` computes the
    root from them.  Columns named in ``carried`` come along unchanged.

    Leaves are ordered by doc_id, NULL first, then by digest.  So rows that repeat an id
    are leaves of their own, in an order that doesn't depend on the input's.  A NULL
    language has a tree of its own, before the others.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("tree"),
                       leaf_digest().alias("digest"), *(F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carried)))
    leaves = keep(numbered(rows.repartitionByRange("tree", "doc_id", "digest").sortWithinPartitions("tree", "doc_id", "digest"),
                           "tree", "merkle_rows"), "merkle_leaves")
    trees = _tiers(leaves, height)
    # The roots of the languages are the leaves of the last tree, in order.
    subroots = reduce(DataFrame.union, (t.filter(F.col("n") <= 1 << height).select("tree", "top") for t in trees))
    ordered = subroots.repartitionByRange("tree").sortWithinPartitions("tree").select(
        F.lit("all").alias("forest"), F.col("tree").alias("lang"), F.col("top").alias("digest"))
    langs = keep(numbered(ordered, "forest", "merkle_rows").withColumnRenamed("forest", "tree"), "merkle_leaves")
    forest = _tiers(langs, height)
    root = forest[-1].select("tree", "top")
    whole = langs.sparkSession.createDataFrame([("all", [], [])], "tree string, proof array<string>, path array<boolean>")
    proofs = _prove(langs.select("tree", "at", "lang", "digest"), _descend(forest, whole, height), height)
    known = keep(proofs.join(root, "tree").select(
        F.col("lang").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), "proof", "path"), "merkle_roots")
    found = _prove(leaves.drop("n"), _descend(trees, known, height), height)
    return found.alias("f").join(known.alias("k"), F.col("f.tree").eqNullSafe(F.col("k.tree"))).select(
        "doc_id", F.col("f.tree").alias("lang"), F.col("digest").alias("leaf"), "subroot", "root", "f.proof", "f.path",
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried)))
