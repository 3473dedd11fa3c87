"""Inputs that once took too long, gave another result when split differently, or lost links."""

from __future__ import annotations

import random
import string

from tillroll.llm import line_dedup, mixing, near_dedup, secrets

DDL = "doc_id long, text string, source string, n_lines_removed string"


def texts(n: int, words: int, seed: int = 4):
    rng = random.Random(seed)
    return [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(words))), rng.choice("abc"), "x") for i in range(n)]


def test_mix_does_not_depend_on_the_split(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANE_WORDS", 1000)
    rows = texts(300, 100)
    reports = [sorted(map(tuple, mixing.mix_report(spark.createDataFrame(own, DDL).repartition(parts)).collect()))
               for own, parts in ((rows, 1), (rows[::-1], 7))]
    assert reports[0] == reports[1] and sum(r[-1] for r in reports[0]) > 0


def test_mix_of_many_sources(spark):
    docs = spark.range(10_500).selectExpr("id AS doc_id", "'one two three' AS text", "CAST(id AS string) AS source")
    got = mixing.mix_report(docs).agg({"taken": "sum"}).first()
    assert abs(got[0] - 31_500) < 3_500


def test_long_log_and_long_key(spark):
    """A made-up log of 50,000 lines that two documents share, and a made-up key of 20,000 characters."""
    rng = random.Random(1)
    log = "\n".join(f"event {rng.randrange(10**9)}" for _ in range(50_000))
    out = line_dedup.remove_repeated_passages(spark.createDataFrame([(1, log, "a", "x"), (2, f"new\n{log}\nend", "a", "x")], DDL))
    assert out.columns == ["doc_id", "text", "source", "n_lines_removed"]
    assert {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in out.collect()} == {1: (log, 0), 2: ("new\nend", 50_000)}
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(20_000)) + "tEsT1"
    (found,) = secrets.find_secrets(spark.createDataFrame([(1, f"blob {key} end", "a", "x")], DDL)).first()["found"]
    assert (found["start"], found["end"]) == (5, 5 + len(key))


def test_repeated_passages_keep_near_duplicates_linked(spark):
    """Pairs at a similarity of about 0.82, in which one text repeats half of the common words 20 times."""
    rng, rows = random.Random(6), []
    for pair in range(60):
        common = [f"p{pair}w{i}" for i in range(200)]
        own = [[f"p{pair}{side}{i}" for i in range(18)] for side in "ab"]
        rows.append((2 * pair, " ".join(common[:100] * 20 + common[100:] + own[0]), "a", "x"))
        rows.append((2 * pair + 1, " ".join(common + own[1]), "a", "x"))
    rng.shuffle(rows)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, DDL)).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {i: i // 2 * 2 for i in range(120)}
