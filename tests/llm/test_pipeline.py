"""The whole pipeline on a small made-up corpus: what each stage hands to the next."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from tillroll.llm.pieces import read_model

SLURS = ["zargblat", "mukfrod", "vintoxer"]
PASSAGE = [f"this line number {i} stands in two of the documents" for i in range(5)]


def corpus() -> dict[int, str]:
    """Made-up texts: every fourth up to 800 holds invented slurs; 1000 to 1003 are planted."""
    rng = random.Random(7)

    def words(n):
        return [f"w{rng.randrange(2000)}" for _ in range(n)]

    rows = {}
    for i in range(800):
        own = words(80)
        for _ in range(0 if i % 4 else 6):
            own[rng.randrange(80)] = rng.choice(SLURS)
        rows[i] = " ".join(own)
    base = words(200)
    rows[1000], rows[1001] = " ".join(base), " ".join([*base[:-2], "other", "end"])
    rows[1002], rows[1003] = ("\n".join([" ".join(words(60)), *PASSAGE, " ".join(words(60))]) for _ in range(2))
    return rows


def test_stages_take_effect(spark, scratch_dir, monkeypatch):
    texts = corpus()
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()] + [(2000, None, None, None, None)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    stored, keep = {}, corpus_pipeline.keep

    def remember(df, job):
        stored[job.removeprefix("pipeline_")] = kept = keep(df, job)
        return kept

    monkeypatch.setattr(corpus_pipeline, "keep", remember)
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    assert list(stored) == [name for name, _ in corpus_pipeline.STAGES]
    assert all(df.columns == ["doc_id", "text", "lang", "source", "n_chars"] for df in list(stored.values())[:-1])
    after = {name: {r["doc_id"]: r["text"] for r in df.collect()} for name, df in list(stored.items())[:-1]}

    toxic = {i for i in range(800) if i % 4 == 0}
    assert len(toxic & set(after["toxicity"])) <= 0.05 * len(toxic)
    assert len(set(texts) - toxic - set(after["toxicity"])) <= 0.05 * len(texts)
    assert {1000, 1001, 1002, 1003} <= set(after["toxicity"])

    assert after["line_dedup"][1002] == texts[1002] and PASSAGE[0] not in after["line_dedup"][1003]
    assert set(after["line_dedup"]) == set(after["toxicity"])
    assert set(after["line_dedup"]) - set(after["near_dedup"]) == {1001}

    mixed = stored["mixing"].collect()
    assert {r["doc_id"] for r in mixed} <= set(after["near_dedup"])
    pieces = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert sorted((r["doc_id"], tuple(r["ids"])) for r in tokens) == sorted((r["doc_id"], tuple(pieces.encode(r["text"] or ""))) for r in mixed)
