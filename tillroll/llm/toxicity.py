"""Toxicity by compression distance.

Text compresses better with a dictionary of text like it.  One Zstandard dictionary is
trained on ordinary documents and one on what sets toxic documents apart: their words
that hold letter groups rare elsewhere.  Each window of a document is compressed with
the ordinary dictionary alone and with both; the bytes saved are the evidence.  A
logistic fit on labelled rows that the dictionaries have not seen sets the thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import fold_of, read_corpus, text_of

#: Most labelled documents of each class to learn from, and the longest one to use.
TOXIC_SAMPLE, ORDINARY_SAMPLE, SAMPLE_CHARS = 3000, 9000, 20_000
HELD_OUT, CALIBRATION, FOLDS = 0, 4, 5
WINDOW_WORDS = 8
ORDINARY_BYTES, TOXIC_BYTES = 112_640, 4096
GROUP = 5


def _plain(text: bytes) -> bytes:
    """ASCII lower case, words apart by one blank, a blank at both ends."""
    return b" " + b" ".join(text.lower().split()) + b" "


def _groups(text: bytes) -> set[bytes]:
    """Letter groups of a plain text that do not run across words."""
    return {text[i:i + GROUP] for i in range(len(text) - GROUP + 1) if 32 not in text[i + 1:i + GROUP]}


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary's content; with too few samples to train one, the samples themselves."""
    try:
        return zstd.train_dictionary(size, samples, k=64 if size > 50_000 else 16, d=6).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:].ljust(8)


@dataclass
class ToxicityModel:
    """The two dictionaries and the logistic weights; compressors are made in each task."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    _compressors: tuple | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def evidence(self, text: bytes) -> list[float]:
        """What the toxic dictionary saves over the windows of a text."""
        if self._compressors is None:
            params = zstd.ZstdCompressionParameters.from_level(
                3, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
            made = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                content = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(compression_params=params)
                made.append(zstd.ZstdCompressor(dict_data=content, compression_params=params).compress)
            self._compressors = tuple(made)
        plain, both = self._compressors
        words = text.lower().split()
        windows = [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)] or [b""]
        before = np.array([len(plain(w)) for w in windows], float)
        saved = before - [len(both(w)) for w in windows]
        return [saved.sum() / before.sum(), np.sort(saved)[-3:].mean(), np.maximum(saved - 1, 0).sum() / np.sqrt(len(saved)),
                (saved >= 3).mean(), (saved >= 2).mean(), np.log(len(saved)), min(5, (saved >= 2).sum())]

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Chance of toxicity per text."""
        seen = np.array([self.evidence(t) for t in texts]).reshape(-1, 7)
        return 1 / (1 + np.exp(-(np.clip((seen - self.mean) / self.scale, -20, 20) @ self.weights[:-1] + self.weights[-1])))


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Dictionaries from the texts of each class."""
    toxic, ordinary = [_plain(t) for t in toxic], [_plain(t) for t in ordinary]
    in_toxic, in_ordinary = Counter(), Counter()
    for texts, seen in ((toxic, in_toxic), (ordinary, in_ordinary)):
        for text in texts:
            seen.update(_groups(text))
    least = max(3, len(toxic) // 40)
    telling = {g for g, n in in_toxic.items()
               if n >= least and n * len(ordinary) >= 4 * (in_ordinary[g] + 1) * len(toxic)}
    words = [b" " + w + b" " for text in toxic for w in text.split() if not telling.isdisjoint(_groups(b" " + w + b" "))]
    samples = [text[i:i + 200] for text in ordinary for i in range(0, len(text), 200)]
    return ToxicityModel(_dictionary(samples, ORDINARY_BYTES), _dictionary([w + b" " for w in words], TOXIC_BYTES))


def calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Logistic regression (Newton's method, lightly regularised) on the evidence."""
    model.mean, model.scale = evidence.mean(0), evidence.std(0) + 1e-6
    x = np.hstack([(evidence - model.mean) / model.scale, np.ones((len(evidence), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (p - toxic) + 0.1 * w)
    model.weights = w
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled rows outside the held-out fold.

    The sample is picked by a hash of the id, so reruns agree.  None when a class has
    no usable row.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").withColumn("fold", fold_of("doc_id", FOLDS)).filter(
        F.col("fold") != HELD_OUT).select("doc_id", "toxic", "fold")
    picked = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for value, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))]
    # At most TOXIC_SAMPLE + ORDINARY_SAMPLE ids: small enough to broadcast.
    sample = docs.select("doc_id", text_of().alias("text")).filter(F.length("text") <= SAMPLE_CHARS).join(
        F.broadcast(picked[0].union(picked[1])), "doc_id").withColumn("text", F.col("text").cast("binary")).collect()
    sample.sort(key=lambda r: (r["doc_id"], r["text"]))
    by = {value: [bytes(r["text"]) for r in sample if r["fold"] != CALIBRATION and r["toxic"] == value] for value in (0, 1)}
    last = [(bytes(r["text"]), r["toxic"]) for r in sample if r["fold"] == CALIBRATION]
    if not by[0] or not by[1] or len({t for _, t in last}) < 2:
        return None
    model = train_dictionaries(by[1], by[0])
    return calibrate(model, np.array([model.evidence(t) for t, _ in last]), np.array([t for _, t in last], float))


def toxicity_of(model: ToxicityModel | None, text: Column) -> Column:
    """The score of a text column; without a model every text scores 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text_of(text).cast("binary"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Whole texts are scored, empty and NULL ones too.  Repeated rows score alike.
    """
    model = fit_toxicity(docs, labels)
    return docs.select("doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                       toxicity_of(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score under 0.5."""
    return docs.filter(toxicity_of(fit_toxicity(docs, labels), F.col("text")) < 0.5)


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from its labels."""
    return toxicity_scores(read_corpus(spark, source_dir), read_corpus(spark, source_dir, "labels"))
