"""A learned quality score: kernel ridge regression on document statistics.

A dozen statistics describe each text.  Random Fourier features turn them into a space
where a linear model acts like one with a Gaussian kernel.  Each task sums its part of
the normal equations, so any number of labelled rows costs one pass and one small
matrix.  Isotonic regression on rows the fit has not seen turns scores into
probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import add_up, fold_of, keep, read_corpus, slices, text_of

FEATURES = 256
RIDGE = 1e-3
#: Width of the Gaussian kernel in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
#: Rows of this remainder are never learned from; CALIBRATION rows only calibrate.
HELD_OUT, CALIBRATION, FOLDS = 0, 4, 5
SCORE_BINS = 1000

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b".,;:?\"'()-", np.uint8)
N_STATISTICS = 14


def statistics(text: bytes) -> list[float]:
    """Size, word, line and character statistics of a UTF-8 text; all finite, also when empty."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, n_words, n_lines = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    distinct = len(set(words))
    return [np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n_words,
            distinct / n_words, np.log1p(distinct), len(set(lines)) / n_lines, np.log1p(len(words) / n_lines),
            counts[65:91].sum() / size, counts[48:58].sum() / size, counts[128:].sum() / size,
            counts[_SYMBOLS].sum() / size, counts[_MARKS].sum() / size, counts[33] / size,
            len(re.findall(rb"\b(\w+)\s+\1\b", text)) / n_words]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats``, the statistics of the whole text (NULL counts as empty)."""
    def measure(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([statistics(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))],
                ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().cast("binary").alias("text")).mapInArrow(
        measure, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Statistics are standardised, mapped to cosines, weighted and calibrated."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    values: np.ndarray | None = None
    seed: int = 7

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant last."""
        rng = np.random.default_rng(self.seed)
        width = KERNEL_WIDTH * np.sqrt(stats.shape[1] / 4)
        directions = rng.normal(size=(stats.shape[1], FEATURES)) / width
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.sqrt(2 / FEATURES) * np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ directions + phases)
        return np.hstack([z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.values)


def isotonic(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The non-decreasing fit to the means sums/counts: pools of neighbours that fall."""
    pools: list[list[float]] = []
    for count, total in zip(counts.tolist(), sums.tolist()):
        pools.append([count, total, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(n), total / count) for count, total, n in pools])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of z' [z, y] over all rows: summed per task, then in a few tasks, then here."""
    width = FEATURES + 1

    def per_task(batches):
        total = np.zeros((width, width + 1))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.hstack([z, batch["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return add_up(rows.mapInArrow(per_task, "part binary"), width * (width + 1)).reshape(width, -1)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all labelled rows outside the held-out fold; None when there are none."""
    labelled = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
                .select("doc_id", F.col("quality").cast("double").alias("label"))
                .join(stats, "doc_id").withColumn("fold", fold_of("doc_id", FOLDS)).filter(F.col("fold") != HELD_OUT))
    labelled = keep(labelled, "quality_training")
    moments = labelled.agg(F.count("*").alias("n"), *(
        f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop))).first()
    if not moments["n"]:
        return None
    model = QualityModel(np.array([moments[f"avg{i}"] for i in range(N_STATISTICS)]),
                         np.array([moments[f"stddev_pop{i}"] or 1.0 for i in range(N_STATISTICS)]))
    sums = _normal_equations(labelled.filter(F.col("fold") != CALIBRATION), model)
    rows = max(1.0, sums[-1, -2])
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(len(sums)) / FEATURES, sums[:, -1])

    def binned(batches):
        for batch in batches:
            bins = np.round(model.raw(_matrix(batch)) * SCORE_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch["label"]], ["bin", "label"])

    seen = (labelled.filter(F.col("fold") == CALIBRATION).mapInArrow(binned, "bin long, label double")
            .groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("bin").collect())
    # Half a row of either label keeps probabilities off 0 and 1 and defines empty ends.
    model.steps = np.array([0.0, *(r["bin"] / SCORE_BINS for r in seen), 1.0])
    model.values = isotonic(np.array([0.5, *(r["n"] for r in seen), 0.5]), np.array([0.0, *(r["good"] for r in seen), 0.5]))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, the chance of label 1) and predicted.

    ``predicted`` is 1 from a score of 0.3.  Empty and NULL texts get a score too;
    labels of unknown documents are ignored; without any labels every score is 0.5.
    """
    stats = keep(document_statistics(docs), "quality_statistics")
    model = fit_quality(stats, labels)

    def score(batches):
        for batch in batches:
            scores = model.score(_matrix(batch)) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from its labels."""
    return quality_scores(read_corpus(spark, source_dir), read_corpus(spark, source_dir, "labels"))
