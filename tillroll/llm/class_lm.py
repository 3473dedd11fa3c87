"""Scoring text with a class-based bigram language model.

Every word seen a few times has a class.  The most frequent words are sorted first, by
exchange clustering: each word moves to the class that raises the likelihood of the
corpus most, until none moves.  Then the classes on both sides of every other word are
counted, and the word takes the class under which these are most likely.  Words that are
too rare for this share one class, and so do text ends.  A text's probability is the
product, over its tokens, of class given previous class and of word given class.

Counts of words, of their neighbouring classes and of class pairs cover the whole
training corpus.  Only the head of the vocabulary, a fixed number of words, is sent to
the tasks; rarer words meet their counts and classes in a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import add_up, fold_of, keep, read_corpus, slices, text_of

#: Words that form the classes, classes, and words that every task knows.
CLUSTERED, CLASSES, HEAD = 1000, 48, 100_000
#: The classes of text ends and of words seen less than LEAST times; all classes; and the
#: mark of a token whose class is still to be looked up.
ENDS, OTHER, ALL, OPEN = CLASSES, CLASSES + 1, CLASSES + 2, 255
LEAST = 3
SWEEPS = 10
#: Texts of this fold are scored but never learned from.
HELD_OUT, FOLDS = 1, 5
#: Words a task counts before it passes its counts on.
COUNTED = 400_000
#: Token that ends each text; no word is empty.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """The words, in ASCII lower case, and the end."""
    words = text.lower().split()
    words.append(END)
    return words


def word_counts(texts: DataFrame) -> DataFrame:
    """word (binary) and n over all texts; counted per task first."""
    def count(batches):
        seen: Counter = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                seen.update(tokens(text))
            if len(seen) > COUNTED:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word from the counts of word pairs.

    The last two words (text end, all other words) keep classes of their own.  Words
    start in the class of their rank modulo ``classes``.
    """
    words, columns_first = len(bigrams), np.ascontiguousarray(bigrams.T)
    own = np.arange(words) % classes
    own[-2:] = classes, classes + 1
    one = np.eye(classes + 2)
    member = one[own]
    pairs = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(words - 2):
            after, before, self_pair = bigrams[word] @ member, columns_first[word] @ member, bigrams[word, word]
            old = own[word]
            after[old] -= self_pair
            before[old] -= self_pair
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= self_pair
            rows = _xlogx(pairs + after) - _xlogx(pairs)
            columns = _xlogx(pairs + before[:, None]) - _xlogx(pairs)
            both = np.diag(pairs)
            gain = rows.sum(1) - np.diag(rows) + columns.sum(0) - np.diag(columns) + _xlogx(
                both + after + before + self_pair) - _xlogx(both)
            for total, more in ((pairs.sum(1), after.sum() + self_pair), (pairs.sum(0), before.sum() + self_pair)):
                gain -= _xlogx(total + more) - _xlogx(total)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved += new != old
            own[word], member[word] = new, one[new]
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += self_pair
        if not moved:
            break
    return own


class _Places(dict):
    """The place of each word; new words are added at the end."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _pair_counts(texts: DataFrame, words: list[bytes], kinds: np.ndarray) -> np.ndarray:
    """How often each kind follows each; ``kinds`` has those of ``words``, then that of any other."""
    shared = texts.sparkSession.sparkContext.broadcast(({word: i for i, word in enumerate(words)}, kinds))
    size = int(kinds.max()) + 1

    def count(batches):
        (place, kinds), total = shared.value, np.zeros(size * size)
        for batch in slices(batches):
            ids = [place[END]]
            for text in batch["text"].to_pylist():
                ids += [place.get(word, -1) for word in tokens(text)]
            found = kinds[np.array(ids, np.int64)]
            total += np.bincount(found[:-1] * size + found[1:], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return add_up(texts.select("text").mapInArrow(count, "part binary"), size * size).reshape(size, size)


def _follow(between: np.ndarray) -> np.ndarray:
    """log10 of class given previous class: the pairs seen, backed by one pseudo-count
    spread like the classes themselves."""
    share = (between.sum(0) + 1) / (between.sum() + len(between))
    return np.log10((between + share) / (between.sum(1, keepdims=True) + 1))


def _choose_classes(texts: DataFrame, words: list[bytes], classes: np.ndarray, between: np.ndarray,
                    settled: int, rare: bool) -> DataFrame:
    """word, n and class of the words after the first ``settled``; beyond ``words`` if ``rare``.

    ``classes`` has those of ``words``, then that of any other; ``between`` counts their pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, classes))
    follow, mass = _follow(between), between.sum(0)[:CLASSES]
    # A neighbour's code is its class, plus ALL if it comes before the word.
    likely = np.concatenate([follow[:CLASSES].T, follow[:, :CLASSES]])

    def near(batches):
        words, classes = shared.value
        head = {word: i for i, word in enumerate(words)}
        for batch in slices(batches):
            place = _Places(head)
            ids = [place[END]]
            for text in batch["text"].to_pylist():
                ids += [place[word] for word in tokens(text)]
            ids = np.array(ids, np.int64)
            of = classes[np.minimum(ids, len(head))]
            wanted = np.flatnonzero((ids >= settled) & (rare or ids < len(head)))
            key, times = np.unique(np.concatenate([ids[wanted] * 2 * ALL + of[wanted + 1],
                                                   ids[wanted] * 2 * ALL + ALL + of[wanted - 1]]), return_counts=True)
            found, first = np.unique(key // (2 * ALL), return_index=True)
            offsets, names = pa.array(np.append(first, len(key)), pa.int32()), list(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in found.tolist()], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(key % (2 * ALL), pa.int16())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["word", "near", "times"])

    def choose(batches):
        def out(names, seen):
            n = seen[:, ALL:].sum(1)
            gain = seen @ likely - n[:, None] * np.log10(mass + n[:, None])
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(n.astype(np.int64)),
                 pa.array(np.where(n < LEAST, OTHER, gain.argmax(1)), pa.int32())], ["word", "n", "class"])

        last, held = None, np.zeros((1, 2 * ALL))
        for batch in batches:
            words = batch["word"].to_pylist()
            if not words:
                continue
            new = np.array([a != b for a, b in zip(words, [last, *words])])
            rows = np.repeat(np.cumsum(new), pc.list_value_length(batch["near"]).to_numpy(zero_copy_only=False))
            seen = np.bincount(rows * 2 * ALL + batch["near"].flatten().to_numpy(), batch["times"].flatten().to_numpy(),
                               (new.sum() + 1) * 2 * ALL).reshape(-1, 2 * ALL)
            seen[0] += held[0]
            names = [last, *(words[i] for i in np.flatnonzero(new).tolist())]
            known = int(last is None)
            yield out(names[known:-1], seen[known:-1])
            last, held = names[-1], seen[-1:]
        if last is not None:
            yield out([last], held)

    return (texts.select("text").mapInArrow(near, "word binary, near array<smallint>, times array<int>")
            .repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word binary, n long, class int"))


def _head(counts: DataFrame, most: int = HEAD) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, in order, at most ``most``.

    A histogram of counts on a log scale gives the lowest count that still fits, so no
    more rows than these reach the driver, whatever the number of partitions.
    """
    level = F.floor(16 * F.log2("n"))
    room, lowest = most, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    found = [] if lowest is None else counts.filter(level >= lowest).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda r: (-r[1], r[0]))


def fit_classes(texts: DataFrame, head: list[tuple[bytes, int]]) -> tuple[list[bytes], np.ndarray, DataFrame]:
    """The head's words with the end first, their classes and then that of any other word,
    and a table of word, n and class of all words but the end and those that form the classes."""
    words = [END, *(word for word, _ in head if word != END)]
    settled = min(len(words), CLUSTERED + 1)
    # The clustering wants the end and all other words last.
    kinds = np.full(len(words) + 1, settled)
    kinds[:settled] = np.arange(settled) - 1
    kinds[0] = settled - 1
    own = exchange_clusters(_pair_counts(texts, words[:settled], np.append(kinds[:settled], settled)))
    classes = np.append(own, OTHER)[kinds]
    place = {word: i for i, word in enumerate(words)}
    lowest = head[-1][1] if head else 0
    for rare in (False, True):
        between = _pair_counts(texts, words, classes)
        chosen = keep(_choose_classes(texts, words, classes, between, settled, rare), "word_classes")
        for row in chosen.filter(F.col("n") >= lowest).collect() if head else ():  # the head again
            classes[place[bytes(row["word"])]] = row["class"]
    return words, classes, chosen


def _class_pairs(filled: DataFrame) -> np.ndarray:
    """How often each class follows each in texts whose classes are known."""
    def count(batches):
        total = np.zeros(ALL * ALL)
        for batch in slices(batches, "classes"):
            found = np.frombuffer(bytes([ENDS]) + b"".join(batch["classes"].to_pylist()), np.uint8).astype(np.int64)
            total += np.bincount(found[:-1] * ALL + found[1:], minlength=ALL * ALL)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return add_up(filled.select("classes").mapInArrow(count, "part binary"), ALL * ALL).reshape(ALL, ALL)


def _fill(batches):
    """Put the classes found for open tokens, as 256 * number of the open token + class, in their places."""
    for batch in slices(batches, "classes"):
        texts = batch["classes"].to_pylist()
        ends = np.cumsum([len(text) for text in texts])
        classes = np.frombuffer(bytearray(b"".join(texts)), np.uint8)
        still_open = np.flatnonzero(classes == OPEN)
        first = np.searchsorted(still_open, np.append(0, ends[:-1]))
        found = batch["found"].flatten().to_numpy()
        lengths = pc.fill_null(pc.list_value_length(batch["found"]), 0).to_numpy(zero_copy_only=False)
        classes[still_open] = OTHER
        classes[still_open[np.repeat(first, lengths) + found // 256]] = found % 256
        whole = pa.array([part.tobytes() for part in np.split(classes, ends[:-1])], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in _FILLED), whole], [*_FILLED, "classes"])


_FILLED = ("doc_id", "n_tokens", "n_known", "counts")


def language_scores(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the whole text with its end: ``base_score`` from
    word counts alone, ``score`` from the class model.  NULL and empty texts are just
    an end.  Repeated rows are scored one by one.  Without training texts every word is
    equally unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().cast("binary").alias("text"))
    training = texts.filter(fold_of("doc_id", FOLDS) != HELD_OUT)
    counts = keep(word_counts(training), "word_counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct"),
                        F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0)).alias("ends")).first()
    head = _head(counts)
    words, classes, chosen = fit_classes(training, head)
    times = dict(head) | {END: totals["ends"]}
    n = np.array([times[word] for word in words], float)
    shared = docs.sparkSession.sparkContext.broadcast((words, n, classes))  # bounded by HEAD

    def look_up(batches):
        words, n, classes = shared.value
        place = {word: i for i, word in enumerate(words)}
        log_counts, classes = np.append(np.log10(n + 0.5), 0), np.append(classes[:-1], OPEN).astype(np.uint8)
        known = np.append(n > 0, False)
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                split = tokens(text)
                ids = np.array([place.get(word, -1) for word in split], np.int64)
                rows.append((len(split), int(known[ids].sum()), log_counts[ids].sum(), classes[ids].tobytes(),
                             [split[i] for i in np.flatnonzero(ids < 0).tolist()]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *(pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))))],
                ["row", "doc_id", "n_tokens", "n_known", "counts", "classes", "rare"])

    looked_up = keep(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, "row long, doc_id long, n_tokens long, n_known long, counts double, classes binary, rare array<binary>"),
        "known_words")
    rare = (looked_up.select("row", F.posexplode("rare").alias("at", "word")).join(chosen, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"),
                                F.count("n").alias("rare_known"),
                                F.collect_list(F.when(F.col("class") != OTHER, F.col("at").cast("long") * 256 + F.col("class")))
                                .alias("found")))
    filled = keep(looked_up.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))).alias("counts"), "classes", "found").mapInArrow(
            _fill, "doc_id long, n_tokens long, n_known long, counts double, classes binary"), "text_classes")

    follow = _follow(_class_pairs(filled.filter(fold_of("doc_id", FOLDS) != HELD_OUT)))
    # Mass of each class: its counts and half a count for each of its words; the class
    # of all other words has one more, for words never seen.
    settled = min(len(words), CLUSTERED + 1)
    mass = np.bincount(classes[:settled], n[:settled] + 0.5, ALL)
    for row in chosen.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row["class"]] += row["mass"]
    everything = totals["n"] + 0.5 * (totals["distinct"] + 1)
    mass[OTHER] = everything - mass[:OTHER].sum()
    step = follow - np.log10(np.maximum(mass, 0.5))

    def score(batches):
        for batch in slices(batches, "classes"):
            paths = [np.frombuffer(bytes([ENDS]) + text, np.uint8) for text in batch["classes"].to_pylist()]
            scores = pa.array([step[path[:-1], path[1:]].sum() for path in paths], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in _FILLED), scores], [*_FILLED, "path"])

    return filled.mapInArrow(score, "doc_id long, n_tokens long, n_known long, counts double, path double").select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("counts") + F.col("path")).alias("score"))


def run_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of the documents table."""
    return language_scores(read_corpus(spark, source_dir))
