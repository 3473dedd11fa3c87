"""Encoding text into the pieces of a SentencePiece model, and back.

The model file gives pieces and scores; it is read, never trained.  An Aho-Corasick
automaton over the pieces walks each text once.  At every position its output links
name all pieces that end there, and each one relaxes the best path to that position:

* in a unigram model the path with the highest sum of scores wins;
* in a byte-pair model merges decide, not sums.  The encoding of a prefix is a prefix
  of the encoding, so the last piece is the one whose join with the piece before it
  the merges leave alone; exactly one piece fits.

Pieces never continue past a word's end, so words are encoded one by one and frequent
ones are remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, slices, text_of

#: The mark that stands for a blank.
BLANK = "▁"
#: A word with the blanks before it, or blanks at the end.
_WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words remembered per Python worker, and characters of the longest one.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40


class PieceModel:
    """Encoder and decoder for the pieces of one model file's content."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = self.model.get_piece_size()
        kinds = (self.model.is_control, self.model.is_unknown, self.model.is_unused, self.model.is_byte)
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not any(kind(i) for kind in kinds)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.worst = min(self.scores.values(), default=0.0) - 10
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in range(size) if self.model.is_byte(i)}
        # Byte-pair models score each piece by its rank: whole numbers from 0 down.
        self.merges = all(score <= 0 and score == int(score) for score in self.scores.values())
        self.halves = {piece: self._last_merge(piece) for piece in self.ids if len(piece) > 1} if self.merges else {}
        self.whole_words = not any(BLANK in piece.lstrip(BLANK) for piece in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.halves.get(piece, True):  # a piece that merging never makes is no match
                self.automaton.add_word(piece, (len(piece), i, piece))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes the piece; None if merging ends elsewhere."""
        parts = list(piece)
        while len(parts) > 2:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return parts[0], parts[1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Their merges are undone, latest first.  If the parts that then touch could have
        merged before the one just undone, they would have.  Of equal merges the
        leftmost comes first.
        """
        scores, halves = self.scores, self.halves
        undone, tie = -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > undone or tie and joined == undone):
                return False
            a = scores[left] if len(left) > 1 else np.inf
            b = scores[right] if len(right) > 1 else np.inf
            if a == b == np.inf:
                return True
            if a < b:
                undone, tie, left = a, False, halves[left][1]
            else:
                undone, tie, right = b, True, halves[right][0]

    def _viterbi(self, text: str) -> list[int]:
        """One pass over the text; best[i] is (score, start, ids, piece) of the path to i."""
        best: list[tuple | None] = [(0.0, 0, (), "")] + [None] * len(text)
        reached, merges, apart = 0, self.merges, self.apart
        for last, (length, i, piece) in self.automaton.iter(text):
            if best[last] is None and reached < last:
                self._bridge(text, best, reached, last)
                reached = last
            end = last + 1
            found = best[end]
            if merges and found is not None:
                continue
            before = best[end - length]
            if before is None:
                continue
            if merges:
                key = (before[3], piece)
                fits = apart.get(key)
                if fits is None:
                    fits = not before[3] or self._stay_apart(*key)
                    if len(apart) < REMEMBERED // 2:
                        apart[key] = fits
                if fits:
                    best[end] = (0.0, end - length, (i,), piece)
            else:
                score = before[0] + self.scores[piece]
                if found is None or score > found[0]:
                    best[end] = (score, end - length, (i,), piece)
        self._bridge(text, best, reached, len(text))
        path, at = [], len(text)
        while at:
            _, start, ids, _ = best[at]
            path.append(ids)
            at = start
        return [i for ids in reversed(path) for i in ids]

    def _bridge(self, text: str, best: list, start: int, end: int) -> None:
        """Characters that are no piece become their bytes, or the unknown piece."""
        for at in range(start, end):
            if best[at + 1] is None and text[at] not in self.ids and best[at] is not None:
                ids = tuple(self.bytes[b] for b in text[at].encode()) if self.bytes else (self.model.unk_id(),)
                best[at + 1] = (best[at][0] + self.worst, at, ids, "")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text's pieces, as 32-bit integers."""
        text = self.model.normalize(text)
        known, out = self.known, []
        for word in _WORDS.findall(text) if self.whole_words else [text]:
            ids = known.get(word)
            if ids is None:
                ids = np.array(self._viterbi(word), np.int32).tobytes()
                if len(word) <= REMEMBERED_CHARS and len(known) < REMEMBERED:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, as the model writes it."""
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """One encoder per Python worker, so its tasks share the remembered words."""
    return PieceModel(content)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, ids, n_pieces and round_trip.

    ``round_trip`` tells whether decoding the ids gives the text back exactly.  NULL
    and empty texts have no ids and a true round trip; repeated rows are encoded alike.
    ``model`` is the content of a SentencePiece model file.
    """
    def encode(batches):
        pieces = load_model(model)
        for batch in slices(batches, limit=4 << 20):
            texts = batch["text"].to_pylist()
            ids = [pieces.encode(text) for text in texts]
            lengths = np.array([len(i) for i in ids], np.int32)
            flat = np.concatenate(ids) if ids else np.array([], np.int32)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            same = [pieces.decode(own) == text for own, text in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array(lengths.astype(np.int64)), pa.array(same)], ["doc_id", "ids", "n_pieces", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, n_pieces long, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per encoded document: doc_id and its text.  NULL ids give an empty text."""
    def decode(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in slices(batches, "ids", limit=4 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([pieces.decode(i or []) for i in batch["ids"].to_pylist()], pa.string())],
                ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table as piece ids."""
    return encode_documents(read_corpus(spark, source_dir), read_model())
