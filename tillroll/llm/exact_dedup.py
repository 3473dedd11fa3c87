"""Exact de-duplication of whole texts by Grace hashing.

Texts are equal when they match after each run of white space becomes one space.
Each task collapses its own rows first, so a text with millions of copies reaches the
shuffle once per task.  The tasks after the shuffle collapse what is left.  Both use
the same routine: texts go into an open-addressing table that compares complete
content; when a table would outgrow its memory, its records are partitioned by further
bits of their hash into spill files, and each file is handled the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import SPACE, keep, read_corpus, slices, text_of

#: Bytes of text that one table may hold before its records are spilled.
TABLE_BYTES = 64 << 20
#: Spill files per level; each level uses the next four bits of the hash.
FAN_OUT_BITS = 4

_NO_ID = 1 << 63  # sorts after every 64-bit id, so a NULL id never beats a real one


class ContentTable:
    """Open addressing over text content: equal content shares one entry.

    An entry is [hash, content, first (id, row), count].
    """

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def _slot(self, digest: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = digest & mask
        while (entry := self.slots[at]) >= 0:
            if self.entries[entry][0] == digest and self.entries[entry][1] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, digest: int, content: bytes, first: tuple[int, int], count: int) -> None:
        at = self._slot(digest, content)
        if self.slots[at] >= 0:
            entry = self.entries[self.slots[at]]
            entry[2] = min(entry[2], first)
            entry[3] += count
            return
        self.slots[at] = len(self.entries)
        self.entries.append([digest, content, first, count])
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for index, (known, text, _, _) in enumerate(self.entries):
                self.slots[self._slot(known, text)] = index


def grace_collapse(records: Iterator[tuple], table_bytes: int, level: int = 0) -> Iterator[list]:
    """One entry per distinct content of (hash, content, first, count) records.

    Memory stays near ``table_bytes`` at any input size.  Copies never grow a table,
    and contents that still share a bucket once the hash's bits are used up are
    compared in one table.
    """
    table, spills = ContentTable(), []
    shift = 256 - FAN_OUT_BITS * (level + 1)
    for digest, content, first, count in records:
        if not spills:
            table.add(digest, content, first, count)
            if table.bytes > table_bytes and len(table.entries) > 1 and shift >= 0:
                spills = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
                for entry in table.entries:
                    pickle.dump(tuple(entry), spills[entry[0] >> shift & (1 << FAN_OUT_BITS) - 1])
                table = ContentTable()
        else:
            pickle.dump((digest, content, first, count), spills[digest >> shift & (1 << FAN_OUT_BITS) - 1])
    yield from table.entries
    for spill in spills:
        with spill:
            spill.seek(0)
            yield from grace_collapse(_records(spill), table_bytes, level + 1)


def _records(spill) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


_ROWS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("sha256", pa.string()),
                   ("content", pa.binary()), ("copies", pa.int64())])
_GROUPS = pa.schema([("sha256", pa.string()), ("keep_id", pa.int64()), ("keep_row", pa.int64()),
                     ("group_size", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _blocks(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most 10,000 rows or about 16 MB of content."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if len(held) >= 10_000 or size > 16 << 20:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _first(doc_id: int | None, row: int) -> tuple[int, int]:
    return (_NO_ID if doc_id is None else doc_id, row)


def duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id is kept; a NULL id comes last, and
    of rows that repeat an id exactly one is kept.  NULL texts are equal to empty ones.
    An empty table gives no rows.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_replace(text_of(), f"{SPACE}+", " ").cast("binary").alias("content"))

    def collapse_task(batches):
        """A row with its hash for each document, then one with content per distinct text."""
        documents = []

        def records():
            for batch in slices(batches, "content"):
                for row, doc_id, content in zip(*(column.to_pylist() for column in batch.columns)):
                    sha = hashlib.sha256(content).hexdigest()
                    documents.append((row, doc_id, sha, None, None))
                    yield int(sha, 16), content, _first(doc_id, row), 1

        texts = ((row, None if doc_id == _NO_ID else doc_id, f"{digest:064x}", content, copies)
                 for digest, content, (doc_id, row), copies in grace_collapse(records(), table_bytes))
        yield from _blocks(texts, _ROWS)
        yield from _blocks(iter(documents), _ROWS)

    stored = keep(rows.mapInArrow(collapse_task, _ddl(_ROWS)), "exact_dedup")

    def merge_tasks(batches):
        records = ((int(sha, 16), content, _first(doc_id, row), copies)
                   for batch in slices(batches, "content")
                   for row, doc_id, sha, content, copies in zip(*(c.to_pylist() for c in batch.columns)))
        groups = ((f"{digest:064x}", None if doc_id == _NO_ID else doc_id, row, copies)
                  for digest, _, (doc_id, row), copies in grace_collapse(records, table_bytes))
        yield from _blocks(groups, _GROUPS)

    groups = (stored.filter("copies IS NOT NULL").repartition("sha256")
              .mapInArrow(merge_tasks, _ddl(_GROUPS)))
    return (stored.filter("copies IS NULL").select("row", "doc_id", "sha256").join(groups, "sha256")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def run_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact duplicates of the documents table."""
    return duplicate_groups(read_corpus(spark, source_dir))
