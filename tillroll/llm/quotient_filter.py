"""A counting quotient filter for packed word-id n-grams, without loss.

An n-gram is packed into two halves of equal width and permuted by a Feistel network,
which can be undone.  The first bits of the result, the quotient, are evenly spread and
stored only as the length of each quotient's run.  The other bits, the remainder, are
stored in full.  So the filter holds exact n-grams and exact counts in little space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
ROUNDS = 4
#: A packed n-gram has two halves of 64 bits at most.
MAX_BITS = 128
#: N-grams that are sorted at once, about.  Sorting takes several times their own memory.
SORTED_GRAMS = 1 << 18


def half_width(size: int, id_bits: int) -> int:
    """Bits of each half of an n-gram of ``size`` words."""
    if size * id_bits > MAX_BITS:
        raise ValueError(f"{size} word ids of {id_bits} bits do not fit {MAX_BITS} bits")
    return max(id_bits, -(-size * id_bits // 2))


def _mask(bits: int) -> np.uint64:
    return _U((1 << bits) - 1)


def pack(grams: list[np.ndarray], id_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of word ids as permuted halves."""
    half = half_width(len(grams), id_bits)
    left = right = np.zeros(len(grams[0]), _U)
    for ids in grams:
        left = ((left << _U(id_bits)) | (right >> _U(half - id_bits))) & _mask(half)
        right = ((right << _U(id_bits)) | ids.astype(_U)) & _mask(half)
    for step in range(ROUNDS):
        left, right = right, left ^ _mixed(right, step, half)
    return left, right


def unpack(left: np.ndarray, right: np.ndarray, size: int, id_bits: int) -> np.ndarray:
    """The word ids, one row per n-gram."""
    half = half_width(size, id_bits)
    for step in reversed(range(ROUNDS)):
        left, right = right ^ _mixed(left, step, half), left
    grams = np.empty((len(left), size), np.int64)
    for place in reversed(range(size)):
        grams[:, place] = right & _mask(id_bits)
        right = ((right >> _U(id_bits)) | (left << _U(half - id_bits))) & _mask(half)
        left = left >> _U(id_bits)
    return grams


def _mixed(x: np.ndarray, step: int, half: int) -> np.ndarray:
    x = (x + _U(step + 1)) * _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(32))) * _U(0xBF58476D1CE4E5B9)
    return (x ^ (x >> _U(29))) & _mask(half)


def _small(values: np.ndarray) -> bytes:
    """Counts in a byte each; those of 255 and more follow in full."""
    large = np.flatnonzero(values >= 255)
    return b"".join(a.tobytes() for a in (np.array([len(large)]), large, values[large].astype(np.int64),
                                          np.minimum(values, 255).astype(np.uint8)))


def _full(data: bytes) -> np.ndarray:
    count = int(np.frombuffer(data, np.int64, 1)[0])
    places, large = np.frombuffer(data, np.int64, 2 * count, 8).reshape(2, count)
    values = np.frombuffer(data, np.uint8, offset=8 + 16 * count).astype(np.int64)
    values[places] = large
    return values


def _bytes(values: np.ndarray, bits: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]).tobytes()


def _values(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 8), np.uint8)
    wide[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(count, -(-bits // 8))
    return wide.view("<u8").reshape(count)


@dataclass(frozen=True)
class QuotientFilter:
    """Sorted permuted n-grams and how often each occurs."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Count equal n-grams; ``counts`` says how often each one given occurred."""
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
        each = np.ones(len(left), np.int64) if counts is None else counts[order]
        return cls(left[first], right[first], np.add.reduceat(each, first) if len(first) else each)

    @classmethod
    def merged(cls, filters: list[QuotientFilter], least: int = 1) -> QuotientFilter:
        """One filter with the counts of all, of n-grams found ``least`` times or more.

        The filters are sorted, and are cut alike into ranges that are merged one by one.
        """
        longest = max((f.left for f in filters), key=len)
        ranges = 1 + sum(len(f.left) for f in filters) // SORTED_GRAMS
        edges = np.unique(longest[np.arange(1, ranges) * len(longest) // ranges])
        ends = [[0, *np.searchsorted(f.left, edges), len(f.left)] for f in filters]
        merged = []
        for i in range(len(edges) + 1):
            own = cls._joined([f.chosen(slice(*e[i:i + 2])) for f, e in zip(filters, ends)])
            own = cls.of(own.left, own.right, own.counts)
            merged.append(own.chosen(own.counts >= least))
        return cls._joined(merged)

    @classmethod
    def _joined(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls(*(np.concatenate([getattr(f, name) for f in filters]) for name in ("left", "right", "counts")))

    def chosen(self, rows: np.ndarray | slice) -> QuotientFilter:
        return QuotientFilter(self.left[rows], self.right[rows], self.counts[rows])

    def parts(self, part_bits: int, half: int) -> list[tuple[int, QuotientFilter]]:
        """The filter cut by the first bits of the quotient."""
        part = (self.left >> _U(half - part_bits)).astype(np.int64) if part_bits else np.zeros(len(self.left), np.int64)
        ends = np.searchsorted(part, np.arange((1 << part_bits) + 1))
        return [(i, self.chosen(slice(a, b))) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]

    def encode(self, half: int, part_bits: int = 0) -> tuple[int, bytes, bytes, bytes, bytes]:
        """Entries, run lengths by quotient, both parts of the remainders, and counts."""
        own = half - part_bits
        slots = min(own, max(0, len(self.left).bit_length() - 1))
        inside = self.left & _mask(own)
        runs = np.bincount((inside >> _U(own - slots)).astype(np.int64) if slots else np.zeros(len(inside), np.int64),
                           minlength=1 << slots)
        return (len(inside), _small(runs), _bytes(inside & _mask(own - slots), own - slots), _bytes(self.right, half),
                _small(self.counts))

    @classmethod
    def decode(cls, half: int, part_bits: int, part: int, entries: int, runs: bytes, low: bytes, right: bytes,
               counts: bytes) -> QuotientFilter:
        own = half - part_bits
        lengths = _full(runs)
        slots = len(lengths).bit_length() - 1
        left = _values(low, own - slots, entries)
        if slots:
            left = left | (np.repeat(np.arange(len(lengths), dtype=_U), lengths) << _U(own - slots))
        if part_bits:
            left = left | (_U(part) << _U(own))
        return cls(left, _values(right, half, entries), _full(counts))
