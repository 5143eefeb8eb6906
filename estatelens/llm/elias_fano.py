"""Sorted numbers in little more space than they need, with access to each one.

The low bits of the numbers are packed side by side.  The rest is written as
steps: number ``i`` with the upper part ``h`` sets bit ``h + i``.  To read it, the
``i``-th set bit is selected, for which every 512th bit has a count of those
before it.  That takes about two bits a number beside the low ones.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

#: Count of numbers, first number, low bits of each, bytes of steps.
HEAD = struct.Struct("<QqBQ")
#: Bytes of steps for each stored count.
STRIDE = 64


def _packed(values: np.ndarray, bits: int) -> bytes:
    each = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


@dataclass
class SortedNumbers:
    """Ascending integers of up to 64 bits, repeats allowed."""

    count: int
    first: int
    bits: int
    low: np.ndarray
    steps: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> SortedNumbers:
        values = np.asarray(values, np.int64)
        first = int(values[0]) if len(values) else 0
        rest = values.astype(np.uint64) - np.array(first).astype(np.uint64)  # right for any span, as it wraps around
        span = int(rest[-1]) if len(values) else 0
        bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        marks = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        steps = np.zeros(8 * (int(marks[-1]) // 8 + 1) if len(values) else 0, np.uint8)
        steps[marks] = 1
        steps = np.packbits(steps, bitorder="little")
        return cls(len(values), first, bits, np.frombuffer(_packed(rest, bits), np.uint8), steps, _counts(steps))

    def to_bytes(self) -> bytes:
        return b"".join([HEAD.pack(self.count, self.first, self.bits, len(self.steps)), self.low.tobytes(), self.steps.tobytes(), self.before.tobytes()])

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[SortedNumbers, int]:
        """The numbers written at byte ``at``, and the byte after them."""
        count, first, bits, size = HEAD.unpack_from(data, at)
        parts, at = [], at + HEAD.size
        for kind, length in ((np.uint8, -(-count * bits // 8)), (np.uint8, size), ("<u4", -(-size // STRIDE))):
            parts.append(np.frombuffer(data, kind, length, at))
            at += parts[-1].nbytes
        return cls(count, first, bits, *parts), at

    def _selected(self, ranks: np.ndarray) -> np.ndarray:
        """The places of the set bits with these ranks, counted from 0."""
        stretch = np.searchsorted(self.before, ranks, "right") - 1
        padded = np.concatenate([self.steps, np.zeros(-len(self.steps) % STRIDE, np.uint8)]).reshape(-1, STRIDE)
        found = np.empty(len(ranks), np.int64)
        for k in range(0, len(ranks), 4096):  # a bit matrix of 2 MB at a time
            own = stretch[k : k + 4096]
            reached = np.cumsum(np.unpackbits(padded[own], axis=1, bitorder="little"), axis=1, dtype=np.uint16)
            wanted = (ranks[k : k + 4096] - self.before[own] + 1).astype(np.uint16)
            found[k : k + 4096] = own * (8 * STRIDE) + (reached < wanted[:, None]).sum(axis=1)
        return found

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers with these ranks, counted from 0."""
        ranks = np.asarray(ranks, np.int64)
        upper = (self._selected(ranks) - ranks).astype(np.uint64) << np.uint64(self.bits)
        places = ranks[:, None] * self.bits + np.arange(self.bits)
        low = (self.low[places >> 3].astype(np.uint64) >> (places & 7).astype(np.uint64)) & np.uint64(1)
        low = (low << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (upper + low + np.array(self.first).astype(np.uint64)).astype(np.int64)


def _counts(steps: np.ndarray) -> np.ndarray:
    """The number of set bits before each stretch."""
    each = np.add.reduceat(np.bitwise_count(steps).astype(np.int64), np.arange(0, len(steps), STRIDE)) if len(steps) else np.zeros(0, np.int64)
    return (np.cumsum(each) - each).astype("<u4")
