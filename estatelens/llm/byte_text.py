"""Words and word sequences of whole texts as arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so the memory
of a task does not depend on how many rows it reads.  A longer text is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
#: A-Z to a-z; every other byte stays.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(exponent: int, length: int) -> np.ndarray:
    """Powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[exponent]) < length:
        size = max(length, BLOCK_BYTES + 1)
        table = np.full(size, pow(BASE, exponent, 1 << 64), np.uint64)
        table[0] = 1
        _powers[exponent] = np.cumprod(table)
    return _powers[exponent][:length]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones different."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash before each byte and after the last."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table(1, len(data)), out=running[1:])
    return running


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, whatever its position."""
    return mix((running[ends] - running[starts]) * _power_table(-1, len(running))[starts])


@dataclass
class Block:
    """Whole texts as one byte array; text ``i`` has the bytes from ``bounds[i]`` to ``bounds[i + 1] - 1``.

    Every text is followed by a line feed, which belongs to no word.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a column of texts; a null counts as an empty text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    lines = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_binary()) for x in (b"", b"\n")))
    _, offsets, values = lines.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(values, np.uint8)
    first = 0
    while first < len(lines):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        yield Block(slice(first, last), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that the 256-entry table ``inside`` marks."""
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    return edges[::2], edges[1::2]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; of all words if there are fewer."""
    length = min(length, len(words))
    if not length:
        return words[:0]
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = mix(total + np.uint64(k + 1)) * np.uint64(BASE) + words[k : k + len(total)]
    return mix(total)
