"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found exactly, without comparing a part with every entry.
For each dimension, the entries are sorted by their coordinate, and a bit mask
tells which of them stand before each place.  Two masks give the entries
within a radius in that dimension, and the masks of all dimensions together give
the candidates.  If the nearest of them lies within the radius, none outside can be nearer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.lineage import cut_lineage

SCALE = 1024
ENTRIES = 256
PARTS = 4
#: Components are cut off here, so that squared distances of a thousand dimensions fit in 64 bits.
LARGEST = 1 << 25
ROWS = 1024
FAR = np.iinfo(np.int64).max


@dataclass
class Codebook:
    """Entries for one part of the vectors, and which of them stand before each place in a dimension."""

    entries: np.ndarray
    sorted: np.ndarray = field(init=False)
    before: np.ndarray = field(init=False)
    radius: float = field(init=False)

    def __post_init__(self):
        count, width = self.entries.shape
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0)
        held = np.zeros((width, count + 1, -(-count // 64) * 64), np.uint8)
        for d in range(width):
            held[d, np.arange(1, count + 1), order[:, d]] = 1
        held = np.maximum.accumulate(held, axis=1)
        self.before = np.packbits(held, axis=2, bitorder="little").view(np.uint64)
        # Half of the entries have a neighbour within the first radius.
        apart = np.array([_squares(self.entries, entry) for entry in self.entries])
        np.fill_diagonal(apart, FAR)
        self.radius = max(1.0, float(np.median(apart.min(axis=1))) ** 0.5) if count > 1 else 1.0

    def _within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, the entries whose every coordinate is within its radius."""
        found = None
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            own = self.before[d, high] & ~self.before[d, low]
            found = own if found is None else found & own
        return np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part, of equally near ones the first, and its squared distance."""
        entry, error = np.zeros(len(parts), np.int64), np.full(len(parts), FAR)
        left, radius = np.arange(len(parts)), np.full(len(parts), np.ceil(self.radius).astype(np.int64))
        while len(left):
            row, candidate = np.nonzero(self._within(parts[left], radius[left]))
            distance = np.full((len(left), len(self.entries)), FAR)
            distance[row, candidate] = _squares(parts[left[row]], self.entries[candidate])
            entry[left], error[left] = distance.argmin(axis=1), distance.min(axis=1)
            # A candidate beyond the radius says how far the next search has to reach.
            reach = np.where(error[left] < FAR, np.ceil(np.sqrt(error[left].astype(float))) + 1, 2.0 * radius[left]).astype(np.int64)
            beyond = error[left].astype(float) > radius[left].astype(float) ** 2
            radius[left] = reach
            left = left[beyond]
        return entry, error


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number components by vector, part and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1, width)


def _sums(books: Callable[[], list[Codebook]], width: int):
    """For each part and entry, how many parts are nearest to it, and their sum: one row each at the end of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = books()
        counts = np.zeros((len(own), ENTRIES), np.int64)
        totals = np.zeros((len(own), ENTRIES, width), np.int64)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                parts = _parts(batch["vector"].slice(k, ROWS), width)
                for p, book in enumerate(own):
                    entry, _ = book.nearest(parts[:, p])
                    np.add.at(totals[p], entry, parts[:, p])
                    counts[p] += np.bincount(entry, minlength=ENTRIES)
        part, entry = np.nonzero(counts)
        sums = pa.FixedSizeListArray.from_arrays(pa.array(totals[part, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), sums], ["part", "entry", "n", "sums"])

    return add


def fit_codebooks(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", rounds: int = 4) -> list[np.ndarray]:
    """The entries for each part of the vectors, as arrays of whole numbers.

    They start as the parts of the vectors with the smallest keys and move to the middle of
    the parts nearest to them in each round.  All vectors count that :func:`encode_vectors`
    encodes.  Without any, there are no codebooks.
    """
    rows = rows.where(_usable(vector)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()["vector"].combine_chunks()
    if not len(first):
        return []
    length = len(first[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    width = length // PARTS
    first = first.filter(pc.equal(pc.list_value_length(first), length))
    entries = list(_parts(first, width).transpose(1, 0, 2).copy())
    rows = rows.where(F.size("vector") == length).select("vector")
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast([Codebook(own) for own in entries])
        found = rows.mapInArrow(_sums(lambda shared=shared: shared.value, width), "part long, entry long, n long, sums array<long>")
        moved = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(k))) for k in range(width)))
        for part, entry, count, *sums in moved.collect():  # at most ENTRIES rows for each part
            entries[part][entry] = [total // count for total in sums]
        shared.destroy()
    return entries


def encode_vectors(rows: DataFrame, entries: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """``rows`` with ``code`` and ``error`` in place of the vector.

    ``code`` has one byte for each part, the number of its nearest entry, and ``error`` is the
    squared distance of the vector from its code, both in units of 1 / 1024.  Left out are rows
    whose vector is null or empty, holds a null or a value that is not finite, or is not
    as long as those of the codebooks.  Repeated rows stay, and so do null keys.  Former
    columns named code or error are replaced.
    """
    rows = rows.drop(*({"code", "error"} - {vector}))
    names = [name for name in rows.columns if name != vector]
    types = ", ".join([*(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names), "`code` binary", "`error` bigint"])
    width = entries[0].shape[1] if entries else 0
    shared = rows.sparkSession.sparkContext.broadcast([Codebook(own) for own in entries])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                own = batch.slice(k, ROWS)
                parts = _parts(own[vector], width)
                found = [book.nearest(parts[:, p]) for p, book in enumerate(shared.value)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(found)), len(codes), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*(own[name] for name in names), codes, pa.array(sum(error for _, error in found))], [*names, "code", "error"])

    usable = rows.where(_usable(vector)).where(F.size(vector) == width * len(entries))
    return usable.mapInArrow(encode, types)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors, those of each label together, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    entries = fit_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors.select("vec_id", "label", "embedding"), entries))
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    components = ",".join(str(x) for own in entries for x in own.ravel().tolist())
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(components).cast("binary"), 256).alias("codebooks_sha256")
    )
