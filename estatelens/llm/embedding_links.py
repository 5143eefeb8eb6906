"""Near-duplicate vectors, found by passes over vectors sorted by random hashes.

In each pass, a vector's key is the concatenation of the sides of random
hyperplanes it lies on.  Close vectors mostly share a long start of the key, so
they stand near each other in lexicographic order, where each is compared with
its next neighbours.  Pairs found in any pass are joined to groups.  The number
of passes grows with the largest label, so that large tables lose no more pairs
than small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components
from estatelens.llm.lineage import cut_lineage

#: Sorted passes over labels of up to FEW vectors.  In more vectors, others come
#: between two close ones, so a pass finds fewer pairs: about n ** -DECLINE of them.
PASSES = 16
FEW = 10_000
DECLINE = 0.21
NEIGHBOURS = 12
KEY_BITS = 60
#: Vectors of one group that are compared in one step.
BLOCK = 2048


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, with zeros after the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1.  Rows without a direction are left out."""
    for batch in batches:
        for n in set(lengths := batch["embedding"].value_lengths().to_pylist()) - {None, 0}:
            part = batch.filter(pa.array([x == n for x in lengths]))
            values = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)
            scale = np.abs(values).max(axis=1, keepdims=True)
            with np.errstate(all="ignore"):
                values = values / scale
                values = values / np.sqrt((values**2).sum(axis=1, keepdims=True))
            good = np.isfinite(values).all(axis=1)
            flat = pa.array(values[good].ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(good.sum() + 1, dtype=np.int32) * n), flat)
            kept = part.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["label"].cast(pa.int64()), lists], ["vec_id", "label", "unit"])


def passes_for(largest: int) -> int:
    """Passes that find the same share of close pairs whatever the size of the largest label."""
    return math.ceil(PASSES * max(1.0, largest / FEW) ** DECLINE)


def _keys(passes: int):
    """Each vector once per pass, with its key in that pass."""

    def key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _matrix(batch["unit"])
            for number in range(passes):
                planes = np.random.default_rng(number).standard_normal((units.shape[1], KEY_BITS))
                key = (units @ planes > 0) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                turn = pa.array(np.full(len(key), number, np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, turn, pa.array(key)], ["vec_id", "label", "unit", "turn", "key"])

    return key_batches


def _neighbours(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([b for b in (before, batch) if b is not None]).combine_chunks().to_batches()[0]
            old = before.num_rows if before is not None else 0
            before = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            ids, labels, turns = (rows[c].to_numpy() for c in ("vec_id", "label", "turn"))
            lengths = rows["unit"].value_lengths().to_numpy()
            linked, units = np.zeros((NEIGHBOURS + 1, len(ids)), bool), _matrix(rows["unit"])
            for d in range(1, min(NEIGHBOURS + 1, len(ids))):
                alike = (turns[d:] == turns[:-d]) & (labels[d:] == labels[:-d]) & (lengths[d:] == lengths[:-d])
                linked[d, d:] = alike & (np.einsum("ij,ij->i", units[d:], units[:-d]) >= least)
            linked[:, :old] = False  # compared with the batch before
            # A link is implied, and left out, if both ends are linked with a vector between them.
            given = linked.copy()
            for d in range(2, NEIGHBOURS + 1):
                for e in range(1, d):
                    between = np.zeros(len(ids), bool)
                    between[e:] = linked[d - e, : len(ids) - e]
                    given[d] &= ~(linked[e] & between)
            d, at = np.nonzero(given)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at - d]), pa.array(ids[at])], ["a", "b"])

    return compare


def _link_counts(least: float):
    """Links within groups of rows that arrive sorted by ``component, x, y``; side 0 is compared with side 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks()
            if not table.num_rows:
                continue
            rows = table.to_batches()[0]
            edges = _edges(rows)
            for a, b in zip(edges[:-2], edges[1:-1], strict=True):
                yield _count(rows.slice(a, b - a), least)
            rest = rows.slice(edges[-2])
        if rest is not None:
            yield _count(rest, least)

    return count


def _edges(rows: pa.RecordBatch) -> list[int]:
    keys = np.stack([rows[c].to_numpy() for c in ("component", "x", "y")])
    return [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]


def _count(rows: pa.RecordBatch, least: float) -> pa.RecordBatch:
    side, ids, core = rows["side"].to_numpy(), rows["vec_id"].to_numpy(), rows["core"].to_numpy(zero_copy_only=False)
    units = _matrix(rows["unit"])
    x, y = side == 0, side == 1
    near = (units[x] @ units[y].T >= least) & (ids[x][:, None] != ids[y][None, :])
    # Side 0 holds the outer vectors; the core's links with them are counted from here too.
    counts = np.concatenate([near.sum(axis=1), near[:, core[y]].sum(axis=0)])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[x], ids[y][core[y]]])), pa.array(counts.astype(np.int64))], ["vec_id", "links"])


def _links_within(members: DataFrame, least: float) -> DataFrame:
    """``(vec_id, links)``: partial counts of each vector's links in its group.

    Vectors within half the threshold's angle of the group's first are its core.
    They are all linked with one another, so only the others are compared,
    block by block, with the whole group.
    """
    pivots = members.where("vec_id = component").select("component", F.col("unit").alias("pivot"))
    cosine = F.aggregate(F.zip_with("unit", "pivot", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    half = float(np.sqrt((1 + least) / 2)) + 1e-9
    placed = cut_lineage(members.join(pivots, "component").select("component", "vec_id", "unit", (cosine >= half).alias("core")))
    sizes = placed.groupBy("component").agg(F.count_if("core").alias("inner"), F.count_if(~F.col("core")).alias("outer"))
    inner = placed.where("core").join(sizes, "component").select("vec_id", (F.col("inner") - 1).alias("links"))

    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    sizes = sizes.where("outer > 0").select("component", blocks("outer").alias("xs"), F.ceil((F.col("inner") + F.col("outer")) / BLOCK).cast("int").alias("ys"))
    rows = placed.join(sizes, "component").withColumn("spot", F.xxhash64("vec_id"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    common = ["component", "vec_id", "unit", "core"]
    outer = rows.where("NOT core").select(*common, F.pmod("spot", "xs").cast("int").alias("x"), every("ys").alias("y"), F.lit(0).alias("side"))
    whole = rows.select(*common, every("xs").alias("x"), F.pmod("spot", "ys").cast("int").alias("y"), F.lit(1).alias("side"))
    pairs = outer.unionByName(whole).repartition("component", "x", "y").sortWithinPartitions("component", "x", "y")
    return inner.unionByName(pairs.mapInArrow(_link_counts(least), "vec_id long, links long"))


def embedding_links(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of ``vectors(vec_id, embedding, label)`` with equal labels and a cosine of at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (vectors of its group
    that it is linked with directly), ``component_id`` (the smallest ``vec_id``
    reachable over links, itself included) and ``kept`` (it is that smallest
    one).  A vector that is null, empty or zero, holds a null or a non-finite
    number, or has no label is linked with nothing.  ``vec_id`` is taken to be
    unique; of rows that repeat one, any counts.  Vectors of different lengths are not compared.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").where("vec_id IS NOT NULL")
    vectors = vectors.dropDuplicates(["vec_id"])
    usable = vectors.where("label IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)")
    units = cut_lineage(usable.mapInArrow(_units, "vec_id long, label long, unit array<double>"))
    order = ["turn", "label", "key", "vec_id"]
    largest = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    keyed = units.mapInArrow(_keys(passes_for(largest)), "vec_id long, label long, unit array<double>, turn int, key long")
    found = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(least), "a long, b long")
    groups = cut_lineage(connected_components(cut_lineage(found.distinct())))
    members = units.join(groups, F.col("vec_id") == F.col("id")).select("component", "vec_id", "unit")
    counts = _links_within(members, least).groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .join(counts, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
