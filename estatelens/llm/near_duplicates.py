"""Near duplicates among documents, by an inverted join on MinHash coordinates.

A document is the set of its word shingles.  Its signature has one minimum per
hash function, and two signatures agree in about as large a share of the
coordinates as the sets have of their shingles in common.  Pairs that agree in
enough coordinates are then compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import byte_text as bt
from estatelens.llm.components import connected_components
from estatelens.llm.lineage import cut_lineage

#: Coordinates of a signature, and in how many of them a pair must agree.  A
#: pair of similarity 0.85 agrees in fewer with a probability of 1 in 100,000.
COORDINATES = 24
AGREEMENTS = 12
#: Smallest shingle hashes of a set that stand for it before the full comparison.
SAMPLE = 256

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_rng = np.random.default_rng(31_337)
_MULTIPLIERS = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in bt.blocks(texts):
        data = bt.ASCII_LOWER[block.data]
        starts, ends = bt.spans(data, NOT_SPACE)
        hashes = bt.span_hashes(bt.prefix_hashes(data), starts, ends)
        cuts = np.searchsorted(starts, block.bounds)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(bt.sequence_hashes(hashes[a:b], words))


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in _shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    least = [((shingles ^ m) * a).min() for m, a in zip(_MASKS, _MULTIPLIERS, strict=True)]
                    signatures.append((bt.mix(np.array(least)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
                else:
                    signatures.append(np.zeros(COORDINATES, np.int32))
            flat = pa.array(np.concatenate(signatures) if signatures else np.zeros(0, np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), flat)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sketch


def _full_sets(words: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch["text"], words))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = pa.array(np.concatenate(sets or [np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), flat)], ["id", "shingles"])

    return full


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, with its group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, itself included) and ``kept`` (the
    document is its group's smallest).  Two documents are linked if ``percent``
    of the union of their shingle sets lies in both.  A text of fewer words
    than a shingle is one shingle; a text that is null or has no words is
    linked with nothing.  Rows that repeat a ``doc_id`` are kept as rows.
    Other columns of ``docs`` are ignored.

    Equal sets form one class, so copies never meet in pairs.  Classes are
    posted under the rarest coordinate values that could still reach the
    agreement threshold.  Within a posting list, each class is compared with
    the one that has most in common with others; only members that this leaves
    in different groups are compared with each other.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = cut_lineage(
        docs.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, set_key binary, signature array<int>")
    )
    classes = cut_lineage(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    )
    postings = cut_lineage(_postings(classes))
    central = F.max(F.struct("shared", -F.col("id")))
    leaders = postings.groupBy("key").agg((-central["col2"]).alias("a"), F.count("*").alias("members")).where("members > 1")
    stars = postings.join(leaders, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()

    listed = postings.join(leaders, "key", "left_semi").select("id").distinct()
    sets = docs.join(listed, docs.doc_id == listed.id, "left_semi").dropDuplicates(["doc_id"])
    sets = cut_lineage(sets.mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>"))

    near = cut_lineage(_similar(stars, sets, percent))
    groups = connected_components(near)
    rest = _similar(_apart(postings, classes, sets, groups, percent), sets, percent)
    groups = connected_components(groups.toDF("a", "b").unionByName(rest))

    members = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _postings(classes: DataFrame) -> DataFrame:
    """``(key, id, shared, posted)``: each class under its rarest coordinate values.

    Two classes that agree in AGREEMENTS coordinates share a value among the
    first COORDINATES - AGREEMENTS + 1 of either, in any order common to all.
    Rarest first keeps the lists short.  Values that occur once come first and
    need no posting.  ``shared`` says how often the class's values occur in all,
    which is highest for the text that copies were made from, and ``posted`` has
    all keys that the class is posted under.
    """
    values = classes.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", _key(F.col("at"), F.col("value")).alias("key")
    )
    shared = values.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = values.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("held"))
    prefix = F.greatest(F.size("held") - (AGREEMENTS - 1), F.lit(0))
    shared = F.aggregate("held", F.lit(0).cast("long"), lambda total, value: total + value["holders"])
    ranked = ranked.select("id", shared.alias("shared"), F.slice("held", F.lit(1), prefix).alias("held"))
    return ranked.select("id", "shared", F.col("held.key").alias("posted"), F.explode("held.key").alias("key"))


def _key(at: Column, value: Column) -> Column:
    return F.shiftleft(at.cast("long"), 32) + value.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.where(common * 100 >= union * percent).select("a", "b")


def _apart(postings: DataFrame, classes: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one posting list that lie in different groups and may be similar.

    Their smallest shingle hashes decide: exactly for sets of up to SAMPLE
    shingles, and for larger ones with room for five standard deviations.
    """
    placed = postings.join(groups, "id", "left").select("key", "id", "posted", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    keys = F.transform("signature", lambda value, at: _key(at, value))
    smallest = F.transform(F.slice("shingles", 1, SAMPLE), lambda shingle: F.shiftright(shingle, 32).cast("int"))
    rows = placed.join(mixed, "key", "left_semi").join(classes.select("id", "n", keys.alias("keys")), "id")
    rows = cut_lineage(rows.join(sets.select("id", smallest.alias("sample")), "id"))
    x, y = rows.alias("x"), rows.alias("y")
    both, larger = F.col("x.n") + F.col("y.n"), F.greatest("x.n", "y.n")
    least_common = both * percent / (100 + percent)
    room = 5 * (SAMPLE * percent * (100 - percent)) ** 0.5 / 100
    expected = F.when(larger <= SAMPLE, least_common - 0.001).otherwise(least_common * SAMPLE / larger - room)
    may = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.least("x.n", "y.n") * 100 >= larger * percent)
        # A pair that meets in several lists is looked at in the first one.
        & (F.array_min(F.array_intersect("x.posted", "y.posted")) == F.col("x.key"))
        & (F.size(F.array_intersect("x.keys", "y.keys")) >= AGREEMENTS)
        & (F.size(F.array_intersect("x.sample", "y.sample")) >= expected)
    )
    return x.join(y, may).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
