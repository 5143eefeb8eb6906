"""Text quality by a support vector machine on Naive Bayes features.

The features say which word and layout n-grams a text holds.  Each is scaled by
the log ratio of its share in good and in bad texts, and a linear hinge-loss
model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import byte_text as bt
from estatelens.llm.labelled_sample import held_out, labelled_documents

FEATURE_BITS = 18
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[: ord(" ") + 1] = False
UPPER = np.zeros(256, np.uint64)
UPPER[ord("A") : ord("Z") + 1] = 1
SIGN = np.where([chr(b).isalnum() or b >= 128 for b in range(256)], 0, np.arange(256)).astype(np.uint64)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: the distinct features, text by text, and where each text's features start.

    A feature is a word, or a run of one to three word layouts.  The layout of a
    word is the case of its first two letters, its last sign, and whether it
    repeats the word before.
    """
    for block in bt.blocks(texts):
        starts, ends = bt.spans(block.data, NOT_SPACE)
        words = bt.span_hashes(bt.prefix_hashes(block.data), starts, ends)
        text = np.searchsorted(block.bounds, starts, "right") - 1
        repeats = np.zeros(len(words), np.uint64)
        repeats[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        layout = bt.mix(1 + UPPER[block.data[starts]] + 2 * UPPER[block.data[starts + 1]] + 4 * SIGN[block.data[ends - 1]] + 1024 * repeats)
        grams, owners = [words], [text]
        for n in (1, 2, 3):
            if len(layout) >= n:
                whole = text[n - 1 :] == text[: len(text) - n + 1]
                grams.append(bt.sequence_hashes(layout, n)[whole])
                owners.append(text[n - 1 :][whole])
        bits = np.uint64(64 - FEATURE_BITS)
        held = np.unique((np.concatenate(owners).astype(np.int64) << FEATURE_BITS) | (np.concatenate(grams) >> bits).astype(np.int64))
        cuts = np.searchsorted(held, np.arange(len(block.bounds), dtype=np.int64) << FEATURE_BITS)
        yield held & ((1 << FEATURE_BITS) - 1), cuts


@dataclass
class QualityModel:
    """Weight of each feature, its Naive Bayes scale, and the line from margin to log odds."""

    weights: np.ndarray
    scales: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, held: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(self.weights[held] * self.scales[held])))
        norm = np.concatenate(([0.0], np.cumsum(self.scales[held] ** 2)))
        return (total[cuts[1:]] - total[cuts[:-1]]) / np.sqrt(norm[cuts[1:]] - norm[cuts[:-1]] + 1.0)

    def scores(self, held: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.margins(held, cuts) + self.offset, -30, 30)))


def fit_quality(texts: list[np.ndarray], good: np.ndarray, passes: int = 10, penalty: float = 1.0) -> QualityModel:
    """Fit a model to texts given as feature arrays.  Without both kinds of label, every score is 0.5."""
    size = 1 << FEATURE_BITS
    model = QualityModel(np.zeros(size), np.zeros(size))
    if good.all() or not good.any():
        return model
    share = []
    for label in (True, False):
        count = np.ones(size)
        for k in np.flatnonzero(good == label):
            count[texts[k]] += 1.0  # a text's features are distinct
        share.append(np.log(count / count.sum()))
    model.scales = share[0] - share[1]
    signs, duals, order = np.where(good, 1.0, -1.0), np.zeros(len(texts)), np.random.default_rng(7)
    limits = penalty * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            held = texts[i]
            values = model.scales[held]
            values /= np.sqrt(values @ values + 1.0)
            gradient = signs[i] * (model.weights[held] @ values) - 1.0
            moved = min(max(duals[i] - gradient / max(values @ values, 1e-9), 0.0), limits[i])
            if moved != duals[i]:
                model.weights[held] += (moved - duals[i]) * signs[i] * values
                duals[i] = moved
    margins = np.array([model.margins(held, np.array([0, len(held)]))[0] for held in texts])
    for _ in range(200):  # logistic regression of the label on the margin
        error = 1.0 / (1.0 + np.exp(-(model.slope * margins + model.offset))) - good
        model.slope -= 2.0 * (error @ margins) / len(good)
        model.offset -= 2.0 * error.mean()
    return model


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for held, cuts in features(batch["text"]):
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(held.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["label"].slice(first, len(lists)).cast(pa.int32()), lists], ["label", "features"])
            first += len(lists)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel:
    """Fit to at most ``most`` training documents of ``labels(doc_id, quality)``."""
    sample = labelled_documents(docs, labels, "quality", most).mapInArrow(_feature_lists, "label int, features array<int>").toArrow()
    flat = sample["features"].combine_chunks()
    ends = np.concatenate(([0], np.cumsum(flat.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    held = flat.flatten().to_numpy()
    return fit_quality([held[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], sample["label"].to_numpy() == 1)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, score_name: str = "score", predicted_name: str = "predicted"
) -> DataFrame:
    """All columns of ``docs``, with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``).

    Former columns of these two names are replaced; others can be chosen.

    Only ``text`` is read for the score.  A null or empty text has no features
    and gets the score that the model gives to none.  Every row is kept.
    """
    docs = docs.drop(score_name, predicted_name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(held, cuts) for held, cuts in features(batch["text"])]
            scores = np.concatenate(parts or [np.zeros(0)])
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(scores), predicted], [*names, score_name, predicted_name])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema]
    return docs.mapInArrow(score, ", ".join([*types, f"`{score_name}` double", f"`{predicted_name}` int"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
