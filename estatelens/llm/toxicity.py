"""Toxic sentences, learnt from labels of whole documents.

Each sentence gets the probability of a logistic model over its words and their
starts.  A document is toxic if at least one of its sentences is (noisy-or),
which is what the document's label is fitted to.  The fitted model then names the sentences.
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

WORD_BITS = 18
#: Bytes of a word's start that count as features of their own, for inflected and compound words.
WORD_STARTS = (4, 5)
#: Training documents that must hold a word before it gets a weight.
LEAST_DOCUMENTS = 5
#: Words that a fitting step handles at a time, which bounds its memory.
PIECE = 1 << 20
LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Sentences:
    """A block of texts: ``words`` are features, each with its sentence; sentences have their text and bytes."""

    words: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: int
    data: np.ndarray


def sentences(texts: pa.Array) -> Iterator[Sentences]:
    """The sentences that have words.  A sentence ends at ``.``, ``!``, ``?``, a line's end or the text's."""
    for block in bt.blocks(texts):
        data = bt.ASCII_LOWER[block.data]
        starts, ends = bt.spans(data, LETTERS)
        running = bt.prefix_hashes(data)
        forms = [bt.span_hashes(running, starts, ends)]
        forms += [bt.mix(bt.span_hashes(running, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in WORD_STARTS]
        words = (np.stack(forms, axis=1).ravel() >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        breaks = np.flatnonzero(SENTENCE_END[data])
        numbers, sentence = np.unique(np.searchsorted(breaks, starts), return_inverse=True)
        first = np.concatenate(([0], breaks + 1))[numbers]
        sentence = np.repeat(sentence, len(forms))
        yield Sentences(words, sentence, np.searchsorted(block.bounds, first, "right") - 1, first, breaks[numbers] + 1, len(block.bounds) - 1, block.data)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float = 0.0

    def odds(self, words: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        """Log odds of each sentence."""
        return self.bias + np.bincount(sentence, self.weights[words], count)


def _pieces(lengths: np.ndarray, text: np.ndarray) -> list[tuple[slice, slice]]:
    """Sentences and their words in pieces of whole documents, about PIECE words each."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    first = np.flatnonzero(np.diff(text, prepend=-1))
    starts = first[np.unique(ends[first] // PIECE, return_index=True)[1]]
    return [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(starts, [*starts[1:], len(lengths)], strict=True)]


def _common_words(words: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that enough documents hold, and how many of them each sentence has."""
    documents = np.zeros(1 << WORD_BITS, np.int64)
    pieces = _pieces(lengths, text)
    for of, at in pieces:
        pairs = np.unique((np.repeat(text[of], lengths[of]) << WORD_BITS) | words[at]) & ((1 << WORD_BITS) - 1)
        documents += np.bincount(pairs, minlength=len(documents))
    kept = (documents >= LEAST_DOCUMENTS)[words]
    rest = np.zeros_like(lengths)
    for of, at in pieces:
        rest[of] = np.bincount(np.repeat(np.arange(of.stop - of.start), lengths[of])[kept[at]], minlength=of.stop - of.start)
    return words[kept], rest


def fit_toxicity(words: np.ndarray, lengths: np.ndarray, text: np.ndarray, toxic: np.ndarray, steps: int = 150) -> ToxicityModel:
    """Fit by gradient steps on the noisy-or likelihood.  Without both kinds of label, the score is their share.

    ``words`` has the words of all sentences in order, ``lengths`` the number of
    words of each sentence, ``text`` its document and ``toxic`` the documents' labels.
    """
    model = ToxicityModel(np.zeros(1 << WORD_BITS), -5.0)
    if toxic.all() or not toxic.any():
        model.bias = 30.0 if len(toxic) and toxic.all() else -30.0
        return model
    words, lengths = _common_words(words, lengths, text)
    pieces = _pieces(lengths, text)
    slope, spread = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    odds = np.zeros(len(text))
    for step in range(1, steps + 1):
        for of, at in pieces:
            count = of.stop - of.start
            odds[of] = model.odds(words[at], np.repeat(np.arange(count), lengths[of]), count)
        np.clip(odds, -30, 30, out=odds)
        chance = 1.0 / (1.0 + np.exp(-odds))
        none = np.exp(-np.bincount(text, np.logaddexp(0, odds), len(toxic)))
        push = chance * np.where(toxic, -none / np.maximum(1.0 - none, 1e-9), 1.0)[text]
        gradient = np.append(np.zeros(len(model.weights)), push.sum())
        for of, at in pieces:
            gradient[:-1] += np.bincount(words[at], np.repeat(push[of], lengths[of]), len(model.weights))
        gradient /= len(toxic)
        gradient[:-1] += 1e-5 * model.weights
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        moved = 0.2 * slope / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        model.weights -= moved[:-1]
        model.bias -= moved[-1]
    return model


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for block in sentences(batch["text"]):
            lengths = np.bincount(block.sentence, minlength=len(block.text))
            cuts = np.searchsorted(block.text, np.arange(block.texts + 1))
            ends = np.concatenate(([0], np.cumsum(lengths)))[cuts]
            lists = [pa.ListArray.from_arrays(pa.array(c.astype(np.int32)), pa.array(x.astype(np.int32))) for c, x in ((ends, block.words), (cuts, lengths))]
            yield pa.RecordBatch.from_arrays([batch["label"].slice(first, block.texts).cast(pa.int32()), *lists], ["label", "words", "lengths"])
            first += block.texts


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> ToxicityModel:
    """Fit to at most ``most`` training documents of ``labels(doc_id, toxic)``."""
    sample = labelled_documents(docs, labels, "toxic", most).mapInArrow(_word_lists, "label int, words array<int>, lengths array<int>").toArrow()
    toxic = sample["label"].to_numpy() == 1
    words, lengths = (np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in sample[name].chunks)]) for name in ("words", "lengths"))
    counts = [c.value_lengths().to_numpy() for c in sample["lengths"].chunks]
    del sample
    text = np.repeat(np.arange(len(toxic)), np.concatenate([np.zeros(0, np.int32), *counts]))
    return fit_toxicity(words, lengths, text, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted, toxic_sentences)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability that at least one sentence is toxic and
    ``toxic_sentences`` holds the sentences that reach ``threshold`` by
    themselves.  A text that is null or has no words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            first = 0
            for block in sentences(batch["text"]):
                odds = shared.value.odds(block.words, block.sentence, len(block.text))
                scores = -np.expm1(-np.bincount(block.text, np.logaddexp(0, odds), block.texts))
                named: list[list[str]] = [[] for _ in range(block.texts)]
                for i in np.flatnonzero(odds >= least):
                    named[block.text[i]].append(block.data[block.starts[i] : block.ends[i]].tobytes().decode().strip())
                predicted = pa.array((scores >= threshold).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, block.texts), pa.array(scores), predicted, pa.array(named, pa.list_(pa.string()))],
                    ["doc_id", "score", "predicted", "toxic_sentences"],
                )
                first += block.texts

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int, toxic_sentences array<string>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", F.size("toxic_sentences").alias("n_toxic_sentences"))
