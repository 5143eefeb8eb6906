"""Token files against the tokenizer's own library, and sorted numbers against plain arrays."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from estatelens.llm import token_files
from estatelens.llm.elias_fano import SortedNumbers


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_sorted_numbers_give_back_each_number():
    rng = np.random.default_rng(3)
    for values in (
        [],
        [5],
        [-3, -3, 7],
        [-(2**63), 0, 2**63 - 1],
        np.zeros(5000),
        np.repeat([0, 10**9], 3000),
        np.sort(rng.integers(0, 10**6, 20_000)),
        np.sort(rng.integers(-(2**62), 2**62, 999)),
    ):
        values = np.asarray(values, np.int64)
        written = SortedNumbers.of(values).to_bytes()
        found, end = SortedNumbers.read(memoryview(b"..." + written), 3)
        assert end == len(written) + 3
        ranks = rng.permutation(len(values))
        assert np.array_equal(found.at(ranks), values[ranks])
    dense = SortedNumbers.of(np.arange(0, 5_000_000, 50))
    assert len(dense.to_bytes()) * 8 < 8 * dense.count  # of 64 bits each in a plain table


def test_files_hold_the_ids_of_the_library(spark, scratch_dir, definition, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rng = random.Random(4)
    signs = [" ", "\n", " ", " ", "́", "'s", "A", "é", "漢", "😀", "12", "...", "The", "Σ", "İ", "J", "Jˇ".replace("ˇ", "\u030c"), "I", "\u0307", ",", "'", "(x)", "<|endoftext|>", "<|start"]
    texts = [None, "", " \t ", "word " * 3000, " " * 100_000 + "x", "a" * 20_000, "<|ENDOFTEXT|> <|endoftext|>", *("".join(rng.choices(signs, k=500)) for _ in range(40))]
    rows = [(7 * i - 50, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no name", "", 2), (-50, None, "", 3), (-50, "same name", "", 4)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    token_files.write_token_files(docs, os.path.join(scratch_dir, "tokens"), definition, end_id=2)
    found = token_files.read_token_files(spark, os.path.join(scratch_dir, "tokens")).orderBy("start").collect()

    library, start = Tokenizer.from_str(definition), 0
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=order), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_no_documents_give_no_tokens(spark, scratch_dir, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, os.path.join(scratch_dir, "tokens"), definition, end_id=2)
    assert token_files.read_token_files(spark, os.path.join(scratch_dir, "tokens")).count() == 0


def test_forgotten_pieces_are_encoded_again(definition):
    import pyarrow as pa

    from estatelens.llm import byte_text as bt

    small, large = token_files.WordEncoder(definition, 600), token_files.WordEncoder(definition)
    for k in range(9):
        (block,) = bt.blocks(pa.array([f"one two{k} three{k} four", f"{k} {k}", None]))
        assert [x.tolist() for x in small.encode(block)] == [x.tolist() for x in large.encode(block)]
    assert len(small.pieces) < len(large.pieces)


def test_remembered_pieces_leave_memory_to_the_task(definition):
    import pyarrow as pa

    from estatelens.llm import byte_text as bt

    encoder, most = token_files.WordEncoder(definition), 0
    for k in range(0, 60_000, 2000):
        (block,) = bt.blocks(pa.array([" ".join(f"{i}{'é' * 250}" for i in range(k, k + 2000))]), 1 << 21)
        encoder.encode(block)
        most = max(most, encoder.pieces.nbytes + encoder.ids.nbytes + encoder.ends.nbytes)
    assert 8 << 20 < most <= 32 << 20
