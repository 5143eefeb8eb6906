"""Byte-level BPE encoding that reuses the chunks documents have in common.

Texts are cut where a rolling hash of the last bytes says so.  The cuts follow
the content, so equal passages give equal chunks wherever they stand, and a
task encodes a chunk once as long as it remembers it.  A cut can fall inside a
word, so the ids around each join are encoded anew.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import byte_text as bt

#: Bytes that the rolling hash sees, the mean distance of two cuts, and the least.
WINDOW = 8
CHUNK_BYTES = 1024
SHORTEST_CHUNK = 256
#: Memory for the chunks that a task remembers, at 16 bytes for each byte of text.
#: A forgotten chunk is encoded again.
REMEMBERED_BYTES = 16 << 20

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that the pattern can't step back from.  It makes them a token sequence of
#: their own, all but the last character if a word follows.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself where it prints, else 256 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)
        signs = _byte_of_sign()
        as_bytes = lambda token: bytes(signs[c] for c in token)
        ids = {as_bytes(token): i for token, i in model["model"]["vocab"].items() if all(c in signs for c in token)}
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        ids = {token: i for token, i in ids.items() if i not in special.values()}
        merged = [as_bytes("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["model"]["merges"]]
        order = [ids[token] for token in merged]
        if order != sorted(order):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ids, special_tokens=special)
        self.special = tuple(special)
        self.tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in [*ids.items(), *((text.encode(), i) for text, i in special.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)

    def encode(self, data: bytes) -> np.ndarray:
        text, done, parts = data.decode("utf-8", "replace"), 0, []
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            parts.append(self.encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(text[run.start() : end].encode()), np.uint32))
            done = end
        last = self.encoding.encode_to_numpy(text[done:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def chunk_cuts(data: np.ndarray) -> list[int]:
    """Positions where the bytes just before say to cut, never inside a character.

    Cuts closer than SHORTEST_CHUNK to the last one are passed over, so that a
    text that repeats itself isn't cut at every byte.
    """
    if len(data) <= WINDOW:
        return []
    windows = np.ndarray(len(data) - WINDOW, "<u8", np.ascontiguousarray(data), strides=(1,))
    marked = np.flatnonzero(windows * np.uint64(bt.BASE) < np.uint64((1 << 64) // CHUNK_BYTES)) + WINDOW
    cuts, last = [], 0
    for cut in marked[(data[marked] & 0xC0) != 0x80].tolist():
        if cut - last >= SHORTEST_CHUNK:
            cuts.append(last := cut)
    return cuts


def safe_before(text: bytes, at: int) -> int:
    """The last safe point up to ``at``: the start, or a space between two visible ASCII characters.

    A token always starts at such a space, whatever stands around it.
    """
    while (at := text.rfind(b" ", 0, at + 1)) > 0:
        if 0x20 < text[at - 1] < 0x7F and at + 1 < len(text) and 0x20 < text[at + 1] < 0x7F:
            return at
        at -= 1
    return 0


def safe_after(text: bytes, at: int) -> int:
    """The first safe point from ``at``, or the end."""
    while (at := text.find(b" ", at)) >= 0:
        if at and 0x20 < text[at - 1] < 0x7F and at + 1 < len(text) and 0x20 < text[at + 1] < 0x7F:
            return at
        at += 1
    return len(text)


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the ids of each distinct chunk."""

    def __init__(self, vocabulary: Vocabulary, remembered_bytes: int = REMEMBERED_BYTES):
        self.vocabulary, self.room = vocabulary, remembered_bytes
        self.known: OrderedDict[bytes, tuple[np.ndarray, np.ndarray]] = OrderedDict()

    def chunk(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk, and the byte position after each."""
        found = self.known.get(data)
        if found is None:
            ids = self.vocabulary.encode(data)
            found = ids, np.cumsum(self.vocabulary.lengths[ids])
            self.known[data] = found
            self.room -= 16 * len(data)
            while self.room < 0:
                self.room += 16 * len(self.known.popitem(last=False)[0])
        else:
            self.known.move_to_end(data)
        return found

    def encode(self, data: np.ndarray) -> np.ndarray:
        """The ids of a whole text, the same as if it were encoded in one piece."""
        if not len(data):
            return np.zeros(0, np.uint32)
        text, cuts = data.tobytes(), chunk_cuts(data)
        parts, done = [], 0
        for start, end in zip([0, *cuts], [*cuts, len(text)], strict=True):
            until = safe_before(text, end) if end < len(text) else end
            if done < until:
                ids, ends = self.chunk(text[start:end])
                first, last = np.searchsorted(ends, (done - start, until - start), "right")
                agrees = (not first or ends[first - 1] == done - start) and ends[last - 1] == until - start
                parts.append(ids[first:last] if agrees else self.vocabulary.encode(text[done:until]))
                done = until
            if done < end:  # the join with the next chunk
                after = safe_after(text, end)
                parts.append(self.vocabulary.encode(text[done:after]))
                done = after
        return np.concatenate(parts)


def _encoder(definition: str, digests: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        encoder = ChunkEncoder(vocabulary)
        for batch in batches:
            for block in bt.blocks(batch["text"]):
                ids = [encoder.encode(block.data[a : b - 1]) for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
                keys, sizes = batch["doc_id"][block.rows], pa.array(map(len, ids), pa.int64())
                if digests:
                    encoded = [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]
                    decoded = [hashlib.sha256(vocabulary.decode(x).encode()).hexdigest() for x in ids]
                    yield pa.RecordBatch.from_arrays([keys, sizes, pa.array(encoded), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                    flat = pa.array(np.concatenate(ids).view(np.int32))
                    yield pa.RecordBatch.from_arrays([keys, sizes, pa.ListArray.from_arrays(ends, flat)], ["doc_id", "n_tokens", "token_ids"])

    return encode


def read_definition(spark: SparkSession, tokenizer_file: str | None = None) -> str:
    """The JSON text of a tokenizer file on the driver; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)`` for every row of ``docs(doc_id, text)``.

    A null or empty text has no tokens.  Special tokens written out in a text
    get their own id.  Repeated rows are kept; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(definition, False), "doc_id long, n_tokens long, token_ids array<int>")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Like :func:`encode_documents`, with SHA-256 digests in place of the ids.

    ``ids_sha256`` is over the ids as little-endian 32-bit integers and
    ``decoded_sha256`` over the text decoded from them, so an exact round trip
    shows as the digest of the document's own text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(definition, True), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_definition(spark))
