"""Token ids of whole corpora in binary files, with the bounds of each document.

A file is a row of blocks.  Each holds the ids of successive documents in one
array, of 2 bytes an id where the vocabulary allows it, and the documents' names
and bounds as sorted numbers in Elias-Fano form, so that any document is found
without a table of 64-bit offsets.  Documents stand in the order of their ids,
within a file and from file to file.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import byte_text as bt
from estatelens.llm.elias_fano import SortedNumbers
from estatelens.session import run_folder

#: Mark, bytes of the block, part of the table, ids of the part's earlier blocks, bytes an id,
#: documents without a name, ids.
HEAD = struct.Struct("<4sQIQBQQ")
MARK = b"TOK1"
#: Ids of a block, unless one document has more, and blocks of a file.
BLOCK_IDS = 1 << 20
FILE_BLOCKS = 32
#: Memory for the pieces of text that a worker remembers.  A forgotten piece is encoded again.
#: Each look-up needs more than that again for its index.
REMEMBERED_BYTES = 24 << 20
#: Text that is taken apart at a time, and documents at most.  Taking it apart needs many times as much.
TEXT_BYTES = 2 << 20
TEXT_ROWS = 1024

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
UPPER = np.array([chr(b).isupper() and b < 128 for b in range(256)])
#: Signs that never share a token with a letter.  An apostrophe may.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case, each distinct piece of text once.

    Texts are cut at white space, and between letters and signs.
    """

    def __init__(self, definition: str, remembered_bytes: int = REMEMBERED_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered_bytes = remembered_bytes
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        signs = [sign for sign in SIGNS if sign not in "".join(self.special)]
        self.signs = np.isin(np.arange(256), [ord(sign) for sign in signs])
        *pieces, text = self._ids(["Ab", *signs, "cD", "ab" + "cd".join(signs) + "cd \n\tAb"])
        if text != [i for sign in pieces[1:-1] for i in [*(pieces[0] if sign is pieces[1] else pieces[-1]), *sign]] + pieces[-1] + pieces[0]:
            raise ValueError("this tokenizer does not encode words on their own, whatever their case")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_binary())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """The place of each piece among the remembered ones, after learning the new ones."""
        if self.pieces.nbytes + self.ids.nbytes + self.ends.nbytes + distinct.nbytes > self.remembered_bytes:
            self._forget()
        known = pc.index_in(distinct, self.pieces)
        fresh = distinct.filter(known.is_null())
        ids, sizes = [self.ids], []
        for k in range(0, len(fresh), 4096):
            found = self._ids([piece.decode("utf-8", "replace") for piece in fresh[k : k + 4096].to_pylist()])
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(sizes[k:])))
        numbers = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers[numbers < 0] = len(self.pieces) + np.arange(len(fresh))
        self.pieces = pa.concat_arrays([self.pieces, fresh])
        self.ids, self.ends = np.concatenate(ids), np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        return numbers

    def _lowered(self, data: np.ndarray) -> np.ndarray:
        """``data`` with A to Z in lower case, unless that would make a special token or an accent follows."""
        upper = UPPER[data]
        upper[:-1] &= data[1:] < 0x80
        lowered = data + (upper.view(np.uint8) << 5)
        before, after = data.tobytes(), lowered.tobytes()
        return lowered if all(before.count(token) == after.count(token) for token in map(str.encode, self.special)) else data

    def encode(self, block: bt.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in one array, and where each text ends in it."""
        data = self._lowered(block.data)
        inside, letters, signs = ~WHITE_SPACE[data], LETTERS[data], self.signs[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (letters[1:] & signs[:-1]) | (signs[1:] & letters[:-1])
        starts = np.flatnonzero(first)
        place = np.cumsum(inside, dtype=np.int32)
        bounds = np.append(place[starts] - 1, place[-1]).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
        pieces = pieces.dictionary_encode()
        number = self._numbers(pieces.dictionary)[pieces.indices.to_numpy()]
        begin, length = self.ends[number], self.ends[number + 1] - self.ends[number]
        after = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(begin - after[:-1], length) + np.arange(after[-1])]
        return ids, after[np.searchsorted(starts, block.bounds[1:])]


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """Kept by a worker from task to task, with the pieces it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already, and each thread holds memory
    return WordEncoder(definition)


@dataclass
class TokenBlock:
    """Successive documents: their names, the bounds of each in ``ids``, and the ids.

    The first ``nameless`` documents have no name.  ``before`` counts the ids of
    earlier blocks of the same ``part`` of the table.
    """

    part: int
    before: int
    nameless: int
    names: SortedNumbers
    bounds: SortedNumbers
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        rest = b"".join([self.names.to_bytes(), self.bounds.to_bytes(), self.ids.tobytes()])
        return HEAD.pack(MARK, HEAD.size + len(rest), self.part, self.before, self.ids.itemsize, self.nameless, len(self.ids)) + rest

    @classmethod
    def read(cls, data: memoryview) -> TokenBlock:
        _, _, part, before, width, nameless, size = HEAD.unpack_from(data)
        names, at = SortedNumbers.read(data, HEAD.size)
        bounds, at = SortedNumbers.read(data, at)
        return cls(part, before, nameless, names, bounds, np.frombuffer(data, f"<u{width}", size, at))


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[memoryview]:
    """The bytes of each block in files given by their content."""
    for batch in batches:
        for content in batch["content"]:
            data = memoryview(content.as_buffer())
            while len(data):
                mark, length, *_ = HEAD.unpack_from(data)
                if mark != MARK:
                    raise ValueError("a block of tokens does not start where the one before ends")
                yield data[:length]
                data = data[length + 1 :]  # a line end stands between


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bt.Block]]:
    """Blocks of texts with the rows that they are from; only a few rows at a time are copied."""
    for batch in batches:
        for k in range(0, len(batch), TEXT_ROWS):
            own = batch.slice(k, TEXT_ROWS)
            for block in bt.blocks(own["text"], TEXT_BYTES):
                yield own, block


def _blocks(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition), TaskContext.get().partitionId(), 0
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        names, sizes, ids, waiting = [], [], [], 0

        def block() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(names)
            bounds = SortedNumbers.of(np.concatenate(([0], np.cumsum(np.concatenate(sizes)))))
            known = SortedNumbers.of(doc_ids.drop_null().to_numpy(zero_copy_only=False))
            written = TokenBlock(part, before, doc_ids.null_count, known, bounds, np.concatenate(ids)).to_bytes()
            return pa.RecordBatch.from_arrays([pa.array([written], pa.binary())], ["block"])

        for own, texts in _texts(batches):
            found, ends = encoder.encode(texts)
            names.append(own["doc_id"][texts.rows])
            sizes.append(np.diff(ends, prepend=0) + 1)
            ids.append(np.insert(found, ends, end_id).astype(width))
            waiting += len(ids[-1])
            if waiting >= BLOCK_IDS:
                yield block()
                names, sizes, ids, waiting, before = [], [], [], 0, before + waiting
        if names:
            yield block()
        pa.default_memory_pool().release_unused()  # the worker stays

    return encode


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` below ``folder``, each document followed by ``end_id``.

    A null or empty text has only the end id.  Rows that share an id stand in the
    order of their texts, and those without one come first.  Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(_blocks(definition, end_id), "block binary")
    # The text writer stores bytes as they are and ends each block with a line end.
    blocks.select(F.col("block").cast("string").alias("value")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(folder)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data in _each_block(batches):
        _, _, part, before, _, _, size = HEAD.unpack_from(data)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([before + size])], ["part", "size"])


def _documents(contents: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(TokenBlock.read, _each_block(batches)):
            bounds = block.bounds.at(np.arange(block.bounds.count))
            names = pa.concat_arrays([pa.nulls(block.nameless, pa.int64()), pa.array(block.names.at(np.arange(block.names.count)))])
            columns = [names, pa.array(np.full(len(names), block.part)), pa.array(block.before + bounds[:-1]), pa.array(np.diff(bounds))]
            if contents:
                ids, ends = pa.py_buffer(block.ids.astype("<u4")), pa.py_buffer((4 * bounds).astype(np.int32))
                columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, ends, ids]))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "place", "n_tokens", "ids"][: len(columns)])

    return read


def read_token_files(spark: SparkSession, folder: str, contents: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each document written below ``folder``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its own as
    unsigned little-endian 32-bit integers; ``contents=False`` leaves them out.
    """
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    files = files.select("content")
    # One row for each part of the table, of which there are no more than shuffle partitions.
    sizes = sorted(tuple(row) for row in files.mapInArrow(_sizes, "part long, size long").groupBy("part").agg(F.max("size")).collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, before, strict=False)], "part long, part_start long")
    documents = files.mapInArrow(_documents(contents), "doc_id long, part long, place long, n_tokens long" + ", ids binary" * contents)
    found = documents.join(F.broadcast(starts), "part")
    return found.select("doc_id", (F.col("part_start") + F.col("place")).alias("start"), "n_tokens", *["ids"] * contents)


def stored_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document to files in the shared folder, and list the documents read back.

    The tokenizer is by default word_bpe_49k.json in TOKENIZER_DIR, and id 2 ends each document.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    files = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, definition, end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
