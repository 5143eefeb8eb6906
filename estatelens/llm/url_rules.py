"""Allow and block rules for URLs, looked up in a memory-mapped digest array.

The rules' 64-bit hashes lie sorted in one file and their texts in another.
Spark copies both to each executor once, and all its tasks map the same pages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict) of the crawl's rules.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST_AND_PATH, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST_AND_PATH, 2)


def write_index(rules: Iterable[tuple[str, str, str]], folder: str) -> tuple[str, str]:
    """Write the sorted hashes and, in their order, the rules' texts.  Of equal rules, one that blocks counts."""
    verdicts: dict[str, str] = {}
    for host, path, verdict in rules:
        rule = host.lower() + path
        verdicts[rule] = "block" if "block" in (verdict, verdicts.get(rule)) else verdict
    keys = sorted((xxhash.xxh64_intdigest(rule.encode()), rule) for rule in verdicts)
    name = uuid.uuid4().hex
    digests, texts = os.path.join(folder, f"{name}.digests.npy"), os.path.join(folder, f"{name}.rules.arrow")
    np.save(digests, np.array([key for key, _ in keys], np.uint64))
    table = pa.table({"rule": pa.array([r for _, r in keys], pa.string()), "verdict": pa.array([verdicts[r] for _, r in keys], pa.string())})
    with pa.OSFile(texts, "wb") as file, pa.ipc.new_file(file, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return digests, texts


class RuleIndex:
    """The mapped files of :func:`write_index`."""

    def __init__(self, digests: str, texts: str):
        self.digests = np.load(digests, mmap_mode="r")
        table = pa.ipc.open_file(pa.memory_map(texts)).read_all()
        self.rules, self.verdicts = (table[c].combine_chunks() if len(table) else pa.array([], pa.string()) for c in ("rule", "verdict"))

    def find(self, keys: list[str]) -> np.ndarray:
        """The row of each key's rule, or -1.  The rule's text is compared, so equal hashes do no harm."""
        hashes = np.array([xxhash.xxh64_intdigest(key.encode()) for key in keys], np.uint64)
        rows = np.searchsorted(self.digests, hashes)
        found = np.full(len(keys), -1)
        same = np.flatnonzero((rows < len(self.digests)) & (self.digests[np.minimum(rows, len(self.digests) - 1)] == hashes)) if len(self.digests) else []
        for i in same:
            row = rows[i]
            while row < len(self.digests) and self.digests[row] == hashes[i]:
                if self.rules[int(row)].as_py() == keys[i]:
                    found[i] = row
                    break
                row += 1
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the
    URL's path starts with the rule's.  The longest wins, of equally long ones
    the one with the longer host.  A URL that no rule fits is allowed.  A null, or text
    without ``://``, has an empty host and path.  Former columns of the four
    result names are replaced.
    """
    context = pages.sparkSession.sparkContext
    files = write_index(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for file in files:
        context.addFile(file)
    names = [os.path.basename(file) for file in files]
    lengths = sorted({len(path) for _, path, _ in rules}, reverse=True)
    depths = sorted({len(host.split(".")) for host, _, _ in rules})  # other suffixes of a host, however many, fit no rule
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict")
    columns = pages.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(*map(SparkFiles.get, names))
        for batch in batches:
            keys, owners = [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                labels = host.split(".")
                own = [(".".join(labels[-k:]), path[:n]) for k in depths if k <= len(labels) for n in lengths if n <= len(path)]
                own.sort(key=lambda key: (-len(key[0]) - len(key[1]), -len(key[0])))
                keys += [h + p for h, p in own]
                owners += [row] * len(own)
            found, owners = index.find(keys), np.array(owners, np.int64)
            rows, first = np.unique(owners[found >= 0], return_index=True)
            best = np.full(batch.num_rows, -1)
            best[rows] = found[found >= 0][first]
            chosen = pa.array(best, mask=best < 0)
            verdict = index.verdicts.take(chosen).fill_null("allow")
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), index.rules.take(chosen), verdict], [*columns, "rule", "verdict"])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in pages.schema]
    return pages.mapInArrow(judge, ", ".join([*types, "rule string", "verdict string"]))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's rules applied to every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), CRAWL_RULES).drop("url")
