"""Conversations rebuilt from messages that quote one another.

A reply repeats passages of earlier messages behind ``>`` signs, one more for
each level.  Quoted passages are matched with the messages that wrote them, and
where a reply quotes only parts of passages, their sentences are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.lineage import cut_lineage

MARKS = re.compile(r"(?:[ \t]*>)*")
#: How mail programs end the line that introduces a quote, in English, German, French, Spanish and Italian.
INTRODUCES = re.compile(r"\b(?:wrote|schrieb\b[^:]{0,100}|a écrit|escribió|ha scritto)\s*:$")
#: The start of such a line's second half, if it was broken in two.
CONTINUES = re.compile(r"[<a-z]")
SENTENCE_END = re.compile(r"(?<=[.!?]) ")
#: Levels of the rows that stand for a whole message, and for all that a message quotes.
WHOLE, QUOTED = -1, -2


def parse_levels(text: str | None) -> list[tuple[int, str]]:
    """The passages of a message with their quote level, 0 for its own words.

    A passage is a run of lines of one level without an empty line.  A line such as
    "Ann wrote:" above a deeper quote belongs to no passage.
    """
    passages: list[tuple[int, list[str]]] = []
    apart = True
    for line in (text or "").split("\n"):
        marks = MARKS.match(line).group()
        level, words = marks.count(">"), line[len(marks) :].strip()
        if words:
            if apart or passages[-1][0] != level:
                if passages and passages[-1][0] < level:
                    _drop_introduction(passages)
                passages.append((level, []))
            passages[-1][1].append(words)
        apart = not words
    return [(level, "\n".join(lines)) for level, lines in passages]


def _drop_introduction(passages: list[tuple[int, list[str]]]) -> None:
    lines = passages[-1][1]
    if INTRODUCES.search(lines[-1]):
        broken = CONTINUES.match(lines.pop())
        if broken and lines:
            lines.pop()
        if not lines:
            passages.pop()


def whole(passage: str) -> list[str]:
    """The passage in lower case and with single spaces."""
    return [" ".join(passage.lower().split())]


def sentences(passage: str) -> list[str]:
    """The sentences of a passage, likewise."""
    return SENTENCE_END.split(*whole(passage))


def _key(content: str) -> bytes:
    return hashlib.blake2b(content.encode(), digest_size=16).digest()


def _message_rows(number: int, text: str | None, pieces: Callable[[str], list[str]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Each distinct piece, the whole message, and what it quotes as its writer had it."""
    found = [(level, piece) for level, passage in parse_levels(text) for piece in pieces(passage)]
    yield from ((number, level, len(piece), _key(piece)) for level, piece in dict.fromkeys(found))
    for kind, up in ((WHOLE, 0), (QUOTED, 1)):
        content = [f"{level - up} {piece}" for level, piece in found if level >= up]
        if content:
            yield number, kind, 0, _key("\n".join(content))


def _cut(messages: DataFrame, pieces: Callable[[str], list[str]]) -> DataFrame:
    """``(message_id, level, length, key)`` of the ``pieces`` of each passage."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["message_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
            rows = [row for number, text in texts for row in _message_rows(number, text, pieces)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["message_id", "level", "length", "key"])

    return messages.mapInArrow(cut, "message_id long, level int, length int, key binary")


def _own_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = ["\n\n".join(p for level, p in parse_levels(text) if not level) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["message_id"], pa.array(own, pa.string())], ["message_id", "text"])


def _latest_holders(passages: DataFrame) -> DataFrame:
    """``(message_id, holder)``: for each thing a message quotes, the latest message before it that holds the same.

    Looked up are the writers of each quoted passage, messages that quote it one
    level less deeply, and messages quoted as a whole.  A passage may be held and
    quoted by any number of messages, so its rows are sorted over several ranges,
    and each range starts from the latest holder in those before.
    """
    held = passages.where(F.col("level") != QUOTED).select("key", "level", "message_id", F.col("message_id").alias("holder"))
    levels = F.when(F.col("level") == QUOTED, F.array(F.lit(WHOLE))).otherwise(F.array_distinct(F.array(F.lit(0), F.col("level") - 1)))
    asked = passages.where((F.col("level") > 0) | (F.col("level") == QUOTED)).select("key", F.explode(levels).alias("level"), "message_id")
    rows = held.unionByName(asked.distinct().withColumn("holder", F.lit(None).cast("long")))
    placed = cut_lineage(rows.repartitionByRange("key", "level", "message_id").withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("key", "level", "part").orderBy("message_id", F.col("holder").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key", "level").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("key", "level", "part").agg(F.max("holder").alias("last")).withColumn("earlier", F.max("last").over(before))
    near = placed.withColumn("near", F.max("holder").over(within)).where("holder IS NULL")
    found = near.join(ranges.where("earlier IS NOT NULL"), ["key", "level", "part"], "left")
    return found.select("message_id", F.coalesce("near", "earlier").alias("holder")).where("holder IS NOT NULL").distinct()


def _parents(passages: DataFrame) -> DataFrame:
    """``(message_id, parent_id)`` for each message that quotes an earlier one."""
    said = passages.where("level >= 0")
    theirs = said.select(F.col("message_id").alias("holder"), "key", F.col("level").alias("held"))
    shared = _latest_holders(passages).join(theirs, "holder").join(said.where("level > 0"), ["message_id", "key"]).where("level > held")
    # A message quoted at some depth has all its passages that much deeper in the reply.
    scored = shared.groupBy("message_id", "holder", (F.col("level") - F.col("held")).alias("depth")).agg(
        F.sum("length").alias("length"), F.min("held").alias("own")
    )
    best = F.max(F.struct(-F.col("depth"), "length", "holder"))["holder"]
    return scored.where("own = 0").groupBy("message_id").agg(best.alias("parent_id"))


def _parents_by_sentence(messages: DataFrame, quoting: DataFrame) -> DataFrame:
    """Like :func:`_parents`, for the messages in ``quoting``, which quote no whole passage of an earlier one."""
    asked = cut_lineage(_cut(messages.join(quoting, "message_id", "left_semi"), sentences).where("level > 0"))
    written = _cut(messages, sentences).where("level = 0").join(asked.select("key").distinct(), "key", "left_semi")
    return _parents(cut_lineage(asked.unionByName(written)))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in ``messages(message_id, text)``, whose ids grow with time.

    Returns one row per message: ``conversation_id`` (its first message),
    ``depth`` (replies between the two), ``message_id``, ``parent_id`` (the
    message it answers, or null) and ``text`` without quotes.  Sorted by the
    first three, a conversation reads in reply order.

    A message answers the one that wrote its least deeply quoted passage.  Of
    several, it is the one that shares most of the quoted text, deeper levels
    included, and then the latest before the reply.  If it quotes no whole passage of an
    earlier message, its quoted sentences decide in the same way.  Quotes of later or unknown messages link nothing.  A
    null or empty text stays as an empty message.  Rows without an id are left
    out, and of rows that repeat one, any counts.
    """
    messages = messages.select("message_id", "text").where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    passages = cut_lineage(_cut(messages, whole))
    parents = cut_lineage(_parents(passages))
    quoting = passages.where("level > 0").select("message_id").distinct().join(parents, "message_id", "left_anti")
    if not quoting.isEmpty():
        parents = parents.unionByName(_parents_by_sentence(messages, quoting))

    links = cut_lineage(messages.select("message_id").join(parents, "message_id", "left"))
    above = links.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth"))
    farthest = None
    while True:  # each pass doubles the distance looked up
        above = cut_lineage(above)
        now = above.agg(F.sum("depth")).first()[0]
        if now == farthest:
            break
        farthest = now
        higher = above.where("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        above = above.join(higher, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
    own = messages.mapInArrow(_own_words, "message_id long, text string")
    return above.join(links, "message_id").join(own, "message_id").select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
