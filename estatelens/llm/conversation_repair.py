"""Conversations with missing, repeated, empty or cut-off turns, repaired at the least cost.

Turns are sorted across the cluster and cut into short stretches.  The cheapest
edits of each stretch are found on their own, for any role before and after it, and
then joined for the whole conversation, so that a very long one is no burden to a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.edit_search import BAD, edit_table, illegal_pairs, whole_conversation
from estatelens.llm.lineage import cut_lineage

STRETCH = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def sorted_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, role, text, last)``, written to the shared folder.

    ``at`` numbers the turns of a conversation in their order, and ``last`` is the last visible character.
    """
    said = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", said("role"), said("text"))
    # Texts that start alike go to one range, and so do equal rows.
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 100)).sortWithinPartitions("conv_id", "turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    return cut_lineage(ranges.select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text", last.alias("last")))


def find_faults(rows: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, initial, fault)`` for rows of :func:`sorted_turns`.

    ``fault`` is ``blank`` for a turn without visible text, else ``duplicate`` if its role and text
    came before in the conversation, else ``truncated`` if it does not end a sentence, else null.
    """
    key = F.sha2(F.concat("role", F.lit("\0"), "text"), 256)
    rows = rows.select("conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), "last", key.alias("said"))
    repeated = rows.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return rows.join(repeated, ["conv_id", "said"], "left").select("conv_id", "at", "turn", "initial", fault.alias("fault"))


def _stretches(faults: DataFrame) -> DataFrame:
    """``(conv_id, start, turns, initials)``, one sign for each turn."""
    known = F.when(F.col("initial").isin(*NAMES), F.col("initial")).otherwise("o")
    turn = F.when(F.col("fault").isin("blank", "duplicate"), BAD).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    signs = F.sort_array(F.collect_list(F.struct("at", turn.alias("turn"), known.alias("initial"))))
    stretches = faults.groupBy("conv_id", F.floor(F.col("at") / STRETCH).alias("stretch")).agg(F.min("at").alias("start"), signs.alias("signs"))
    return stretches.select("conv_id", "start", F.array_join("signs.turn", "").alias("turns"), F.array_join("signs.initial", "").alias("initials"))


WAYS = pa.list_(pa.struct([("first", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
PARTS = pa.list_(pa.struct([("start", pa.int64()), ("edits", pa.string()), ("place", pa.int64()), ("opened", pa.bool_())]))


def _search_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cheapest edits of each stretch for all roles before and after it."""
    for batch in batches:
        tables = [edit_table(turns) for turns in batch["turns"].to_pylist()]
        ways = [[{"first": first, "last": last, "cost": cost, "edits": edits} for (first, last), (cost, edits) in table.items()] for table in tables]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, WAYS)], [*batch.schema.names, "ways"])


def _edits_by_stretch(edits: str, stretches: list[dict]) -> list[dict]:
    """The edits of each stretch, how many turns stand before it, and whether a system turn opens the conversation."""
    parts, at, place, opened = [], 0, 0, None
    for stretch in stretches:
        first, left = at, len(stretch["turns"])
        while left or (stretch is stretches[-1] and at < len(edits)):
            if opened is None and edits[at] != "D":
                opened = edits[at] == "K" and stretch["turns"][-left].lower() == "s"
            left -= edits[at] != "I"
            at += 1
        parts.append({"start": stretch["start"], "edits": edits[first:at], "place": place, "opened": bool(opened)})
        place += at - first - edits.count("D", first, at)
    return parts


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits, parts = [], [], [], []
        for stretches in batch["stretches"]:
            own = stretches.as_py()
            cost, audit = whole_conversation([{(way["first"], way["last"]): (way["cost"], way["edits"]) for way in s["ways"]} for s in own])
            illegal.append(illegal_pairs("".join(s["initials"] for s in own)))
            costs.append(cost)
            audits.append(audit)
            parts.append(_edits_by_stretch(audit, own))
        columns = [batch["conv_id"], pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(parts, PARTS)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "illegal", "cost", "audit", "parts"])


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the repaired conversation: the old turn, if any, and its new role, if any."""
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            at, place = part["start"], part["place"]
            for edit in part["edits"]:
                if edit != "D":
                    role = "assistant" if (place - part["opened"]) % 2 else "user"
                    rows.append((part["conv_id"], place, None if edit == "I" else at, None if edit == "K" else role))
                    place += 1
                at += edit != "I"
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [batch["conv_id"].type, pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "at", "new_role"])


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``(conv_id, illegal, cost, audit, parts)`` for the turns of :func:`find_faults`.

    ``illegal`` counts neighbouring turns whose roles may not follow one another.  ``audit``
    has the initial of each edit, and ``parts`` divides it among stretches of turns.
    """
    key = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}"
    ways = "ways array<struct<first: string, last: string, cost: bigint, edits: string>>"
    searched = _stretches(faults).mapInArrow(_search_stretches, f"{key}, start bigint, turns string, initials string, {ways}")
    joined = searched.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "turns", "initials", "ways"))).alias("stretches"))
    parts = "parts array<struct<start: bigint, edits: string, place: bigint, opened: boolean>>"
    return joined.mapInArrow(_join_stretches, f"{key}, illegal bigint, cost bigint, audit string, {parts}")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns of :func:`sorted_turns` after the edits of :func:`plan_repairs`."""
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    turns = plans.select("conv_id", F.inline("parts")).mapInArrow(_edited_turns, f"{key}, place bigint, at bigint, new_role string")
    old = turns.where("at IS NOT NULL").join(rows.select("at", "role", "text"), "at")
    added = turns.where("at IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return old.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(added)


def _digest_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation, whose turns come one after another."""
    now, digest, kind = None, None, None
    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is None or conv_id != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digest_rows(done, kind)
    if digest:
        yield _digest_rows([(now, digest.hexdigest())], kind)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``: its faults and its repair.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or text counts
    as one space.  ``gaps`` counts numbers missing between the first and last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, and
    ``illegal`` neighbours whose roles may not follow one another.

    The repaired roles read ``system? (user assistant)+`` or nothing.  Keeping a turn costs nothing, a
    new role 1, deleting a turn 2 and adding an empty one 5.  Blank and duplicate turns are deleted, and
    truncated ones cost 5 if they stay.  ``audit`` has the initials of the cheapest edits (keep,
    rerole, delete, insert), the least in ASCII order if several are equally cheap, and
    ``repaired_sha256`` is over the resulting ``role:text`` lines.  Rows without a ``conv_id`` are left
    out, and other columns are ignored.
    """
    rows = sorted_turns(turns)
    faults = cut_lineage(find_faults(rows))
    plans = cut_lineage(plan_repairs(faults))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counts = faults.groupBy("conv_id").agg(gaps, count("blank"), count("duplicate"), count("truncated"))
    lines = repaired_turns(rows, plans).select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(_digest_each, f"{key}, repaired_sha256 string")
    report = counts.join(plans.drop("parts"), "conv_id").join(digests, "conv_id", "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return report.select(*counts.columns, "illegal", "cost", "audit", F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
