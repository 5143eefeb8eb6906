"""Constraint checks that report violations as rows instead of failing.

A table is checked in one pass: a reference check becomes a left join
against the distinct parent keys, every other rule a flag on the row, and a
single aggregate per key counts the rows and the flagged rows.  The counts
are then unpivoted into violation rows ``(table_name, rule, key_value,
violations)``: the offending row's own key and the number of rows concerned.
Nothing stops at the first failure; every rule is reported.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass
class Reference:
    """``fk`` must match ``parent_key`` of ``parent`` when it is not NULL."""

    rule: str
    fk: str
    parent: DataFrame
    parent_key: str


@dataclass
class TableRules:
    """The rules of one table, keyed by its primary key ``key``."""

    table: str
    key: str
    references: list[Reference] = field(default_factory=list)
    ranges: Mapping[str, tuple[str, object, object]] = field(default_factory=dict)
    text_limits: Mapping[str, int] = field(default_factory=dict)


def too_long_flag(limits: Mapping[str, int]) -> Column:
    """True when any text column is longer, in characters, than its limit."""
    cond = F.lit(False)
    for c, limit in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))
    return cond


def violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """Every violation of ``rules`` in ``df``, as violation rows."""
    flags: dict[str, Column] = {}
    checked = df
    for i, ref in enumerate(rules.references):
        found = f"_found_{i}"
        parents = ref.parent.select(F.col(ref.parent_key).alias(ref.fk)).filter(
            F.col(ref.fk).isNotNull()
        ).distinct().withColumn(found, F.lit(True))
        checked = checked.join(parents, ref.fk, "left")
        flags[ref.rule] = F.col(ref.fk).isNotNull() & F.col(found).isNull()
    for rule, (c, lo, hi) in rules.ranges.items():
        flags[rule] = F.col(c).isNotNull() & ~F.col(c).between(lo, hi)
    if rules.text_limits:
        flags["too_long"] = too_long_flag(rules.text_limits)

    per_key = checked.filter(F.col(rules.key).isNotNull()).groupBy(
        F.col(rules.key).cast("bigint").alias("key_value")
    ).agg(
        F.count(F.lit(1)).alias("duplicate_key"),
        *[F.count(F.when(flag, 1)).alias(rule) for rule, flag in flags.items()],
    )
    counted = ["duplicate_key", *flags]
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.when(F.col(rule) > (1 if rule == "duplicate_key" else 0), F.col(rule)).alias("n"),
            )
            for rule in counted
        ]
    )
    rows = per_key.select("key_value", F.inline(entries)).filter(F.col("n").isNotNull())
    return rows.select(
        F.lit(rules.table).alias("table_name"),
        "rule",
        "key_value",
        F.col("n").cast("bigint").alias("violations"),
    )
