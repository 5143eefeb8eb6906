"""Records of a second customer list that belong to customers already known.

Names, emails and phones are written differently in each list.  Records that share an email or
a phone, but for a character at either end, are compared field by field.  How much
each kind of agreement says is estimated from the compared pairs themselves, by
expectation-maximisation, and gives the probability that two records are one person.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields that are compared, and those that bring two records together at all.
COMPARED = ["full_name", "email", "phone", "city"]
CONTACTS = ["email", "phone"]
#: A contact that more known customers share says too little; the name has to agree as well.
MOST_SHARED = 50
#: How often a field differs, nearly agrees and agrees in records of one person and of two, to begin
#: with.  These also count as so many pairs, so that a short list gives sensible estimates.
SAME, OTHERS, PAIRS = (0.05, 0.15, 0.8), (0.9, 0.05, 0.05), 10.0


def _profile() -> Column:
    """The compared fields without case, outer spaces and signs in phones; null where empty."""
    text = lambda name: F.regexp_replace(name, "[^0-9]", "") if name == "phone" else F.lower(F.trim(name))
    return F.struct(*(F.nullif(text(name), F.lit("")).alias(name) for name in COMPARED))


def _spellings(name: str) -> Column:
    """A field of the profile as it is, and without its first or last character."""
    value = F.col(f"profile.{name}")
    kept = F.array(value, F.substring(value, 2, 1_000), F.left(value, F.length(value) - 1))
    return F.when(F.length(value) > 3, F.array_distinct(kept)).otherwise(F.array(value))


def _keys(profiles: DataFrame) -> DataFrame:
    """``(profile, key)``: the contacts that a record may be found by."""
    named = lambda name: F.transform(_spellings(name), lambda value: F.concat(F.lit(f"{name}:"), value))
    contacts = F.concat(*map(named, CONTACTS))
    return profiles.select("profile", F.explode(contacts).alias("key")).where("key IS NOT NULL")


def _candidates(known: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``(profile, other)`` that share a contact."""
    ours, theirs = _keys(known), _keys(others)
    shared = ours.groupBy("key").count().where(F.col("count") > MOST_SHARED).select("key")
    with_name = lambda keys: keys.join(shared, "key", "left_semi").select("profile", F.explode(_spellings("full_name")).alias("name"), "key")
    rare = ours.join(shared, "key", "left_anti").join(theirs.withColumnRenamed("profile", "other"), "key")
    named = with_name(ours).join(with_name(theirs).withColumnRenamed("profile", "other"), ["key", "name"])
    return rare.select("profile", "other").unionByName(named.select("profile", "other")).distinct()


def _agreement(name: str) -> Column:
    """0 if a field differs, 1 if it is one character off, 2 if it agrees, null if either record lacks it."""
    a, b = F.col(f"profile.{name}"), F.col(f"other.{name}")
    return F.when(a == b, 2).when(F.levenshtein(a, b, 1) >= 0, 1).when(a.isNotNull() & b.isNotNull(), 0).alias(name)


def estimate_odds(patterns: Sequence[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> list[float]:
    """For each pattern of agreements and its number of pairs, the odds that such a pair is one person."""
    fields = range(len(patterns[0][0])) if patterns else []
    same, others, share = [list(SAME) for _ in fields], [list(OTHERS) for _ in fields], 0.5
    likely = lambda levels, rates: prod(rates[k][level] for k, level in enumerate(levels) if level is not None)
    odds: list[float] = []
    for _ in range(rounds):
        odds = [share / (1 - share) * likely(levels, same) / likely(levels, others) for levels, _ in patterns]
        belongs = [o / (1 + o) for o in odds]
        total = sum(n for _, n in patterns)
        share = (PAIRS / 2 + sum(n * p for (_, n), p in zip(patterns, belongs, strict=True))) / (PAIRS + total)
        for rates, first, weigh in ((same, SAME, lambda p: p), (others, OTHERS, lambda p: 1 - p)):
            for k in fields:
                counts = [PAIRS * rate for rate in first]
                for (levels, n), p in zip(patterns, belongs, strict=True):
                    if levels[k] is not None:
                        counts[levels[k]] += n * weigh(p)
                rates[k] = [count / sum(counts) for count in counts]
    return odds


def match_customers(known: DataFrame, records: DataFrame, least: float = 0.5) -> DataFrame:
    """``(id, customer_id, probability)`` for each row of ``records``: the known customer it belongs to.

    Both tables have an ``id`` and the fields ``full_name``, ``email``, ``phone`` and ``city``.  Ids are never
    compared.  Customers that share a contact compete, so of several that fit equally well none
    reaches a ``least`` probability of one half.  Then, and without any candidate, the
    last two columns are null.  Equal records are compared once, whatever their number.
    """
    known = known.groupBy(_profile().alias("profile")).agg(F.min("id").alias("customer_id"), F.count("*").alias("alike"))
    records = records.select("id", _profile().alias("other"))
    pairs = _candidates(known, records.select(F.col("other").alias("profile")).distinct()).select("profile", "other", *map(_agreement, COMPARED))
    patterns = [(tuple(row)[:-1], row["count"]) for row in pairs.groupBy(COMPARED).count().collect()]  # at most 4 to the power of the fields
    kinds = ", ".join(f"{name} int" for name in COMPARED)
    odds = known.sparkSession.createDataFrame([(*levels, o) for (levels, _), o in zip(patterns, estimate_odds(patterns), strict=True)], f"{kinds}, odds double")
    same = reduce(Column.__and__, (pairs[name].eqNullSafe(odds[name]) for name in COMPARED))
    scored = pairs.join(F.broadcast(odds), same).select("profile", "other", "odds").join(known, "profile")
    best = scored.groupBy("other").agg(
        F.max(F.struct("odds", -F.col("customer_id"))).alias("best"), (1 + F.sum(F.col("alike") * F.col("odds"))).alias("all")
    )
    chosen = best.select("other", (-F.col("best.col2")).alias("customer_id"), (F.col("best.odds") / F.col("all")).alias("probability"))
    return records.join(chosen.where(F.col("probability") > least), "other", "left").select("id", "customer_id", "probability")
