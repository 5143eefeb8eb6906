"""Records written differently find their customer; namesakes stay apart.  All people are made up for the test."""

from __future__ import annotations

import random

from estatelens.plans.customer_matching import MOST_SHARED, estimate_odds, match_customers

PEOPLE = "id long, full_name string, email string, phone string, city string"


def people(count):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(6))
    return [(i, f"{word()} {word()}", f"{word()}{i}@mail.example", f"+00 {rng.randrange(10**9):09d}", rng.choice(["Oslo", "Rome", None])) for i in range(count)]


def test_variants_are_joined_and_namesakes_are_not(spark):
    known = people(300)
    known += [(1000 + i, known[i][1], f"other{i}@mail.example", f"+99 {i:09d}", known[i][4]) for i in range(50)]  # namesakes
    records = []
    for i, name, email, phone, city in known[:300]:
        records.append((i, *[(name.upper(), email[1:], None), (name[:-1], None, phone[:-1]), (f" {name}", email[:-1], phone.replace(" ", "-"))][i % 3], city))
    strangers = [(5000 + i, name, f"new{i}@mail.example", None, city) for i, name, _, _, city in known[:50]]
    empty = [(6000, None, None, None, None), (6001, "", " ", "", ""), (6001, "", " ", "", "")]
    found = match_customers(spark.createDataFrame(known, PEOPLE), spark.createDataFrame(records + strangers + empty, PEOPLE)).collect()
    assert len(found) == len(records + strangers + empty)
    matched = {r.id: r.customer_id for r in found if r.customer_id is not None}
    assert all(matched[i] == i for i in matched)
    assert len(matched) >= 0.98 * len(records)


def test_a_phone_that_many_share_joins_no_strangers(spark):
    crowd = [(i, name, None, "000000000", city) for i, name, _, _, city in people(20 * MOST_SHARED)]
    twins = [(9000, "same name", "same@mail.example", None, None), (9001, "same name", "same@mail.example", None, None)]
    known = spark.createDataFrame(crowd + twins, PEOPLE)
    found = {r.id: r for r in match_customers(known, known).collect()}
    assert all(found[i].customer_id in (i, None) for i, *_ in crowd)
    assert sum(found[i].customer_id == i for i, *_ in crowd) > 0.95 * len(crowd)
    assert found[9000].customer_id is None and found[9001].customer_id is None  # either could be meant


def test_empty_lists(spark):
    none, some = spark.createDataFrame([], PEOPLE), spark.createDataFrame(people(2), PEOPLE)
    assert match_customers(none, none).count() == 0
    assert [r.customer_id for r in match_customers(none, some).collect()] == [None, None]
    assert estimate_odds([]) == []
