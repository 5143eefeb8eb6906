"""Ranked search against scoring every review in Python.  The reviews are made up for the test."""

from __future__ import annotations

import math
import random

from estatelens.plans.review_search import search_reviews
from tests.rows import tables


def test_best_reviews_equal_scoring_all(spark):
    rng = random.Random(5)
    words = ["damp", "heating", "flat", "old", "Straße", "ÎN", "grădină", "gradina"]
    comments = [" ".join(rng.choices(words, k=rng.randint(1, 12))) + rng.choice(["!", " 12", ""]) for _ in range(200)]
    comments += [None, "", "12 !", "damp" * 3, "DAMP-damp", "flat " * 30_000, comments[0]]
    rows = [(str(i) if i % 9 else None, None, i % 150, None, None, None, text) for i, text in enumerate(comments)]
    texts = ["damp heating", "Damp, damp!", "grădină în", "nothing", "", "x"]
    found = search_reviews(spark, tables(spark, property_reviews=rows + rows[:20]), texts, k=4).collect()

    split = lambda text: "".join(c.lower() if c.isalpha() else " " for c in text or "").split()
    held = [(row[0], row[-1], own) for row in dict.fromkeys(rows) if (own := split(row[-1]))]
    mean = sum(len(own) for *_, own in held) / len(held)
    wanted = []
    for text in texts:
        scores = []
        for name, comment, own in held:
            score = 0.0
            for word in dict.fromkeys(split(text)):
                n, f = sum(word in other for *_, other in held), own.count(word)
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
            if score > 0:
                scores.append((-round(score, 6), name is None, name or "", comment))
        wanted += [(text, rank, -score, None if no_name else name, comment) for rank, (score, no_name, name, comment) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(wanted, key=lambda r: r[:2])
    assert search_reviews(spark, tables(spark)).count() == 0 and search_reviews(spark, tables(spark), ["12"]).count() == 0
