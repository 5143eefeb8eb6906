"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from estatelens.llm import vector_codes as codes


def nearest_of_all(parts, entries):
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def test_nearest_entry_is_exact():
    rng = np.random.default_rng(5)
    for width, spread, count in ((1, 5, 256), (3, 20, 200), (16, 300, 256), (2, 3, 70), (4, 10, 1)):
        entries = rng.integers(-spread, spread + 1, (count, width))  # small spreads give ties and repeated entries
        parts = np.concatenate([rng.integers(-2 * spread, 2 * spread, (500, width)), entries[:50], np.full((1, width), codes.LARGEST)])
        for found, wanted in zip(codes.Codebook(entries).nearest(parts), nearest_of_all(parts, entries), strict=True):
            assert np.array_equal(found, wanted)


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(6)
    vectors = [row.tolist() for row in rng.normal(0, 0.3, (400, 8)).astype(np.float32)]
    vectors[300:320] = [vectors[0]] * 20
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 4]
    rows = [(i, v, "x", i % 3 or None) for i, v in enumerate(vectors)] + [(None, v, "no id", 1) for v in (*odd, vectors[1])] + [(5, vectors[5], "again", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, error int").repartition(3)

    books = codes.fit_codebooks(table)
    found = codes.encode_vectors(table, books)
    assert found.columns == ["vec_id", "code", "error"]

    order = [*range(6), 5, *range(6, len(vectors)), 1]
    whole = np.floor(1024 * np.array([vectors[i] for i in order], float)).astype(int)
    wanted = []
    for p in range(4):
        parts = whole[:, 2 * p : 2 * p + 2]
        entries = parts[:256].copy()
        for _ in range(4):
            own = nearest_of_all(parts, entries)[0]
            for k in set(own):
                entries[k] = parts[own == k].sum(axis=0) // (own == k).sum()
        assert np.array_equal(books[p], entries)
        wanted.append(nearest_of_all(parts, entries))
    expected = [(None if k == len(order) - 1 else i, bytes(int(w[0][k]) for w in wanted), int(sum(w[1][k] for w in wanted))) for k, i in enumerate(order)]
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in found.collect()), key=key) == sorted(expected, key=key)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<double>")
    assert codes.fit_codebooks(none) == [] and codes.encode_vectors(none, []).count() == 0
    one = spark.createDataFrame([(1, [0.5] * 4), (2, [1e300, 0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.error for r in codes.encode_vectors(one, codes.fit_codebooks(one)).collect()} == {0}
    with pytest.raises(ValueError):
        codes.fit_codebooks(spark.createDataFrame([(1, [0.5] * 5)], "vec_id long, embedding array<double>"))
