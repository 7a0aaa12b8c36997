"""Links between vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from dqimpact.llm import vector_links


def _expected(vectors, cosine):
    units = {k: np.array(v) / np.linalg.norm(v) for k, v in vectors.items()}
    keys = [*units]
    close = np.stack([*units.values()]) @ np.stack([*units.values()]).T >= cosine
    least = dict(zip(keys, keys))
    for _ in keys:
        least = {k: min(least[o] for o, near in zip(keys, row) if near) for k, row in zip(keys, close)}
    return {k: (int(row.sum()) - 1, least[k], least[k] == k) for k, row in zip(keys, close)}


@pytest.mark.parametrize(("listed", "block"), [(50, 2_000), (3, 2_000), (3, 16)])
def test_links_match_all_pairs(spark, monkeypatch, listed, block):
    monkeypatch.setattr(vector_links, "LISTED", listed)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    draw = np.random.default_rng(4)
    vectors = {k: draw.normal(size=24) for k in range(300)}
    for base in range(0, 40, 4):  # chains, each link a little further from the first
        step = draw.normal(size=24)
        vectors |= {1000 + 10 * base + k: vectors[base] + 0.1 * k * step for k in range(8)}
    vectors |= {5000 + k: vectors[7] + 0.02 * draw.normal(size=24) for k in range(60)}  # a large group
    vectors |= {6000: vectors[7] * 1e200, 6001: vectors[9], 6002: vectors[9]}
    expected = _expected(vectors | {6000: vectors[7]}, 0.95)
    rows = [(k, v.tolist(), "clash") for k, v in vectors.items()]
    rows += [(9000, None, ""), (9001, [0.0] * 24, ""), (9002, [float("nan")] * 24, ""), (9003, [None, *[1.0] * 23], None)]
    rows += [(9004, [float("inf")] * 24, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_links.link_vectors(table, 0.95).collect()}
    assert {k: got.pop(k) for k in range(9000, 9005)} == {k: (0, k, True) for k in range(9000, 9005)}
    assert got == expected


def test_pairs_at_the_threshold_meet_often_enough():
    draw, number = np.random.default_rng(8), 1024
    needed = vector_links.needed_meetings(number, 64, 0.95)
    a, b = draw.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1)[:, None]
    lists = [vector_links.places_on_lists(x, number)[0] for x in (a, b)]
    assert np.mean([len(np.intersect1d(x, y)) >= needed for x, y in zip(*lists)]) > 0.95


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
