"""Neighbours found by learned partitions against a comparison with all vectors. All vectors are made up for the tests."""

import numpy as np
import pytest

from kassa.llm import neighbours as nn


def brute(rows, asked, k=5):
    rows = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in asked:
        if q in rows:
            near = sorted((-nn.cosines(rows[q][None], v[None])[0], i) for i, v in rows.items() if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def found(spark, rows, asked, k=5):
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, rank int").repartition(3)
    return {tuple(r) for r in nn.nearest(vectors, vectors.where(vectors.vec_id.isin(asked)), k).collect()}


@pytest.mark.parametrize("held", [4096, 2])
def test_small_tables_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(nn, "QUERIES_HELD", held)
    monkeypatch.setattr(nn, "POINTS_MET", 1)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(150)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 1.0]) for i in range(30)]  # equal vectors: ties go to the smaller id
    rows += [(300, None), (301, []), (302, [0.0] * 4), (303, [1.0, None, 0.0, 0.0]), (304, [float("nan"), 1.0, 0.0, 0.0]), (305, [float("inf"), 1.0, 0.0, 0.0])]
    asked = [0, 7, 149, 200, 229, 300, 302, 304]
    assert found(spark, rows, asked) == brute(rows, asked)


def test_odd_tables(spark):
    assert found(spark, [], [1]) == set()
    assert found(spark, [(1, None)], [1]) == set()
    assert found(spark, [(1, [1.0, 0.0])], [1]) == set()
    assert found(spark, [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0])], [1, 3]) == {(1, 1, 2, 1.0)}


def test_finds_most_neighbours_in_a_part_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(nn, "SAMPLE", 3000)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(60, 16))
    rows = [(i, (middles[i % 60] + 0.4 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(6000)]
    asked = list(range(0, 6000, 50))
    want, got = brute(rows, asked), found(spark, rows, asked)
    assert len(got) == 5 * len(asked)
    assert len({(q, i) for q, _, i, _ in want} & {(q, i) for q, _, i, _ in got}) >= 0.9 * len(want)
    router, upto = nn.learned(np.array([v for _, v in rows[:3000]]), 5)
    looked_into = (nn.before_each(router.probabilities(nn.directions(np.array([rows[q][1] for q in asked])))) <= upto).mean()
    assert looked_into < 0.5


def test_parts_are_equal_and_follow_the_graph():
    rng = np.random.default_rng(5)
    points = nn.directions(np.concatenate([rng.normal(m, 0.1, (256, 8)) for m in rng.normal(size=(4, 8))]))
    graph = nn.neighbour_graph(points, 5)
    label = nn.balanced_parts(points, graph, 4)
    assert np.bincount(label).tolist() == [256] * 4
    assert (label[graph] == label[:, None]).mean() > 0.9
