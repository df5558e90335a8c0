"""Quotas, costs and limits of a mix. All documents are made up."""

import random
from collections import Counter
from itertools import product

from kassa.llm import mixing


def test_flow_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(40):
        supply, quotas = [rng.randrange(4) for _ in range(2)], [rng.randrange(5) for _ in range(2)]
        members = [[0, 1], rng.choice([[0], [1], [0, 1]])]

        def cost(used):
            return sum(sum(lap * lap * min(words, max(0, n - lap * words)) for lap in range(2)) for words, n in zip(supply, used))
        options = []
        for a, b, c, d in product(range(7), repeat=4):
            flows = [{0: a, 1: b}, {0: c, 1: d}]
            if all(not n or s in members[p] for p, f in enumerate(flows) for s, n in f.items()) and a + b <= 2 * supply[0] and c + d <= 2 * supply[1] and a + c <= quotas[0] and b + d <= quotas[1]:
                options.append((-(a + b + c + d), cost([a + b, c + d])))
        got = mixing.cheapest_flow(supply, members, quotas, 2)
        used = [sum(f.values()) for f in got]
        assert (-sum(used), cost(used)) == min(options)


def test_separate_sources_need_no_flow():
    rng = random.Random(3)
    members = [[0], [1], [2, 3], [3], [4], []]
    for _ in range(20):
        supply, quotas = [rng.randrange(9) for _ in members], [rng.randrange(20) for _ in range(5)]
        one, other = mixing.routed(supply, members, quotas, 2), mixing.cheapest_flow(supply, members, quotas, 2)
        assert [sum(f.values()) for f in one] == [sum(f.values()) for f in other]
    many = 50_000
    assert mixing.routed([10] * many, [[k] for k in range(many)], [15] * many, 2) == [{k: 15} for k in range(many)]


def test_targets():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200, "b": 500 / 3, None: 250 / 3}
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), 1.0) for i in range(3000)] + [(9000, None, "b", 0.0), (9001, "", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mixing.source_mix(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(got) == len(rows) and all(abs(taken[s] - t) <= 120 for s, t in target.items())
    assert {tuple(r) for r in mixing.source_mix(docs.repartition(7)).collect()} == {tuple(r) for r in got}


def test_shared_documents_fill_the_source_that_lacks_words(spark):
    rows = [(i, 10, ["a", "b"]) for i in range(100)] + [(100 + i, 10, ["a"]) for i in range(100)] + [(300, 10, []), (301, None, ["a"]), (302, 10, None)]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id long, size long, sources array<string>"), {"a": 1000, "b": 1000}).collect()
    assert Counter(t for r in got for t in r.takers) == {"a": 100, "b": 100}
    assert all(r.taken == (10 if r.doc_id < 300 else 0) for r in got)


def test_empty_table(spark):
    assert mixing.source_mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
