"""The near-duplicate join against brute force over all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from kassa.llm import near_duplicates as nd
from kassa.llm.components import connected_components


def brute(rows, percent=75):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    part = {doc: doc for doc in sets}

    def root(x):
        while part[x] != x:
            x = part[x]
        return x
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {(d, len(sets[d]), root(d)) for d in docs}


def found(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return {tuple(r) for r in nd.near_duplicates(docs, **more).collect()}


def edited(rng, words, rate):
    out = []
    for w in words:
        x = rng.random()
        out += [] if x < rate / 2 else [w, f"x{rng.randrange(10**6)}"] if x < rate else [w]
    return out


def test_groups_of_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for group in range(25):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 6, 9, 14, 31, 64, 130, 300]))]
        rows += [" ".join(edited(rng, base, rng.choice([0, .01, .03, .05]))) for _ in range(rng.choice([1, 3, 9]))]
    rows += [None, "", " \n", "One two", "one TWO", "É été", "é été"]
    rows = list(enumerate(rows))
    assert found(spark, rows) == brute(rows)


@pytest.mark.parametrize("few", [2, 12])
def test_large_groups_and_shared_passages_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(nd, "FEW", few)
    rng = random.Random(6)
    base = [f"b{i}" for i in range(120)]
    passage = [f"p{i}" for i in range(60)]
    rows = [" ".join(edited(rng, base, .035)) for _ in range(90)]
    rows += [" ".join(base)] * 30
    rows += [" ".join(passage + [f"w{rng.randrange(10**5)}" for _ in range(rng.choice([4, 10, 14, 20, 60]))]) for _ in range(120)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert found(spark, rows) == brute(rows)


def test_every_linked_pair_shares_a_key():
    import numpy as np
    rng = np.random.default_rng(7)
    for _ in range(3000):
        size = int(rng.integers(1, 200))
        universe = np.unique(rng.integers(0, 2**64, 2 * size + 2, np.uint64))
        one = universe[rng.random(len(universe)) < .5]
        keep, add = rng.random(len(one)) > rng.choice([0, .1, .2]), rng.integers(0, 2**64, int(rng.integers(0, 1 + size // 6)), np.uint64)
        other = np.unique(np.concatenate([one[keep], add]))
        both = len(np.intersect1d(one, other))
        if both and 100 * both >= 75 * (len(one) + len(other) - both):
            assert len(np.intersect1d(nd.index_keys(one, 75)[0], nd.index_keys(other, 75)[0]))


def test_odd_rows(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, "a b"), (1, "a b"), (2, "a b")]) == {(1, 2, 1), (2, 1, 1)}
    docs = spark.createDataFrame([(None, "a b", 1), (3, "a b", 2)], "doc_id long, text string, component long")
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == {(None, 0, None), (3, 1, 3)}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    parts = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert parts == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_misses_of_a_large_group_are_not_paired_with_each_of_its_members(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"b{i}" for i in range(150)]
    rows = [" ".join(edited(rng, base, .015)) for _ in range(150)]
    rows += [" ".join(base[:100] + [f"m{n}-{i}" for i in range(25)]) for n in range(40)]
    rows = list(enumerate(rows))
    compared, stored = [], nd.stored

    def counted(df, label):
        out = stored(df, label)
        if label == "pairs":
            compared.append(out.count())
        return out
    monkeypatch.setattr(nd, "stored", counted)
    assert found(spark, rows) == brute(rows)
    assert max(compared) < 10 * len(rows)


@pytest.mark.parametrize("maps", [1, 2048])
def test_only_texts_that_may_have_partners_leave_their_place(spark, monkeypatch, maps):
    monkeypatch.setattr(nd, "MAPS", maps)
    docs = spark.createDataFrame([(i, f"a text of its own {i} {i * 7} {i * 13}") for i in range(6000)], "doc long, text string").repartition(3)
    ids = docs.mapInArrow(nd._described(5), "doc long, id long, size long").where("doc % 2 = 0 and doc < 5000").select("id")
    sent = {r.id for r in nd.packed_texts(docs, ids, 5).collect()}
    assert sent >= {r.id for r in ids.collect()}
    assert len(sent) < 2500 * 1.2
