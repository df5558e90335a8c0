"""The network's gradient, and that text in a known order scores above the same words shuffled. All texts are made up."""

import random

import numpy as np

from kassa.llm import masked_scoring as ms


def test_steps_follow_the_gradient():
    rng = np.random.default_rng(1)
    ids = rng.integers(1, ms.SIDE**2, 64)
    around, network = ms.contexts(ids), ms.Network()
    before = network.forward(around, ids)[-1].mean()
    for _ in range(60):
        network.learn(around, ids)
    assert network.forward(around, ids)[-1].mean() > before + 1
    every = np.arange(ms.SIDE**2)
    assert abs(np.exp(network.forward(np.repeat(around[:1], len(every), 0), every)[-1].astype(float)).sum() - 1) < 1e-4


def test_context_counts(spark):
    rng = random.Random(3)
    follow = {f"w{k}": [f"w{rng.randrange(60)}" for _ in range(2)] for k in range(60)}

    def walk(n):
        out = ["w0"]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return out
    texts = [walk(150) for _ in range(500)]
    rows = [(k, " ".join(t), 1) for k, t in enumerate(texts)]
    for k in range(60):
        new = walk(150)
        rows += [(1000 + k, " ".join(new), 1), (2000 + k, " ".join(rng.sample(new, len(new))), 1)]
    rows += [(5000, None, 1), (5001, "", 1), (None, "w1", 1)]
    got = {r.doc_id: r for r in ms.scored(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()}
    assert sum(got[1000 + k].per_word > got[2000 + k].per_word for k in range(60)) >= 57
    assert (got[5000].n_words, got[5000].log_likelihood, got[5000].per_word) == (0, 0, None) and got[None].n_words == 1
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert ms.scored(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_start_reads_whole_texts_once(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(50)) for _ in range(30)] + ["long " * 30_000 + "end"]
    frequent = ms.frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"))

    def begun(rows, start):
        return ms.begun(spark.createDataFrame([(t,) for t in rows], "text string").repartition(5), frequent, start).packed()
    every = begun(texts, 100)
    assert np.array_equal(every, begun(texts * 3 + [None, ""], 100))  # copies, nulls and empty texts add nothing
    assert not np.array_equal(every, begun([*texts[:-1], "long " * 30_000 + "other"], 100))  # the end of a long text counts
    assert np.array_equal(begun(texts, 2), begun(texts * 2, 2))
