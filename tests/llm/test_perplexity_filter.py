"""Counts against brute force, the model against its own definition, and planted junk. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from kassa.llm import perplexity_filter as pf


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    twice = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_counts_match_brute_force():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "é", " ", " ", " ", "\n", "\x0b", "#", "漢"]) for _ in range(rng.randrange(90))) for _ in range(400)]
    for text in [None, "", "a a a a", "x\n x\nx\n\n", *texts]:
        assert pf.text_counts(text) == brute(text)


def plain_kneser_ney(texts, order):
    """The same estimates from dictionaries: a function from an n-gram of bytes to its probability."""
    levels = {order: Counter(data[i:i + order] for data in (b"\n" * (order - 1) + t.encode() for t in texts) for i in range(len(data) - order + 1))}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(longer[1:] for longer in levels[k + 1])
    taken = {}
    for k, counts in levels.items():
        n1, n2, n3, n4 = (max(1, sum(n == c for n in counts.values())) for c in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        taken[k] = [min(max(d, low), 9 * low) for d, low in ((1 - 2 * y * n2 / n1, .1), (2 - 3 * y * n3 / n2, .2), (3 - 4 * y * n4 / n3, .3))]

    def probability(ngram):
        k = len(ngram)
        if not k:
            return 1 / 256
        after = {g: n for g, n in levels[k].items() if g[:-1] == ngram[:-1]}
        if not after:
            return probability(ngram[1:])
        total, n = sum(after.values()), after.get(ngram, 0)
        left = sum(taken[k][min(m, 3) - 1] for m in after.values())
        return (n and n - taken[k][min(n, 3) - 1]) / total + left / total * probability(ngram[1:])
    return probability


def test_model_matches_plain_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(pf, "HELD", 50)
    texts = ["the cat sat on the mat. the dog ate. " * 9 + "a rare end", "é 漢 the end", "the cat", "# $ % & symbols are not learned from"]
    path = pf.train(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3))
    model, plain = pf.read_model(path), plain_kneser_ney(texts[:3], pf.ORDER)
    for context in (b"the ", b"at s", b"zzzz", b"e ca"):
        ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        found = np.exp(model.log_probabilities(ngrams))
        assert abs(found.sum() - 1) < 1e-9
        assert np.allclose(found, [plain(context + bytes([b])) for b in range(256)], rtol=1e-9)


def test_junk_is_rejected_and_prose_kept(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice(["ta", "ri", "no", "el", "su", "mo"]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(300)]
    prose = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(200)]
    noise = ["".join(rng.choice("qwxzkjvfgh ;/=+") for _ in range(1500)) for _ in range(4)]
    rows = [(i, t, "xx") for i, t in enumerate(prose + noise)] + [(900, None, None), (901, "", "xx"), (902, "a b c " * 40, "xx"), (None, prose[0], None)]
    got = pf.quality(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, kept int")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {*range(200), None}
    assert {r.doc_id for r in got if r.base_failed} == {900, 901, 902}


def test_empty_table(spark):
    assert pf.quality(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
