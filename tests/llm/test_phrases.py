"""Phrases against plain dictionaries over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kassa.llm import phrases as ph


def brute(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[k:k + 2]: 0 for p in likely if len(p) == 3 for k in (0, 1)}
        for p, a in likely.items():
            if len(p) == 3:
                for k in (0, 1):
                    covered[p[k:k + 2]] = max(covered[p[k:k + 2]], a)
        found = []
        for p, a in likely.items():
            if len(p) == 3 or 100 * covered.get(p, 0) < 50 * a:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def made(n):
    rng = random.Random(9)
    words = ["New", "york", "city", "a", "b", "é", "漢", "of", "the", "x\x1cy", "st#", *(f"w{i}" for i in range(40))]
    texts = ["".join(rng.choice(words[: rng.choice([4, 12, 50])]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r"]) for _ in range(rng.randrange(80))) for _ in range(n)]
    return [(rng.choice(["en", "en", "de", None, "und"]), t) for t in texts] + [("en", None), (None, ""), ("fr", " . "), ("en", "new york " * 3000)]


@pytest.mark.parametrize("shard, held, top", [(1 << 24, 1 << 21, 2000), (3000, 50, 20)])
def test_matches_plain_dictionaries(spark, monkeypatch, shard, held, top):
    monkeypatch.setattr(ph, "SHARD", shard)
    monkeypatch.setattr(ph, "HELD", held)
    rows = made(500)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, rank int").repartition(3)
    assert {tuple(r) for r in ph.collocations(docs, top=top).collect()} == brute(rows, top=top)


def test_nothing_to_find(spark):
    for rows in ([], [("en", None)], [("en", "one two three")]):
        assert ph.collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for bits in (1, 2, 7, 33, 62):
        some = np.unique(rng.integers(0, 1 << bits, 300))
        keys = np.sort(ph.permuted(some, bits))
        assert len(np.unique(keys)) == len(some) and keys.max() < 1 << bits
        counts = rng.integers(1, 10**12, len(keys))
        back, n = ph.entries(ph.quotient_filter(keys, counts, bits))
        assert (back == keys).all() and (n == counts).all() and (np.sort(ph.restored(back, bits)) == some).all()
        for parts in (1, 3, 8):
            edges = ph.parts_of(keys, bits, parts)
            assert edges[0] == 0 and edges[-1] == len(keys) and len(edges) == parts + 1
