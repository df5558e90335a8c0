"""The alignment of two tokenizers against plain loops. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kassa.llm import alignment as al

JSON, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def texts():
    rng = random.Random(12)
    signs = ["the", "ing", " ", "  ", "\n", "'s", "é", "漢", "🙂", "12", "!!", " the", " a", "b", "\t", "tion", "<|endoftext|>", "<s>", "▁", "ﬁ", " "]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", " ", "▁", "a" * 3000, " ".join(made) * 3, *made, *["the same text"] * 40]


def brute(rows):
    ours, theirs = Tokenizer.from_file(JSON), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ours.encode_special_tokens = True
    signs = al.byte_of_sign()
    found = []
    for doc, text in rows:
        a = [(i, bytes(signs[s] for s in ours.id_to_token(i))) for i in ours.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(theirs.id_to_piece(i)[3:5], 16)]) if theirs.is_byte(i) else theirs.id_to_piece(i).replace("▁", " ").encode()) for i in theirs.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            found.append((doc, 0, 0, [], ""))
            continue
        ends = []
        for side in (a, b):
            at, now = {}, 0
            for i, x in side:
                now += len(x)
                at[now] = i
            ends.append(at)
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(at[e]) for e in at if low < e <= high) for at in ends) for low, high in zip([0, *common], common)]
        found.append((doc, len(a), len(b), [(ends[1][e], ends[0][e]) for e in common], hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {b: max(n for (x, _), n in counts.items() if x == b) for b, _ in counts}
    return Counter((doc, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), sha) for doc, n_a, n_b, links, sha in found), {(b, a, n, n == best[b]) for (b, a), n in counts.items()}


@pytest.mark.parametrize("links, held", [(1 << 22, 1 << 21), (500, 50)])
def test_matches_plain_loops(spark, monkeypatch, links, held):
    monkeypatch.setattr(al, "LINKS_OF_A_RUN", links)
    monkeypatch.setattr(al, "HELD_PAIRS", held)
    rows = [*enumerate(texts()), (None, "the end"), (7, "the end"), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_a int, run string").repartition(4)
    want, table = brute(rows)
    found, pairs = al.aligned(docs, JSON, MODEL)
    assert Counter(map(tuple, found.collect())) == want
    assert set(map(tuple, pairs.collect())) == table


def test_empty_table(spark):
    found, pairs = al.aligned(spark.createDataFrame([], "doc_id long, text string"), JSON, MODEL, parts=3)
    assert found.collect() == pairs.collect() == []


def test_refuses_ids_that_do_not_follow_the_merges(tmp_path):
    with pytest.raises(ValueError, match="order of its merges"):
        al.Coders(b'{"model": {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": ["a b"]}}', b"")
