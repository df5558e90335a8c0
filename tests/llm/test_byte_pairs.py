"""The segment-tree encoder against the tiktoken library, on made-up texts."""

import hashlib
import os
import random

import pytest
import tiktoken

from kassa.llm import byte_pairs as bp

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def theirs():
    return tiktoken.Encoding("own", pat_str=bp.PATTERN, mergeable_ranks=bp.read_ranks(RANKS), special_tokens={})


def texts():
    rng = random.Random(8)
    signs = ["the", "ing", " ", "  ", "\n", "'s", "é", "漢", "🙂", "12", "!!", " ", "a", "b", "\t", "tion", "<|endoftext|>"]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(500)]
    return [None, "", " ", "a" * 5000, "ab" * 3000 + "漢" * 999, *made, " ".join(made[:200]), "x  y" * 40_000]


def test_ids_match_the_library(theirs):
    coder = bp.BytePairs(bp.read_ranks(RANKS))
    given = [text or "" for text in texts()]
    for text, ids in zip(given, coder.encode(given), strict=True):
        assert ids == " ".join(map(str, theirs.encode_ordinary(text)))
        assert coder.decode(ids) == text.encode()


def test_forgetting_changes_nothing(theirs, monkeypatch):
    monkeypatch.setattr(bp, "REMEMBERED", 7)
    coder = bp.BytePairs(bp.read_ranks(RANKS))
    given = [text or "" for text in texts()[5:200]]
    for at in range(0, len(given), 9):
        assert coder.encode(given[at:at + 9]) == [" ".join(map(str, theirs.encode_ordinary(text))) for text in given[at:at + 9]]


def test_digests(spark, theirs):
    rows = [(i, t, 0) for i, t in enumerate(texts())] + [(None, "a", 0), (3, "a", 0)]
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256, tuple(r.ids)) for r in bp.encoded(
        spark.createDataFrame(rows, "doc_id long, text string, ids int"), RANKS).collect()}
    want = set()
    for doc, text, _ in rows:
        ids = theirs.encode_ordinary(text or "")
        want.add((doc, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest(), tuple(ids)))
    assert got == want
    assert bp.encoded(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []
