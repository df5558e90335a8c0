"""Byte-level BPE: encode whole texts with given merge ranks, and decode them back.

A text is cut by the vocabulary's split pattern and each piece is merged by itself. A segment tree over the piece's
bytes holds, for each live token, the rank of its pair with the next; its root names the leftmost pair of lowest
rank. A merge changes the pairs of the token and of the one before it only, so it costs a few updates of logarithmic
depth and a piece of n bytes takes n log n steps, even if it is a megabyte without a break. The pieces that a worker
has not met yet are merged side by side, one column of a tree array each.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, rows, table

#: The public split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # strings whose ids a worker keeps; beyond it, it starts anew
PART = 2048  # characters looked up at a time
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for a table of tokens and ranks.

    Ids are handled as decimal numbers joined by spaces. Python's garbage collector passes over strings, and with lists
    of numbers it would take most of the time.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {str(rank): token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.single_space = regex.compile(r"(?<=\S) (?=\S)")
        self.wide_gap = re.compile(r"\s\s")
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs, self.pair_ranks = np.array(sorted(halves), np.int64).reshape(-1, 2).T.copy()
        self.pieces: dict[str, str] = {}
        self.chunks: dict[str, str] = {}

    def merge(self, pieces: list[bytes]) -> list[str]:
        """The ids of each piece. The pieces may be up to twice as long as the shortest."""
        lengths = np.array([len(p) for p in pieces])
        width, every = 1 << int(lengths.max() - 1).bit_length(), np.arange(len(pieces))
        filled = np.arange(width)[:, None] < lengths
        token = np.zeros((width + 1, len(pieces)), np.int64)
        token[:width].T[filled.T] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ends = np.repeat(np.arange(1, width + 2)[:, None], len(pieces), 1)  # where the live token at a place ends
        before = ends - 2  # where the one before it starts
        tree = np.full((2 * width, len(pieces)), NEVER)

        def pair(at: np.ndarray, column: np.ndarray) -> np.ndarray:
            """The rank of a live token's pair with the next, then its place; NEVER if there is none."""
            after = ends[at, column]
            wanted = token[at, column] << 32 | token[np.minimum(after, width), column]
            found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
            good = (self.pairs[found] == wanted) & (after < lengths[column]) & (at >= 0)
            return np.where(good, self.pair_ranks[found] * width + at, NEVER)

        def put(at: np.ndarray, column: np.ndarray, value) -> None:
            node = at + width
            tree[node, column] = value
            while node[0] > 1:
                node = node >> 1
                tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])

        for at in range(width):
            tree[width + at] = pair(np.full(len(pieces), at), every) if width <= 64 else NEVER
        if width > 64:
            at, column = np.nonzero(filled)
            tree[width + at, column] = pair(at, column)
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        live = every
        while len(live := live[tree[min(1, width), live] < NEVER]):
            best = tree[1, live]
            at = best % width
            gone = ends[at, live]
            after = ends[gone, live]
            token[at, live], ends[at, live], filled[gone, live] = best // width, after, False
            before[np.minimum(after, width), live] = at
            put(gone, live, NEVER)
            put(at, live, pair(at, live))
            first = before[at, live]
            some = first >= 0
            if some.any():
                put(first[some], live[some], pair(first[some], live[some]))
        ids, stops = list(map(str, token[:width].T[filled.T].tolist())), np.cumsum(filled.sum(0)).tolist()
        return [" ".join(ids[a:b]) for a, b in zip([0, *stops], stops)]

    def learn(self, pieces: set[str]) -> None:
        """Merge pieces and remember their ids."""
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self.pieces[piece] = str(self.ranks[data])
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append(data)
        for alike in by_width.values():
            for at in range(0, len(alike), 4096):
                some = alike[at : at + 4096]
                for data, ids in zip(some, self.merge(some), strict=True):
                    self.pieces[data.decode("utf-8", "surrogatepass")] = ids

    def strings(self, text: str) -> list[str]:
        """The text cut where the pattern is sure to cut it: at single spaces, unless a wider gap is near."""
        out, at = [], 0
        while at < len(text):
            found = self.single_space.search(text, at + PART) if len(text) - at > PART else None
            part = text[at : found.start()] if found else text[at:]
            at += len(part)
            if self.wide_gap.search(part):
                out.append(part)
            else:
                first, *rest = part.split(" ")
                out += [first, *map(" ".__add__, rest)]
        return out

    def encode(self, texts: list[str]) -> list[str]:
        """Ids of each text."""
        for known in (self.pieces, self.chunks):
            if len(known) > REMEMBERED:
                known.clear()
        cut = [self.strings(text) for text in texts]
        new = set().union(*cut).difference(self.chunks)
        split = {chunk: self.split.findall(chunk) for chunk in new}
        self.learn(set().union(*split.values()).difference(self.pieces))
        for chunk, pieces in split.items():
            self.chunks[chunk] = " ".join(map(self.pieces.__getitem__, pieces))
        out = [" ".join(filter(None, map(self.chunks.__getitem__, strings))) for strings in cut]
        for known, used in ((self.chunks, new), (self.pieces, set().union(*split.values()))):
            for string in used:
                if len(string) > 64:
                    del known[string]
        return out

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.split()))


def encoded(documents: DataFrame, ranks_path: str, pattern: str = PATTERN, ids: bool = True) -> DataFrame:
    """Encode the column ``text`` of every row of ``documents`` (doc_id, text) and decode the ids again.

    Returns doc_id, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by a space), ``decoded_sha256`` and, if
    wanted, the ``ids``. A null text counts as empty: no ids. Other columns are ignored. The rank file is read by the
    driver and sent to the workers, some megabytes with the table of pairs.
    """
    shared = documents.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(ranks_path), pattern))
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value

        def records():
            for batch in source:
                for at in range(0, batch.num_rows, 256):
                    docs, texts = zip(*rows(batch.slice(at, 256)), strict=True)
                    for doc, found in zip(docs, coder.encode([text or "" for text in texts]), strict=True):
                        back = hashlib.sha256(coder.decode(found)).hexdigest()
                        count = found.count(" ") + 1 if found else 0
                        yield (doc, count, hashlib.sha256(found.encode()).hexdigest(), back, *([list(map(int, found.split()))] if ids else []))
        yield from batches(pa.schema(fields + [("ids", pa.list_(pa.int32()))] * ids), records(), 256)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kinds + ", ids array<int>" * ids)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return encoded(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), ids=False)
