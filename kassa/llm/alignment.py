"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other end.

Both tokenizers cut the same bytes. Where tokens of both end together, they are linked, and a pair of ids counts as often
as it is linked anywhere. To tell each document how common its own links are, every (pair, document) record would have to
meet the count of its pair. The records are therefore counted outside of memory:

1. A task gathers the links of some documents, sorts them by pair and writes them as a compressed run, cut into parts by the
   leading bits of the piece id (``_runs``). A run holds each pair once, with its documents.
2. For each part, the pairs of all runs are merged through a heap and their counts added. The order has all pairs of one
   piece side by side, which gives the piece's highest count on the way. The runs then pass again and each gets the counts of
   its own pairs back (``_counted``).
3. The counts go to the records of their run, which are summed by document (``_returned``).

Only the pairs of a run are shuffled for counting, so a pair that is in every document costs no more than one row a run.
"""

from __future__ import annotations

import heapq
import json
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.byte_pairs import PATTERN
from kassa.llm.tables import rows, stored, table

LINKS_OF_A_RUN = 1 << 22  # a run is written once it has so many links
DOCUMENTS_OF_A_RUN = 1 << 16
HELD_PAIRS = 1 << 21  # pairs that a task holds before it merges them
SPREAD = 0x9E3779B1  # odd: multiplying by it permutes the piece ids and spreads neighbours over the parts

RUN = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])
COUNTS = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("counts", pa.binary())])
DOCUMENT = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", pa.string())])


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers from 0 on, each in the narrowest type that holds it, compressed."""
    narrow = [a.astype(np.min_scalar_type(int(a.max()))) if len(a) else a.astype(np.uint8) for a in arrays]
    return zstandard.compress(pickle.dumps(narrow, protocol=5), 1)


def unpacked(data: bytes) -> list[np.ndarray]:
    return [a.astype(np.int64) for a in pickle.loads(zstandard.decompress(data))]


def byte_of_sign() -> dict[str, int]:
    """The printable signs that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Coders:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        described = json.loads(byte_level)["model"]
        signs = byte_of_sign()
        ranks = {bytes(map(signs.__getitem__, token)): number for token, number in described["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["merges"]]
        if [described["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the ids of this byte-level vocabulary do not follow the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        names = [self.b.id_to_piece(k) for k in range(len(self.b))]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        numbers_a, numbers_b = map(str, range(len(self.a_bytes))), map(str, range(len(self.b_bytes)))
        a, b = list(numbers_a), list(numbers_b)
        self.signs = np.array([x + end for numbers, ends in ((a, ",|"), (b, ",;")) for end in ends for x in numbers], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids under both tokenizers; none if either does not give back a space and the text."""
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text, num_threads=1)
        data = whole.encode()
        if not text or b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            a, b = [], []
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """The linked ids of both sides, and the groups between common ends as text: ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        marks = np.zeros((2, ends_a[-1] + 1), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        last_a, last_b = marks[1, ends_a], marks[0, ends_b]
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.concatenate([[0], upto_b])[np.cumsum(last_a) - last_a]] = a + last_a * len(self.a_bytes)
        signs[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]] = b + last_b * len(self.b_bytes) + 2 * len(self.a_bytes)
        return a[last_a], b[last_b], "".join(self.signs[signs].tolist())[:-1]


@lru_cache(1)
def coders(byte_level: bytes, pieces: bytes) -> Coders:
    return Coders(byte_level, pieces)


class Layout:
    """How a pair of ids is packed into one number: the piece's permuted id, then the byte-level id."""

    def __init__(self, n_a: int, n_b: int, parts: int):
        self.a_bits, self.b_bits = int(n_a).bit_length(), int(n_b).bit_length()
        self.part_shift = max(0, self.a_bits + self.b_bits - (parts - 1).bit_length())
        self.parts = 1 << (self.a_bits + self.b_bits - self.part_shift)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (b * SPREAD & (1 << self.b_bits) - 1) << self.a_bits | a

    def ids(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        back = pow(SPREAD, -1, 1 << self.b_bits)
        return pair & (1 << self.a_bits) - 1, (pair >> self.a_bits) * back & (1 << self.b_bits) - 1


def _lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions of the runs of equal values, and their lengths."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(starts, append=len(values))


def _runs(shared, parts: int):
    """Documents to runs. The row with part -1 describes the run's documents, the others hold its links part by part."""
    def written(run: int, described: list[tuple], links: list[np.ndarray], layout: Layout) -> Iterator[pa.RecordBatch]:
        out = [(run, -1, None, zstandard.compress(pickle.dumps(described, protocol=5), 1))]
        both = np.sort(np.concatenate([at | pairs << 16 for at, pairs in enumerate(links)]))
        starts, times = _lengths(both)
        both = both[starts]
        firsts, n_docs = _lengths(both >> 16)
        pairs, totals = both[firsts] >> 16, np.add.reduceat(times, firsts) if len(firsts) else firsts
        edges = np.searchsorted(pairs >> layout.part_shift, np.arange(layout.parts + 1))
        ends = np.append(firsts, len(both))[edges]
        for part, (low, high, one, other) in enumerate(zip(edges, edges[1:], ends, ends[1:])):
            if low < high:
                out.append((run, part, packed(np.diff(pairs[low:high], prepend=0), totals[low:high]), packed(n_docs[low:high], both[one:other] & 0xFFFF, times[one:other])))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), RUN, strict=True)], schema=RUN)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coders(*shared.value)
        layout = Layout(len(coder.a_bytes), len(coder.b_bytes), parts)
        number = TaskContext.get().partitionId() << 32
        described, links, n = [], [], 0
        for batch in source:
            for doc, text in rows(batch):
                a, b = coder.encode(text or "")
                linked_a, linked_b, groups = coder.align(a, b) if len(a) else (a, b, "")
                described.append((doc, len(a), len(b), len(linked_a), sha256(groups.encode()).hexdigest() if groups else ""))
                links.append(layout.pair(linked_a, linked_b))
                n += len(linked_a)
                if n >= LINKS_OF_A_RUN or len(links) == DOCUMENTS_OF_A_RUN:
                    yield from written(number, described, links, layout)
                    described, links, n, number = [], [], 0, number + 1
        if links:
            yield from written(number, described, links, layout)
    return run


def merged(sorted_runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of distinct pairs from several, through a heap, with the counts of equal pairs added."""
    if len(sorted_runs) == 1:
        return sorted_runs[0]
    flow = heapq.merge(*(zip(pairs.tolist(), counts.tolist(), strict=True) for pairs, counts in sorted_runs))
    found = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(flow, itemgetter(0))]
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def highest(pairs: np.ndarray, counts: np.ndarray, a_bits: int) -> np.ndarray:
    """Whether each of the sorted pairs has the highest count of its piece."""
    starts, lengths = _lengths(pairs >> a_bits)
    return counts == np.repeat(np.maximum.reduceat(counts, starts), lengths)


def _counted(a_bits: int):
    """Rows (run, part, pairs, again) sorted by part and again: every run comes once to be counted, then once to get its counts."""
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, size, total = None, [], 0, None
        for batch in source:
            out = []
            for number, part, pairs, again in rows(batch):
                steps, counts = unpacked(pairs)
                pairs = np.cumsum(steps)
                if part != now:
                    now, held, size, total = part, [], 0, None
                if not again:
                    held.append((pairs, counts))
                    size += len(pairs)
                    if size > HELD_PAIRS:
                        held = [merged(held)]
                        size = len(held[0][0])
                    continue
                if total is None:
                    all_pairs, all_counts = merged(held)
                    held, total = [], (all_pairs, all_counts, highest(all_pairs, all_counts, a_bits))
                at = np.searchsorted(total[0], pairs)
                out.append((number, part, packed(total[1][at], total[2][at])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), COUNTS, strict=True)], schema=COUNTS)
    return run


def _returned(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (run, part, records, counts) sorted by run and part, records before counts, to one row per document."""
    described, sums, records = None, None, None

    def documents():
        docs, n_a, n_b, n_links, groups = zip(*described, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((docs, n_a, n_b, n_links, n_links, *sums, groups), DOCUMENT, strict=True)], schema=DOCUMENT)

    for batch in source:
        for _, part, held, counts in rows(batch):
            if part < 0:
                if described:
                    yield documents()
                described = pickle.loads(zstandard.decompress(held))
                sums = np.zeros((2, len(described)), np.int64)
            elif held is not None:
                records = unpacked(held)
            else:
                n_docs, docs, times = records
                count, best = (np.repeat(x, n_docs) for x in unpacked(counts))
                np.add.at(sums[0], docs, times * best)
                np.add.at(sums[1], docs, times * count)
    if described:
        yield documents()


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def aligned(documents: DataFrame, byte_level: str, pieces: str, parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (a JSON file) and a sentencepiece model over the column ``text``.

    The first result has a row for every row of ``documents`` (doc_id, text): ``n_a`` and ``n_b`` tokens, ``n_groups`` stretches
    between common ends, ``n_links``, ``n_best`` of them with the count that is highest for their piece, ``count_sum`` over
    the links, and ``groups_sha256`` of the groups as text. Texts that are null, empty or not given back by both tokenizers
    have no tokens: zeros and an empty digest. Rows with equal or null ids stay apart, and other columns are ignored.

    The second result is the table of linked ids: ``b``, ``a``, ``links`` and whether it is the ``best`` for b.

    ``parts`` says into how many parts runs are cut, by default about as many as the session has shuffle partitions.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((_read(byte_level), _read(pieces)))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    coder = coders(*shared.value)
    layout = Layout(len(coder.a_bytes), len(coder.b_bytes), parts)
    runs = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _runs(shared, parts), "run long, part int, pairs binary, records binary"), "runs")
    pairs = runs.where("part >= 0").select("run", "part", "pairs")
    twice = pairs.withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
    counts = twice.repartition("part").sortWithinPartitions("part", "again").mapInArrow(_counted(layout.a_bits), "run long, part int, counts binary")
    nothing = F.lit(None).cast("binary")
    both = runs.select("run", "part", "records", nothing.alias("counts")).union(counts.select("run", "part", nothing, "counts"))
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    found = both.repartition("run").sortWithinPartitions("run", "part", F.col("records").isNull()).mapInArrow(_returned, kinds)
    return found, pairs.repartition("part").sortWithinPartitions("part").mapInArrow(_linked_ids(layout), "b long, a long, links long, best boolean")


def _linked_ids(layout: Layout):
    schema = pa.schema([("b", pa.int64()), ("a", pa.int64()), ("links", pa.int64()), ("best", pa.bool_())])

    def told(held):
        pairs, counts = merged(held)
        a, b = layout.ids(pairs)
        return pa.RecordBatch.from_arrays([pa.array(b), pa.array(a), pa.array(counts), pa.array(highest(pairs, counts, layout.a_bits))], schema=schema)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in source:
            for _, part, pairs in rows(batch):
                if part != now and held:
                    yield told(held)
                    held = []
                steps, counts = unpacked(pairs)
                now = part
                held.append((np.cumsum(steps), counts))
                if sum(len(x) for x, _ in held) > HELD_PAIRS:
                    held = [merged(held)]
        if held:
            yield told(held)
    return run


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document aligned under the 50k byte-level and the 32k piece vocabulary in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
