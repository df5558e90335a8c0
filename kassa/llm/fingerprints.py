"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

Every run of two words is a term, weighted by how often it occurs. The bits of its hash vote for or against each bit
of the fingerprint. The share of bits in which two fingerprints differ estimates the angle between the documents' term
vectors, whose cosine is their likeness.

Fingerprints are cut into blocks, and each block keys a table. Two fingerprints within the radius are so close in at least
one block that changing a few of its bits makes it equal. Every fingerprint is stored under its own blocks, and the
queries, which are far fewer, are looked up with all those changes as well. So the search finds all within the radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, rows, stored, table
from kassa.llm.words import as_bytes, mix, span_hashes, windows, word_bounds

BITS = 256
RUN = 2  # words of a term
RADIUS = 38  # bits that hold near copies: texts that share 75% of their 5-word shingles are 27 apart in the median, unrelated ones over 100
CHANGED = 2  # bits of a block that queries are looked up with changed
SAMPLED = 50  # ids looked at for each range of them
_SEEDS = mix(np.arange(1, BITS // 64 + 1, dtype=np.uint64))[:, None]
_PLACES = np.arange(BITS // 8)[:, None] * 256
_VOTES = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text. One of fewer words is a single term; one without words gives zero bits."""
    data = as_bytes(text)
    hashes = span_hashes(data, *word_bounds(data))
    if not len(hashes):
        return bytes(BITS // 8)
    terms, weights = np.unique(windows(hashes, min(RUN, len(hashes))), return_counts=True)
    votes = np.zeros((BITS // 8, 8))
    for at in range(0, len(terms), 1 << 16):
        some = terms[at : at + (1 << 16)]
        octets = np.ascontiguousarray(mix(some ^ _SEEDS).T).view(np.uint8).reshape(len(some), -1).T
        sums = np.bincount((octets + _PLACES).ravel(), np.tile(weights[at : at + (1 << 16)], BITS // 8), 32 * BITS)
        votes += sums.reshape(-1, 256) @ _VOTES
    return np.packbits(votes > 0).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated cosine of two documents' term vectors, from 0 (nothing in common) to 1 (equal fingerprints)."""
    differ = (int.from_bytes(one, "big") ^ int.from_bytes(other, "big")).bit_count()
    return max(0.0, float(np.cos(np.pi * differ / BITS)))


def with_next(documents: DataFrame) -> DataFrame:
    """Rows (range, tail, doc_id, text) sorted so that the next document by doc_id always follows in the same partition.

    Texts travel compressed. The ids are cut into ranges at some of a sample's ids. The document that starts a range is
    also sent to the end of the range before it (``tail``), and the first of all to the end of the last one.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n, least = docs.agg(F.count("*"), F.min("doc_id")).first()
    share = min(1.0, SAMPLED * ranges / max(1, n))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("doc_id").distinct()
    sample = np.sort(np.array([r.doc_id for r in sample.collect()], np.int64))
    starts = np.unique(np.concatenate([np.array([least or 0], np.int64), sample[:: max(1, -(-len(sample) // ranges))]]))
    schema = pa.schema([("range", pa.int32()), ("tail", pa.bool_()), ("doc_id", pa.int64()), ("text", pa.binary())])

    def placed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(1)
        for batch in source:
            ids = batch.column(0).to_numpy()
            packed = [packer.compress((text or "").encode("utf-8", "surrogatepass")) for (text,) in rows(batch.select([1]))]
            batch = pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "text"])
            place = np.searchsorted(starts, ids, "right") - 1
            first = np.flatnonzero(starts[place] == ids)
            for at, where, tail in ((None, place, False), (first, (place[first] - 1) % len(starts), True)):
                part = batch if at is None else batch.take(pa.array(at))
                if part.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(where.astype(np.int32)), pa.array(np.full(len(where), tail)), *part.columns], schema=schema)

    return docs.mapInArrow(placed, "range int, tail boolean, doc_id long, text binary").repartition(ranges, "range").sortWithinPartitions("range", "tail", "doc_id", "text")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text of ``documents`` (doc_id, text), and the same text after an edit.

    The edit replaces the last quarter of the code points by as many from the start of the next document (by doc_id; after
    the last comes the first). Also returns how alike the fingerprint is to that of the edited text and to the next
    document's. A null text counts as empty. Rows without a doc_id are left out; equal ids are taken in a fixed order.
    """
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()

        def records():
            held = None
            for batch in source:
                for place, tail, doc, text in rows(batch):
                    text = unpacker.decompress(text).decode("utf-8", "surrogatepass")
                    now = place, tail, doc, text, fingerprint(text)
                    if held and held[0] == place and not held[1]:
                        _, _, before, old, own = held
                        cut = len(old) // 4
                        edited = old[: len(old) - cut] + text[:cut]
                        other = fingerprint(edited)
                        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                        yield before, len(old), digest, own.hex(), other.hex(), likeness(own, other), likeness(own, now[4])
                    held = now
        yield from batches(pa.schema(fields), records())

    return with_next(documents).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def blocks(radius: int, changed: int) -> list[tuple[int, int]]:
    """Ranges of bits, so many that some block of two fingerprints within the radius differs in at most ``changed`` bits."""
    count = max(BITS // 64, radius // (changed + 1) + 1)
    return [(BITS * k // count, BITS * (k + 1) // count) for k in range(count)]


def lookup_keys(words: np.ndarray, radius: int, changed: int, vary: bool) -> tuple[np.ndarray, np.ndarray]:
    """Table keys of fingerprints (rows of four big-endian 64-bit words), one row for each fingerprint, and each key's block.

    ``vary`` adds the keys of every block with up to ``changed`` bits changed. Within a block, unequal bits have unequal keys.
    """
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    keys, block = [], []
    for k, (start, end) in enumerate(blocks(radius, changed)):
        part = bits[:, start:end].astype(np.uint64)
        places = np.uint64(1) << np.arange(part.shape[1], dtype=np.uint64)
        masks = [sum(map(int, some)) for n in range(changed + 1 if vary else 1) for some in combinations(places, n)]
        keys.append(mix((part @ places)[:, None] ^ np.array(masks, np.uint64)) + np.uint64(k))
        block += [k] * len(masks)
    return np.concatenate(keys, 1), np.array(block, np.int32)


def _differing(start: int, end: int) -> Column:
    """In how many of the bits from start to end the fingerprints of a pair differ."""
    counts = []
    for k in range(start // 64, (end - 1) // 64 + 1):
        low, high = max(start, 64 * k) - 64 * k, min(end, 64 * (k + 1)) - 64 * k
        mask = (1 << (64 - low)) - (1 << (64 - high))
        differ = F.col(f"qw{k}").bitwiseXOR(F.col(f"fw{k}"))
        counts.append(F.bit_count(differ.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))))
    return sum(counts[1:], counts[0])


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, changed: int = CHANGED) -> DataFrame:
    """All ``fingerprints`` (fingerprint: hex) within ``radius`` bits of each of ``queries`` (fingerprint).

    Returns distinct (fingerprint, found, distance). Repeated fingerprints are searched once. Nulls find nothing. Near copies meet
    in most of their blocks; only the first of these makes a pair.
    """
    names = [f"w{k}" for k in range(BITS // 64)]
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(df: DataFrame, vary: bool, prefix: str) -> DataFrame:
        def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                for at in range(0, batch.num_rows, 64):
                    part = bytes.fromhex("".join(batch.column(0).slice(at, 64).to_pylist()))
                    words = np.frombuffer(part, ">i8").reshape(-1, len(names))
                    keys, block = lookup_keys(words, radius, changed, vary)
                    columns = np.repeat(words.astype(np.int64), keys.shape[1], 0).T
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys.ravel().view(np.int64), np.tile(block, len(words)), *columns)], names=["key", "block", *names])
        # few fingerprints become many keys, which Spark's size estimates do not know: spread them, and never broadcast the keys
        spread = df.select("fingerprint").dropna().distinct().repartition(tasks)
        found = spread.mapInArrow(run, "key long, block int, " + ", ".join(f"{n} long" for n in names))
        return found.select("key", "block", *[F.col(n).alias(prefix + n) for n in names])

    def as_hex(prefix: str) -> Column:
        return F.concat(*[F.lpad(F.lower(F.hex(prefix + n)), 16, "0") for n in names])

    first = F.coalesce(*[F.when(_differing(*bits) <= changed, k) for k, bits in enumerate(blocks(radius, changed))])
    pairs = keyed(queries, True, "q").hint("merge").join(keyed(fingerprints, False, "f"), ["key", "block"])
    pairs = pairs.withColumn("distance", _differing(0, BITS)).where((F.col("distance") <= radius) & (F.col("block") == first))
    return pairs.select(as_hex("q").alias("fingerprint"), as_hex("f").alias("found"), "distance")


def near_documents(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The rows of ``prints`` (doc_id, fingerprint: hex) within ``radius`` bits of each fingerprint of ``queries``.

    Returns one row for each distinct fingerprint of ``queries`` that finds any: fingerprint, ``n_near``, the number of documents found,
    and ``near``, an array of (distance, doc_id, copies) in that order. Documents with equal fingerprints are one entry, under the
    smallest of their ids.
    """
    groups = prints.dropna().groupBy(F.col("fingerprint").alias("found")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    found = near_fingerprints(queries, prints.dropna(), radius).join(groups, "found")
    return found.groupBy("fingerprint").agg(
        F.sum("copies").alias("n_near"), F.array_sort(F.collect_list(F.struct("distance", "doc_id", "copies"))).alias("near"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts.

    For every hundredth doc_id, ``near`` lists the documents, itself included, whose fingerprints lie within the radius, and
    ``n_near`` counts them; both are null for the others. See ``near_documents``.
    """
    prints = stored(edited_fingerprints(table(spark, root, "documents")), "fingerprints")
    asked = prints.where("doc_id % 100 = 0").select("doc_id", "fingerprint").distinct()
    near = asked.join(near_documents(asked, prints.select("doc_id", "fingerprint")), "fingerprint")
    return prints.join(near, ["doc_id", "fingerprint"], "left").select(*prints.columns, "n_near", "near")
