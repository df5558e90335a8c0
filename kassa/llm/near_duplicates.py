"""Exact join of documents whose word shingles overlap, as components of linked documents.

Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of word shingles. Documents with equal sets are one
node of the graph, so exact copies cost nothing more.

1. Linked sets share most of their shingles, so they also share some of those with the smallest hashes (``index_keys``). Sets
   that share too few of them with any other set have no links. In a varied corpus that rules out most texts, at the
   price of one shuffle of a part of all hashes.
2. The others are indexed by their rarest shingles, as many as a partner may lack and one more (``rarest_shingles``). Sets under
   one key are candidates.
3. All of a group are compared with its most central member, the one with the fewest shingles of its own. That joins nearly all
   near copies. Links within a component need not be found, so what is left are sets and larger components that meet under a
   key. The members of a component are held a few at a time while the others stream past them.

No link between components is lost, and no group is expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.tables import batches, rows, stored, table
from kassa.llm.words import as_bytes, mix, shingle_sets

FEW = 256  # sets of a component that a task holds at a time
CUT = np.uint64(24)  # bits cut from hashes before they are sent to others. Hashes that then coincide only add candidates
MAPS = 2048  # most bitmaps of wanted sets that are sent to every task, 8 MB
MEETINGS = 8  # a set shares one in so many of its shingles with a partner, counted among the smallest hashes

SKETCH = ["p0", "p1", "p2", "p3"]
KEYS = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("least", pa.int32())])
SHINGLES = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("size", pa.int32())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def most_different(sizes, percent: int):
    """The most shingles that two linked sets can have in only one of them, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def index_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The smallest of a set's sorted distinct hashes, and how many of them any linked set has among its own at least.

    Linked sets share ``needed`` hashes or more. The first few of those come before all but the last ``needed`` less so many
    hashes of either set, and the smaller set decides how many that are.
    """
    def needed(size: int) -> int:
        return -(-percent * size // 100)

    def meetings(size: int) -> int:
        return max(1, min(size // MEETINGS, needed(size)))

    size = len(shingles)
    return shingles[: size - needed(size) + meetings(size)] if size else shingles, meetings(needed(size))


def set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parities(shingles: np.ndarray) -> np.ndarray:
    """256 bits, each telling whether an odd number of shingles falls to it. Sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(source: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    """(first column, text, set) of rows whose text has a word."""
    for batch in source:
        for at in range(0, batch.num_rows, 128):
            docs, texts = zip(*rows(batch.slice(at, 128)), strict=True)
            yield from (x for x in zip(docs, texts, shingle_sets(texts, words), strict=True) if len(x[2]))


def _described(words: int):
    schema = pa.schema([("doc", pa.int64()), ("id", pa.int64()), ("size", pa.int64())])
    return lambda source: batches(schema, ((doc, set_id(found), len(found)) for doc, _, found in _sets(source, words)))


def marked(ids: DataFrame) -> np.ndarray:
    """Bitmaps that tell which sets may be among ``ids`` (id). They have 16 bits or more for an id, up to ``MAPS`` of 32768 bits."""
    maps = min(MAPS, ids.count() // 2048 + 1)
    made = ids.groupBy(F.expr(f"pmod(id, {maps})").alias("map")).agg(F.expr("bitmap_construct_agg(shiftright(id, 40) & 32767)").alias("bits"))
    out = np.zeros((maps, 4096), np.uint8)
    for at, bits in made.collect():
        out[at] = np.frombuffer(bits, np.uint8)
    return out


def packed_texts(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Compressed texts (id, text) of the documents (doc, text) whose sets are among ``ids`` (id), and of few others.

    Most texts have no partner. They are left out where they are read, so they are never sent to others.
    """
    schema, marks = pa.schema([("id", pa.int64()), ("text", pa.binary())]), marked(ids)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)

        def found():
            for _, text, shingles in _sets(source, words):
                one = set_id(shingles)
                bit = one >> 40 & 32767
                if marks[one % len(marks), bit >> 3] >> (bit & 7) & 1:
                    yield one, pack.compress(as_bytes(text))
        yield from batches(schema, found(), 512)
    return docs.mapInArrow(run, "id long, text binary")


def _unpacked(text: bytes, words: int) -> np.ndarray:
    return shingle_sets([zstandard.decompress(text).decode("utf-8", "surrogatepass")], words)[0]


def _long_batches(schema: pa.Schema, found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of (hashes, id, number), a row for each hash, shortened."""
    held, count = [], 0

    def batch() -> pa.RecordBatch:
        lengths = [len(keys) for keys, _, _ in held]
        ids, numbers = (np.repeat(np.array([x[k] for x in held], kind), lengths) for k, kind in ((1, np.int64), (2, np.int32)))
        return pa.RecordBatch.from_arrays([pa.array((np.concatenate([x[0] for x in held]) >> CUT).view(np.int64)), pa.array(ids), pa.array(numbers)], schema=schema)
    for one in found:
        held.append(one)
        count += len(one[0])
        if count >= 1 << 15:
            yield batch()
            held, count = [], 0
    if held:
        yield batch()


def _indexed(words: int, percent: int):
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for _, _, shingles in _sets(source, words):
                keys, least = index_keys(shingles, percent)
                one = set_id(shingles)
                yield keys[:1], one, least  # told once a set, as rows of zeros take less room
                yield keys[1:], one, 0
        yield from _long_batches(KEYS, found())
    return run


def hopeful_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets (id) of documents (doc, text) that share enough of their smallest hashes with others to have links."""
    keys = docs.mapInArrow(_indexed(words, percent), "key long, id long, least int")
    of_key = Window.partitionBy("key")
    shared = keys.withColumn("shared", F.min("id").over(of_key) < F.max("id").over(of_key)).where("shared or least > 0")
    return shared.groupBy("id").agg(F.count_if("shared").alias("times"), F.max("least").alias("least")).where("times >= least").select("id")


def rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """An index (key, id, size, before, alone) of texts (id, text) by their rarest shingles, ties by hash.

    Linked sets share at least ``percent`` of each one's shingles, so each need only index what it can lack and one
    more. Shingles that a single text has come first and match nothing, so they are counted but not kept. ``before`` counts the
    set's shingles that are rarer, ``alone`` those that no other one has. At the first shingle that two sets share, all of those are in
    one of them only.
    """
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ((doc, _unpacked(text, words)) for batch in source for doc, text in rows(batch, 64))
        yield from _long_batches(SHINGLES, ((found, doc, len(found)) for doc, found in sets))

    every = texts.mapInArrow(run, "key long, id long, size int")
    common = every.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    of_set = Window.partitionBy("id")
    ranked = common.withColumn("rank", F.row_number().over(of_set.orderBy("n", "key"))).withColumn("common", F.count("*").over(of_set))
    return ranked.where(f"rank <= common - ceil({percent} * size / 100) + 1").select(
        "key", "id", "size", F.expr("cast(size - common + rank - 1 as int)").alias("before"), F.expr("cast(size - common as int)").alias("alone"))


def _sketched(words: int):
    schema = pa.schema([(x, pa.int64()) for x in ("id", *SKETCH)])
    return lambda source: batches(schema, ((doc, *parities(_unpacked(text, words)).tolist()) for batch in source for doc, text in rows(batch, 64)))


def _met(words: int, percent: int):
    """Links among rows (cell, id, text, held) sorted by cell, held ones first. Those are of one component, so one link to them is enough."""
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            now, held, known = None, [], None
            for batch in source:
                for cell, doc, text, first in rows(batch, 64):
                    if cell != now:
                        now, held, known = cell, [], None
                    shingles = _unpacked(text, words)
                    if first:
                        held.append((doc, shingles))
                    if first or not held:
                        continue
                    if known is None:
                        known = np.array([len(s) for _, s in held]), np.array([parities(s) for _, s in held]).view(np.uint64)
                    sizes, bits = known
                    apart = np.bitwise_count(bits ^ parities(shingles).view(np.uint64)).sum(axis=1, dtype=np.int64)
                    fits = 100 * np.minimum(sizes, len(shingles)) >= percent * np.maximum(sizes, len(shingles))
                    fits &= apart <= most_different(sizes + len(shingles), percent)
                    nearest = np.flatnonzero(fits)
                    for k in nearest[np.argsort(apart[nearest])].tolist():
                        other, its = held[k]
                        shared = int(np.isin(shingles, its, assume_unique=True).sum())
                        if 100 * shared >= percent * (len(shingles) + len(its) - shared):
                            yield other, doc
                            break
        yield from batches(LINKS, found())
    return run


def links_to_parts(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """A link (a, b), if there is one, for each pair (part, b) of a set and a group of linked ones, whose members are (part, id).

    A cell holds up to about ``FEW`` members, and at most about 16 times as many sets b stream past them.
    """
    wanted = pairs.groupBy("part").agg(F.count("*").alias("bs"))
    sizes = members.join(wanted, "part").groupBy("part").agg(F.count("*").alias("as"), F.first("bs").alias("bs")).select(
        "part", F.ceil(F.col("as") / FEW).alias("blocks"), F.ceil(F.col("bs") / (16 * FEW)).alias("turns"))

    def placed(ends: DataFrame, own: str, every: str, held: bool) -> DataFrame:
        share, other = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(every) - 1))
        both = ends.join(sizes, "part").select("part", "id", share.alias(own), other.alias(every))
        return both.select(F.xxhash64("part", "blocks", "turns").alias("cell"), "id", F.lit(held).alias("held"))
    cells = placed(members, "blocks", "turns", True).union(placed(pairs.withColumnRenamed("b", "id"), "turns", "blocks", False))
    both = cells.join(texts, "id").select("cell", "id", "text", "held")
    return both.repartition("cell").sortWithinPartitions("cell", ~F.col("held")).mapInArrow(_met(words, percent), "a long, b long")


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (part, b, size, other_size, single) without those that parities rule out. A single part is named after its only member."""
    left, right = (sketches.select(F.col("id").alias(end), *[F.col(x).alias(f"{end}_{x}") for x in SKETCH]) for end in ("part", "b"))
    apart = " + ".join(f"bit_count(part_{x} ^ b_{x})" for x in SKETCH)
    both = pairs.join(left, "part").join(right, "b")
    return both.where(f"not single or {apart} <= {100 - percent} * (size + other_size) div {100 + percent}").select("part", "b")


def _around_centres(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of each group's most central member and the others."""
    centre = index.groupBy("key").agg(F.min_by(F.struct("id", "size", "before"), F.struct("alone", "id")).alias("other"))
    may_be = f"""id <> other.id and 100 * least(size, other.size) >= {percent} * greatest(size, other.size)
        and before + other.before <= {100 - percent} * (size + other.size) div {100 + percent}"""
    return index.join(centre, "key").where(may_be).select(
        F.col("other.id").alias("part"), F.col("id").alias("b"), "size", F.col("other.size").alias("other_size"), F.lit(True).alias("single")).distinct()


def _across(index: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and another component that meet under a key, the component being the larger one of the two."""
    members = parts.groupBy("component").agg(F.count("*").alias("members"))
    known = parts.join(members, "component").select("id", F.col("component").alias("part"), "members")
    placed = index.join(known, "id", "left").withColumn("part", F.coalesce("part", "id")).withColumn("members", F.coalesce("members", F.lit(1)))
    groups = placed.groupBy("key", "part").agg(
        F.min("before").alias("least"), F.min("size").alias("small"), F.max("size").alias("big"), F.first("members").alias("count")).withColumnRenamed("part", "other")
    may_be = f"""(members < count or members = count and part < other) and 100 * big >= {percent} * size and 100 * size >= {percent} * small
        and before + least <= {100 - percent} * (size + least(big, 100 * size div {percent})) div {100 + percent}"""
    return placed.join(groups, "key").where(may_be).select(
        F.col("other").alias("part"), F.col("id").alias("b"), "size", F.when(F.col("count") == 1, F.col("big")).alias("other_size"), (F.col("count") == 1).alias("single")).distinct()


def linked_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (id, component) of the sets of documents (doc, text) that have links to other sets."""
    hopeful = stored(hopeful_sets(docs, words, percent), "hopeful")
    texts = packed_texts(docs, hopeful, words).join(hopeful, "id")
    texts = stored(texts.groupBy("id").agg(F.first("text").alias("text")), "texts")
    sketches = stored(texts.mapInArrow(_sketched(words), ", ".join(f"{x} long" for x in ("id", *SKETCH))), "sketches")
    index = stored(rarest_shingles(texts, words, percent), "index")
    alone = sketches.select(F.col("id").alias("part"), "id")

    pairs = stored(_alike(_around_centres(index, percent), sketches, percent), "pairs")
    parts = stored(connected_components(links_to_parts(pairs, alone, texts, words, percent)), "components")
    pairs = stored(_alike(_across(index, parts, percent), sketches, percent), "pairs")
    members = alone.join(parts, "id", "left").select(F.coalesce("component", "part").alias("part"), "id")
    return links_to_parts(pairs, members, texts, words, percent).union(parts)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """For each row of ``documents`` (doc_id): its number of distinct shingles and its component.

    ``component_id`` is the smallest doc_id that links lead to, the document's own if it has none. Texts that are null
    or hold no word have no shingles and no links. Rows that share a doc_id count as one document with several texts: they get the
    sum of the texts' shingles. Those without one get 0 and a null component. Other columns than doc_id and text are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null and text is not null")
    sets = stored(docs.mapInArrow(_described(words), "doc long, id long, size long"), "sets")
    of_doc = stored(sets.groupBy("doc").agg(F.sum("size").alias("size"), F.min("id").alias("id"), F.max("id").alias("last")), "documents")
    several = sets.join(of_doc.where("id < last").select("doc", F.col("id").alias("first")), "doc").select("first", "id")
    parts = stored(connected_components(linked_sets(docs, words, percent).union(several)), "components")

    placed = of_doc.join(parts, "id", "left").select("doc", "size", F.coalesce("component", "id").alias("part"))
    first = placed.groupBy("part").agg(F.min("doc").alias("component"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = placed.join(first, "part", "left").select("doc", "size", "component")
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    return ids.join(known, ids.doc_id == known.doc, "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: sets of 5-word shingles, Jaccard similarity 0.75 or more."""
    return near_duplicates(table(spark, root, "documents"))
