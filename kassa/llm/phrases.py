"""Phrases whose words occur together more often than apart, counted in quotient filters.

The corpus is cut into shards. A shard counts its n-grams in a counting quotient filter: an n-gram is packed into one number
from the ids of its parts, the number is permuted by an invertible map, its leading bits (the quotient) say in which slot it
lies, and only the other bits (the remainder, in full) are stored with the count. Nothing is lost, so every count is exact, and
sorted filters of several shards merge into one.

Longer n-grams are built from shorter ones. Words that are frequent in their language get ids, then pairs of such words are
counted and the frequent ones get ids, then triples as a pair and a word. A triple cannot be frequent unless its pairs are, so nothing that counts
is left out and the filters stay small. After each merge, every shard gets the ids of its own n-grams back; no dictionary
is ever sent to all workers, and a phrase that every document repeats is one entry a shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.alignment import packed, unpacked
from kassa.llm.tables import rows, stored, table
from kassa.llm.words import LOWER, span_hashes

SHARD = 1 << 23  # bytes of text after which a shard is closed
HELD = 1 << 21  # entries of filters that a task holds before it merges them
ODD = 0x9E3779B97F4A7C15
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))  # between pieces
BLANKS = BREAKS | np.isin(np.arange(256), list(b" \t"))  # between words

SHARDS = pa.schema([("lang", pa.string()), ("shard", pa.int64()), ("part", pa.int32()), ("data", pa.binary()), ("words", pa.binary()), ("n", pa.int64())])
NUMBERED = pa.schema([("lang", pa.string()), ("shard", pa.int64()), ("part", pa.int32()), ("data", pa.binary()), ("id", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("word", pa.string())])
SHARDS_SQL = "lang string, shard long, part int, data binary, words binary, n long"
NUMBERED_SQL = "lang string, shard long, part int, data binary, id long, key long, n long, word string"


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """An invertible map of the numbers below 2**bits that spreads neighbours."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = keys.astype(np.uint64) * np.uint64(ODD) & mask
    keys = (keys ^ keys >> half) * np.uint64(ODD) & mask
    return keys.astype(np.int64)


def restored(keys: np.ndarray, bits: int) -> np.ndarray:
    mask, half, back = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2), np.uint64(pow(ODD, -1, 1 << 64))
    keys = keys.astype(np.uint64) * back & mask
    return ((keys ^ keys >> half) * back & mask).astype(np.int64)


def quotient_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """Sorted distinct permuted keys below 2**bits: entries per quotient, remainders and counts."""
    rest = bits - min(bits, len(keys).bit_length())
    slots = np.bincount(keys >> rest, minlength=1) if len(keys) else keys
    return packed(np.array([rest]), slots, keys & (1 << rest) - 1, counts)


def entries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a filter."""
    (rest,), slots, remainders, counts = unpacked(data)
    return np.repeat(np.arange(len(slots)), slots) << rest | remainders, counts


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted filters as one. The stable sort merges sorted stretches."""
    keys, counts = (np.concatenate(x) for x in zip(*filters, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def parts_of(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Edges that cut sorted permuted keys into parts of equal ranges."""
    return np.searchsorted(keys, [-(-(p << bits) // parts) for p in range(parts)] + [(1 << bits) - 1], "left") + np.append(np.zeros(parts, int), len(keys) and keys[-1] == (1 << bits) - 1)


def _batch(out: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)


def _shards(parts: int):
    """Texts to shards: for each language its words in order (part -1), and by part of the hashes the distinct words with counts."""
    def written(shard: int, texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, held in texts.items():
            data = LOWER[np.frombuffer(b"\n".join(held), np.uint8)]
            edges = np.flatnonzero(np.diff(BLANKS[data], prepend=True, append=True))
            starts, ends = edges[0::2], edges[1::2]
            piece = np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
            hashes, first, order, counts = np.unique((span_hashes(data, starts, ends) >> np.uint64(1)).astype(np.int64), return_index=True, return_inverse=True, return_counts=True)
            out = [(lang, shard, -1, packed(order, np.append(piece[1:] == piece[:-1], [False] * (len(piece) > 0))), None, len(starts))]
            whole, edges = data.tobytes(), parts_of(hashes, 63, parts)
            for part, (low, high) in enumerate(zip(edges, edges[1:])):
                if low < high:
                    words = b"\n".join([whole[a:b] for a, b in zip(starts[first[low:high]].tolist(), ends[first[low:high]].tolist(), strict=True)])
                    out.append((lang, shard, part, quotient_filter(hashes[low:high], counts[low:high], 63), zstandard.compress(words, 1), None))
            yield _batch(out, SHARDS)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size, shard = defaultdict(list), 0, TaskContext.get().partitionId() << 32
        for batch in source:
            for lang, text in rows(batch):
                texts[lang].append(text.encode("utf-8", "surrogatepass"))
                size += len(texts[lang][-1])
                if size > SHARD:
                    yield from written(shard, texts)
                    texts, size, shard = defaultdict(list), 0, shard + 1
        yield from written(shard, texts)
    return run


def _numbered(parts: int, least: int, bits: int):
    """Rows (lang, shard, part, data, words, again) sorted by lang, part and again: filters first to be merged, then to get ids.

    Returns the ids of each filter's entries, 0 for those that fewer than ``least`` occurrences have in all, and a row for each
    entry that has an id. Ids start from 1 and are distinct within a language.
    """
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, total, names = None, [], None, {}

        def closed():
            keys, counts = merged(held)
            often = counts >= least
            return keys[often], counts[often]

        def told():
            keys, counts = total if total else closed()
            ids = np.arange(len(keys)) * parts + group[1] + 1
            for at in range(0, len(keys), 4096):
                some = slice(at, at + 4096)
                named = [names[i].decode("utf-8", "surrogatepass") for i in range(*some.indices(len(keys)))] if names else [None] * len(keys[some])
                fixed = [[group[0]] * len(named), *[[None] * len(named)] * 3]
                yield _batch(list(zip(*fixed, ids[some].tolist(), restored(keys[some], bits).tolist(), counts[some].tolist(), named, strict=True)), NUMBERED)

        for batch in source:
            out = []
            for lang, shard, part, data, words, again in rows(batch):
                if (lang, part) != group:
                    if group:
                        yield from told()
                    group, held, total, names = (lang, part), [], None, {}
                keys, counts = entries(data)
                if not again:
                    held.append((keys, counts))
                    if sum(len(x) for x, _ in held) > HELD and len(held) > 1:
                        held = [merged(held)]
                    continue
                if total is None:
                    total, held = closed(), []
                at = np.searchsorted(total[0], keys)
                at[at == len(total[0])] = 0
                often = total[0][at] == keys if len(total[0]) else np.zeros(len(keys), bool)
                if words is not None:
                    known = zstandard.decompress(words).split(b"\n")
                    for k, i in zip(np.flatnonzero(often).tolist(), at[often].tolist(), strict=True):
                        if names.setdefault(i, known[k]) != known[k]:
                            raise ValueError(f"two words have the same hash: {names[i]!r}, {known[k]!r}")
                out.append((lang, shard, part, packed(np.where(often, at * parts + part + 1, 0)), None, None, None, None))
            if out:
                yield _batch(out, NUMBERED)
        if group:
            yield from told()
    return run


def broken(words: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Ids of words with a single 0 wherever a phrase cannot go on: at the end of a piece, or at words without an id."""
    out = np.stack([words, np.where(follows > 0, -1, 0)], 1).ravel()
    out = out[out >= 0]
    return out[(out > 0) | (np.concatenate([[0], out[:-1]]) > 0)]


def pairs_among(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a pair of words starts, and the pairs as permuted keys."""
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    return at, permuted(words[at] << bits | words[at + 1], 2 * bits)


def _longer(parts: int, word_bits: int, pair_bits: int):
    """Rows (lang, shard, part, data) sorted so, a shard's sequence (part -1) before the ids that it got back, to longer n-grams.

    Without ``pair_bits`` the ids are those of words, and pairs are counted, else triples.
    """
    bits = (pair_bits or word_bits) + word_bits

    def counted(lang, shard, sequence, ids):
        ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
        if pair_bits:
            words, pairs = sequence[0], np.zeros(len(sequence[0]) + 1, np.int64)
            at, keys = pairs_among(words, word_bits)
            pairs[at] = ids[np.unique(keys, return_inverse=True)[1]]
            at = np.flatnonzero((pairs[:-1] > 0) & (pairs[1:] > 0))
            keys, out = permuted(pairs[at] << word_bits | words[at + 2], bits), []
        else:
            words = broken(ids[sequence[0]], sequence[1])
            keys, out = pairs_among(words, word_bits)[1], [(lang, shard, -1, packed(words), None, None)]
        keys, counts = np.unique(keys, return_counts=True)
        edges = parts_of(keys, bits, parts)
        out += [(lang, shard, part, quotient_filter(keys[low:high], counts[low:high], bits), None, None) for part, (low, high) in enumerate(zip(edges, edges[1:])) if low < high]
        if out:
            yield _batch(out, SHARDS)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequence, ids = None, None, []
        for batch in source:
            for lang, shard, part, data in rows(batch):
                if part < 0:
                    if group:
                        yield from counted(*group, sequence, ids)
                    group, sequence, ids = (lang, shard), unpacked(data), []
                else:
                    ids.append(unpacked(data)[0])
        if group:
            yield from counted(*group, sequence, ids)
    return run


def frequent_ngrams(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Per language: all words (lang, total), then the words (id, word, n), pairs (id, first, second, n) and triples (pair, third, n)
    that occur ``least`` times or more. Pairs and triples lie within a piece between punctuation marks."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    shards = stored(texts.mapInArrow(_shards(parts), SHARDS_SQL), "shards")
    totals = shards.where("part < 0").groupBy("lang").agg(F.sum("n").alias("total"))

    def numbered(shards: DataFrame, bits: int, returned: bool) -> tuple[DataFrame, int]:
        passes = F.explode(F.array(F.lit(False), F.lit(True)) if returned else F.array(F.lit(False)))
        filters = shards.where("part >= 0").select("lang", "shard", "part", "data", "words", passes.alias("again")).withColumn("words", F.expr("if(again, words, null)"))
        found = stored(filters.repartition("lang", "part").sortWithinPartitions("lang", "part", "again").mapInArrow(_numbered(parts, least, bits), NUMBERED_SQL), "numbered")
        return found, int(found.agg(F.max("id")).first()[0] or 1).bit_length()

    def longer(shards: DataFrame, ids: DataFrame, *bits: int) -> DataFrame:
        columns = ["lang", "shard", "part", "data"]
        both = shards.where("part < 0").select(columns).union(ids.where("id is null").select(columns))
        return stored(both.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "part").mapInArrow(_longer(parts, *bits), SHARDS_SQL), "shards")

    words, word_bits = numbered(shards, 63, True)
    in_pairs = longer(shards, words, word_bits, 0)
    pairs, pair_bits = numbered(in_pairs, 2 * word_bits, True)
    triples, _ = numbered(longer(in_pairs, pairs, word_bits, pair_bits), pair_bits + word_bits, False)
    high, low = F.shiftright("key", word_bits), F.col("key").bitwiseAND((1 << word_bits) - 1)
    return (totals, words.where("id is not null").select("lang", "id", "word", "n"),
            pairs.where("id is not null").select("lang", "id", high.alias("first"), low.alias("second"), "n"),
            triples.where("id is not null").select("lang", high.alias("pair"), low.alias("third"), "n"))


def collocations(documents: DataFrame, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how much more often they occur than their parts let expect.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); A-Z are lower-cased, phrases do not cross punctuation or line ends, and
    null or empty texts add nothing. A phrase with ``a`` >= ``least`` occurrences, cut into two parts with ``l`` and ``r``, scores a * a / (l * r) in
    millionths, at its worst cut. A pair goes if a frequent triple around it has ``inside`` per cent of its occurrences or more.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Repeated rows count as often as they stand
    there, and other columns are ignored.
    """
    totals, words, pairs, triples = frequent_ngrams(documents, least)

    def score(l: str, r: str):
        a, l, r = (f"cast({x} as decimal(15,0))" for x in ("a", l, r))
        return F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")

    first, second = (words.toDF("lang", end, f"{end}_word", f"{end}_n") for end in ("first", "second"))
    two = stored(pairs.withColumnRenamed("n", "a").join(first, ["lang", "first"]).join(second, ["lang", "second"]).select(
        "lang", "id", "first", "second", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "second_word", "a", "first_n", "second_n"), "pairs")
    start = two.select("lang", F.col("id").alias("pair"), "second", F.col("phrase").alias("start"), F.col("a").alias("start_n"), "first_n")
    end = two.select("lang", F.col("id").alias("end_pair"), F.col("first").alias("second"), F.col("second").alias("third"), "second_word", F.col("a").alias("end_n"), "second_n")
    three = stored(triples.withColumnRenamed("n", "a").join(start, ["lang", "pair"]).join(end, ["lang", "second", "third"])
                   .withColumn("one", score("first_n", "end_n")).withColumn("other", score("start_n", "second_n")), "triples")
    around = three.select("lang", F.explode(F.array("pair", "end_pair")).alias("id"), "a").groupBy("lang", "id").agg(F.max("a").alias("around"))
    alone = two.join(around, ["lang", "id"], "left").where(f"around is null or 100 * around < {inside} * a")
    found = alone.select("lang", "phrase", "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"), score("first_n", "second_n").alias("score")).union(three.select(
        "lang", F.concat_ws(" ", "start", "second_word"), "a", F.expr("if(one <= other, first_n, start_n)"), F.expr("if(one <= other, end_n, second_n)"), F.least("one", "other")))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(best)  # no language is sorted by one task
    ahead = found.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(table(spark, root, "documents"))
