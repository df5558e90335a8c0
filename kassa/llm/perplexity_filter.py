"""Quality rules: plain counts per document, and a band of perplexity for each language.

A modified Kneser-Ney model over bytes tells how well the corpus predicts a document. Text unlike ordinary prose
(markup debris, tables, keyboard noise) has a high perplexity, text that repeats stock phrases a low one. Both are
judged against the other documents of the same language.

Spark counts the n-grams of every document that is not full of symbols, so that debris stays unexpected however
common it is, and smooths the counts level by level. Every counted n-gram stays in the model. Bytes keep their number small:
natural text uses some hundred thousand of them. The model lies in the shared folder as sorted arrays of packed n-grams. Workers read it there; it never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, new_path, rows, stored, table
from kassa.llm.words import GAP, WHITESPACE, as_bytes, span_hashes, windows, word_bounds

ORDER = 5  # bytes of an n-gram; up to 7 fit a packed one
HELD = 1 << 21  # distinct n-grams that a task counts before it passes them on
WIDTH = 8.0  # half width of a language's band, in distances between its median and its quartiles
LEAST_SPREAD = 0.02  # such a distance is at least this, in log-perplexity, however alike the documents are
SYMBOL_SHARE = 0.1  # symbols per word, beyond which the model does not learn from a text
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def packed_ngrams(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte, as an integer; the text follows on empty lines."""
    data = np.concatenate([np.full(order - 1, 10, np.uint8), data]).astype(np.int64)
    out = np.zeros(len(data) - order + 1, np.int64)
    for k in range(order):
        out = out << 8 | data[k : k + len(out)]
    return out


def _counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams, merged within a task so that few rows are shuffled."""
    schema = pa.schema([("ngram", pa.int64()), ("n", pa.int64())])
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    held: list[np.ndarray] = []

    def merged():
        new, n = np.unique(np.concatenate(held), return_counts=True) if held else (keys[:0], counts[:0])
        both, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)

    size = 0
    for batch in source:
        for (text,) in rows(batch):
            data = as_bytes(text)
            if 0 < len(data) and SYMBOLS[data].sum() <= SYMBOL_SHARE * len(word_bounds(data)[0]):
                held.append(packed_ngrams(data))
                size += len(held[-1])
                if size > 1 << 20:
                    keys, counts = merged()
                    held, size = [], 0
                    if len(keys) > HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], schema=schema)
                        keys, counts = keys[:0], counts[:0]
    keys, counts = merged()
    for at in range(0, len(keys), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + (1 << 16)]), pa.array(counts[at : at + (1 << 16)])], schema=schema)


class KneserNey:
    """Interpolated modified Kneser-Ney estimates of byte n-grams, looked up in sorted arrays.

    A level, from single bytes up, has its n-grams and their log-probabilities, then its contexts and the logarithms of what
    they leave to the next lower level.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last byte of each n-gram after the bytes before it."""
        out = np.zeros(len(ngrams))
        left = np.arange(len(ngrams))
        for k, (keys, known, contexts, rest) in reversed(list(enumerate(self.levels))):
            at = np.minimum(np.searchsorted(keys, ngrams), len(keys) - 1)
            hit = keys[at] == ngrams
            out[left[hit]] += known[at[hit]]
            left, ngrams = left[~hit], ngrams[~hit]
            if not len(left):
                return out
            at = np.minimum(np.searchsorted(contexts, ngrams >> 8), len(contexts) - 1)
            out[left] += np.where(contexts[at] == ngrams >> 8, rest[at], 0)
            ngrams = ngrams & ((1 << 8 * k) - 1)
        out[left] -= np.log(256)
        return out


def discounts(seen: dict[int, int]) -> list[float]:
    """What is taken from n-grams counted once, twice and more often, by how many were counted one to four times."""
    n1, n2, n3, n4 = (max(1, seen.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1, 0.2, 0.3], [0.9, 1.8, 2.7]).tolist()


def train(texts: DataFrame, order: int = ORDER) -> str | None:
    """Write a model of the column ``text`` over all rows. Returns its path, or None if there is nothing to learn from."""
    def last(k: int, key: str = "key"):
        return F.col(key).bitwiseAND((1 << 8 * k) - 1)

    counts = stored(texts.select("text").mapInArrow(_counted, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")), "ngrams")
    # a shorter n-gram counts the different bytes that precede it
    shorter = counts.select(F.explode(F.array(*[F.struct(F.lit(k).alias("level"), last(k + 1, "ngram").alias("longer")) for k in range(1, order)])).alias("x")).select("x.*").distinct()
    below = F.expr("longer & (shiftleft(1L, 8 * level) - 1)")
    every = stored(counts.select(F.lit(order).alias("level"), F.col("ngram").alias("key"), "n").union(
        shorter.groupBy("level", below.alias("key")).agg(F.count("*").alias("n"))), "levels")
    seen: dict[int, dict[int, int]] = {}
    for row in every.where("n <= 4").groupBy("level", "n").count().collect():
        seen.setdefault(row["level"], {})[row["n"]] = row["count"]
    if every.isEmpty():
        return None

    lower, parts = None, []
    for k in range(1, order + 1):
        taken = F.element_at(F.array(*map(F.lit, discounts(seen.get(k, {})))), F.least("n", F.lit(3)).cast("int"))
        level = every.where(F.col("level") == k).select("key", "n", taken.alias("taken"), F.shiftright("key", 8).alias("context"), last(k - 1).alias("rest_key"))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("rest"))
        level = level.join(contexts, "context")
        level = level.withColumn("shorter", F.lit(1 / 256)) if lower is None else level.join(lower, "rest_key")
        lower = stored(level.select("key", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("rest") * F.col("shorter")).alias("p")), "level")
        parts += [lower.select(F.lit(2 * k).alias("part"), "key", F.log("p").alias("value")),
                  contexts.select(F.lit(2 * k + 1), "context", F.log("rest"))]
        lower = lower.select(F.col("key").alias("rest_key"), F.col("p").alias("shorter"))
    path = new_path(texts.sparkSession, "model")
    reduce(DataFrame.union, parts).repartitionByRange("part", "key").sortWithinPartitions("part", "key").write.parquet(path)
    return path


@lru_cache(1)
def read_model(path: str) -> KneserNey:
    """A model from the shared folder, which may be any file system that pyarrow reads. Its files are sorted as a whole."""
    system, folder = FileSystem.from_uri(path)
    held = parquet.read_table(folder, filesystem=system)
    part, key, value = (held.column(name).to_numpy() for name in ("part", "key", "value"))
    edges = np.searchsorted(part, np.arange(2, part[-1] + 2))
    arrays = [(key[low:high], value[low:high]) for low, high in zip(edges, edges[1:])]
    return KneserNey([(*ngrams, *contexts) for ngrams, contexts in zip(arrays[::2], arrays[1::2], strict=True)])


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated runs of three words."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    seen: set[str] = set()
    repeated = 0
    for line in (text or "").split("\n"):
        if line.strip(WHITESPACE.decode()):
            repeated += line in seen
            seen.add(line)
    again = np.zeros(len(starts), bool)
    if len(starts) > 3:
        runs = windows(span_hashes(data, starts, ends), 3)
        order = np.argsort(runs)
        same = np.diff(runs[order]) == 0
        twice = np.zeros(len(runs), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for k in range(3):
            again[k : k + len(runs)] |= twice
    chars = int(((data & 0xC0) != 0x80).sum() - GAP[data].sum())
    return len(starts), chars, int(SYMBOLS[data].sum()), repeated, int(again.sum())


def scored(documents: DataFrame, path: str | None) -> DataFrame:
    """For each row its counts and ``log_perplexity`` per byte under the model at ``path``, null for an empty text."""
    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"]
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.float64()]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = read_model(path) if path else None

        def records():
            for batch in source:
                for doc, lang, text in rows(batch):
                    if text and model:
                        ngrams, n = np.unique(packed_ngrams(as_bytes(text)), return_counts=True)
                        yield doc, lang, *text_counts(text), float(-(model.log_probabilities(ngrams) @ n) / n.sum())
                    else:
                        yield doc, lang, *text_counts(text), None
        yield from batches(pa.schema(list(zip(names, kinds, strict=True))), records())

    return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        run, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double")


def quality(documents: DataFrame, width: float = WIDTH) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three words. ``kept``: passes that,
    and its perplexity lies within the band of its language, ``low_perplexity`` to ``high_perplexity``. A band is centred
    on the median of the language's documents that pass the base rules and reaches ``width`` quartile distances to each
    side. Rows without a language form one of their own. Null and empty texts fail, and so does everything if all texts are full of symbols. Other columns are ignored.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    scores = stored(scored(documents, train(documents)).withColumn("base_failed", failed), "scores")
    quartiles = scores.where("not base_failed").groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("log_perplexity", F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("q"))
    floor = F.lit(LEAST_SPREAD)
    bands = quartiles.select(
        "of",
        F.exp(F.col("q")[1] - width * F.greatest(F.col("q")[1] - F.col("q")[0], floor)).alias("low_perplexity"),
        F.exp(F.col("q")[1] + width * F.greatest(F.col("q")[2] - F.col("q")[1], floor)).alias("high_perplexity"))
    return scores.join(bands, scores.lang.eqNullSafe(bands.of), "left").withColumn("perplexity", F.exp("log_perplexity")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(~F.col("base_failed") & F.col("perplexity").between(F.col("low_perplexity"), F.col("high_perplexity")), F.lit(False)).alias("kept"),
        "lang", "perplexity", "low_perplexity", "high_perplexity")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document, with the counts and the perplexity that it rests on."""
    return quality(table(spark, root, "documents"))
