"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side, with the word itself hidden. The logarithms of
those probabilities, summed over a document, score how well it fits the corpus: lists of unrelated words and text in an
unknown language score low.

Spark counts the words of all documents. The most frequent have an id of their own, all others share ids by hash.
The network is trained in two steps: first on a sample, to have a common start, then by every task on all documents of its
own, and the results are averaged by how much each has read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, rows, table
from kassa.llm.words import LOWER, as_bytes, span_hashes, word_bounds

SIDE = 32  # ids are numbered SIDE * SIDE; a word's first digit is predicted, then its second
OWN = 512  # words with an id of their own
WINDOW, WIDTH, HIDDEN, BATCH, RATE = 2, 16, 32, 1024, 0.003
START = 2000  # texts that the common start is learned from, before every document is read
NAMES = ["words", "w1", "b1", "w2", "b2", "firsts", "w3", "b3"]


def word_hashes(text: str | None) -> np.ndarray:
    data = LOWER[as_bytes(text)]
    return span_hashes(data, *word_bounds(data)).view(np.int64)


def frequent_words(documents: DataFrame, count: int = OWN) -> np.ndarray:
    """Sorted hashes of the most frequent words of all documents; ties go to the lower hash."""
    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, 1024):
                found, n = np.unique(np.concatenate([word_hashes(text) for (text,) in rows(batch.slice(at, 1024))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])
    words = documents.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["word"] for r in words.orderBy(F.desc("n"), "word").limit(count).collect()], np.int64))


def word_ids(text: str | None, frequent: np.ndarray) -> np.ndarray:
    """Ids of a text's words: 0 stands for what is beyond its ends."""
    hashes = word_hashes(text)
    ids = 1 + len(frequent) + (hashes.view(np.uint64) % np.uint64(SIDE * SIDE - 1 - len(frequent))).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        ids = np.where(frequent[at] == hashes, 1 + at, ids)
    return ids


def contexts(ids: np.ndarray) -> np.ndarray:
    """The ids around each word, without the word."""
    padded = np.concatenate([np.zeros(WINDOW, np.int64), ids, np.zeros(WINDOW, np.int64)])
    return np.stack([padded[k : k + len(ids)] for k in range(2 * WINDOW + 1) if k != WINDOW], 1)


class Network:
    """Embeddings, one hidden layer, and a softmax over first digits, then one over second digits given the first."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = [(SIDE * SIDE, WIDTH), (2 * WINDOW * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, SIDE), (SIDE,), (SIDE, HIDDEN), (HIDDEN, SIDE), (SIDE, SIDE)]
        self.weights = weights or {n: (rng.normal(0, 0.1, s) if n[0] != "b" else np.zeros(s)).astype(np.float32) for n, s in zip(NAMES, shapes, strict=True)}
        self.moments = {n: [np.zeros_like(w), np.zeros_like(w)] for n, w in self.weights.items()}
        self.steps = 0

    def forward(self, around: np.ndarray, ids: np.ndarray) -> tuple:
        w = self.weights
        x = w["words"][around].reshape(len(ids), -1)
        hidden = np.tanh(x @ w["w1"] + w["b1"])
        first, second = ids // SIDE, ids % SIDE
        one = hidden @ w["w2"] + w["b2"]
        mixed = hidden + w["firsts"][first]
        two = mixed @ w["w3"] + w["b3"][first]
        every = np.arange(len(ids))
        log = []
        for scores, wanted in ((one, first), (two, second)):
            scores -= scores.max(1, keepdims=True)
            chosen = scores[every, wanted]
            np.exp(scores, out=scores)
            total = scores.sum(1)
            scores /= total[:, None]
            log.append(chosen - np.log(total))
        return x, hidden, mixed, one, two, log[0] + log[1]

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Of each word of a text, given those around it."""
        around = contexts(ids)
        parts = [self.forward(around[at : at + 8192], ids[at : at + 8192])[-1] for at in range(0, len(ids), 8192)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def learn(self, around: np.ndarray, ids: np.ndarray) -> None:
        """One step of Adam on a batch."""
        w, every = self.weights, np.arange(len(ids))
        x, hidden, mixed, one, two, _ = self.forward(around, ids)
        first, second = ids // SIDE, ids % SIDE
        one[every, first] -= 1
        two[every, second] -= 1
        one, two = one / len(ids), two / len(ids)
        up = two @ w["w3"].T
        back = (up + one @ w["w2"].T) * (1 - hidden**2)
        slope = {"w1": x.T @ back, "b1": back.sum(0), "w2": hidden.T @ one, "b2": one.sum(0), "w3": mixed.T @ two}
        for name, at, rows_ in (("words", around.ravel(), (back @ w["w1"].T).reshape(-1, WIDTH)), ("firsts", first, up), ("b3", first, two)):
            size = w[name].shape
            slope[name] = np.bincount((at[:, None] * size[1] + np.arange(size[1])).ravel(), rows_.ravel(), size[0] * size[1]).reshape(size)
        self.steps += 1
        for name, g in slope.items():
            mean, square = self.moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w[name] -= (RATE * mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)

    def read(self, texts: Iterator[np.ndarray]) -> int:
        """Learn from ids of texts, in their order; returns the number of words."""
        held, size, total = [], 0, 0
        for ids in texts:
            held.append((contexts(ids), ids))
            size += len(ids)
            if size >= 16 * BATCH:
                total += self._read(held)
                held, size = [], 0
        return total + (self._read(held) if size else 0)

    def _read(self, held: list) -> int:
        around, ids = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.random.default_rng(self.steps).permutation(len(ids))
        for at in range(0, len(ids), BATCH):
            self.learn(around[order[at : at + BATCH]], ids[order[at : at + BATCH]])
        return len(ids)

    def packed(self) -> np.ndarray:
        return np.concatenate([self.weights[n].ravel() for n in NAMES])

    @classmethod
    def unpacked(cls, values: np.ndarray) -> Network:
        out, at = cls(), 0
        for name, w in out.weights.items():
            out.weights[name] = values[at : at + w.size].astype(np.float32).reshape(w.shape)
            at += w.size
        return out


def begun(documents: DataFrame, frequent: np.ndarray, start: int = START) -> Network:
    """A network that has read ``start`` whole texts, those with the lowest hashes. Copies of a text count once.

    Only texts below a limit, which leaves a few times ``start`` of them, are sent to the task that reads them.
    """
    texts = documents.select(F.xxhash64("text").alias("at"), "text").where("text is not null")
    share = min(1.0, 4 * start / max(1, texts.agg(F.approx_count_distinct("at")).first()[0]))
    low = texts.where(F.col("at") <= int(share * (2**64 - 1)) - 2**63) if share < 1 else texts

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network()
        if network.read(word_ids(text, frequent) for batch in source for (text,) in rows(batch)):
            yield pa.RecordBatch.from_arrays([pa.array([network.packed().tobytes()])], names=["weights"])

    found = low.dropDuplicates(["at"]).orderBy("at").limit(start).select("text").coalesce(1).mapInArrow(run, "weights binary").collect()
    return Network.unpacked(np.frombuffer(found[0]["weights"], np.float32)) if found else Network()


def train(documents: DataFrame, frequent: np.ndarray, start: int = START) -> Network:
    """A network that has read every document once.

    Tasks send in their weights, which are summed in two steps, so no task adds up more than a few hundred networks.
    """
    spark = documents.sparkSession
    first = begun(documents, frequent, start)
    shared = spark.sparkContext.broadcast((first.packed(), frequent))

    def trained(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value
        network = Network.unpacked(weights)
        words = network.read(word_ids(text, known) for batch in source for (text,) in rows(batch))
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([(network.packed() * np.float64(words)).tobytes()])], names=["n", "weights"])

    def summed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in source:
            for words, weights in rows(batch):
                total, n = total + np.frombuffer(weights), n + words
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], names=["n", "weights"])

    parts = documents.select("text").mapInArrow(trained, "n long, weights binary").withColumn("part", F.xxhash64("weights") % 64)
    parts = parts.repartition(64, "part").sortWithinPartitions("weights").select("n", "weights").mapInArrow(summed, "n long, weights binary")
    found = parts.orderBy("weights").collect()
    return Network.unpacked(sum(np.frombuffer(r["weights"]) for r in found) / sum(r["n"] for r in found)) if found else first


def scored(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) by a network trained on all of them.

    Returns doc_id, ``n_words``, ``log_likelihood`` (the sum over all words, 0 without any) and ``per_word``, its mean (null
    without any). Null texts count as empty. Other columns are ignored.
    """
    frequent = frequent_words(documents)
    shared = documents.sparkSession.sparkContext.broadcast((train(documents, frequent).packed(), frequent))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_likelihood", pa.float64()), ("per_word", pa.float64())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value
        network = Network.unpacked(weights)

        def records():
            for batch in source:
                for doc, text in rows(batch):
                    found = network.log_probabilities(word_ids(text, known))
                    total = float(found.sum(dtype=np.float64))
                    yield doc, len(found), total, total / len(found) if len(found) else None
        yield from batches(schema, records())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, log_likelihood double, per_word double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all documents."""
    return scored(table(spark, root, "documents"))
