"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into equal parts with few edges between them, and a small network learns which
part a vector belongs to, and which parts hold its neighbours. Every vector is then filed under its most probable part. A
query looks into as many of its most probable parts as hold, by held-out vectors of the sample, the wanted share of true neighbours,
and is compared exactly with all vectors filed there. Where vectors form clusters, that is a few parts. Where they are
spread evenly in many dimensions, it is most of them.

Equal vectors are one point with its smallest ids, so a vector that fills a third of the table costs no more than any other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import stored, table

SAMPLE = 8192  # distinct vectors, about, that the parts are learned from
PARTS = 64  # at most
LEAST_OF_PART = 128  # vectors of the sample in a part, at least
GRAPH = 10  # neighbours of a vector in the graph
RECALL = 0.95  # share of the neighbours of held-out vectors that lie in the parts looked into
HIDDEN, EPOCHS = 128, 30
QUERIES_HELD, POINTS_MET = 4096, 1 << 18  # queries that a task holds at most, about, and points that it compares them with
SCORES = 1 << 22  # scores computed at a time
SLACK = 1e-9  # more than the rounding of a matrix product


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors. Scaling by a power of two first keeps squares in range and changes no digit."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])
    return scaled / np.sqrt((scaled * scaled).sum(1))[:, None]


def cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row, in double precision. Equal rows give equal results wherever they stand."""
    one, other = (np.ldexp(x, -np.frexp(np.abs(x).max(1))[1][:, None]) for x in (one, other))
    return (one * other).sum(1) / (np.sqrt((one * one).sum(1)) * np.sqrt((other * other).sum(1)))


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """For each row the k other rows with the largest cosine."""
    out = []
    for at in range(0, len(points), 1024):
        near = points[at : at + 1024] @ points.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        out.append(np.argpartition(-near, k, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into equal parts, halving again and again.

    A half starts on one side of the plane across the main direction of its points. Then pairs of points change sides for
    as long as that leaves fewer edges cut.
    """
    label = np.zeros(len(points), np.int64)
    for _ in range(parts.bit_length() - 1):
        halved = np.empty_like(label)
        for old in range(label.max() + 1):
            members = np.flatnonzero(label == old)
            middle = points[members] - points[members].mean(0)
            across = middle @ np.linalg.eigh(middle.T @ middle)[1][:, -1]
            side = np.zeros(len(members), np.int64)
            side[np.argsort(across, kind="stable")[len(members) // 2 :]] = 1
            place = np.full(len(points), -1)
            place[members] = np.arange(len(members))
            a, b = np.repeat(np.arange(len(members)), graph.shape[1]), place[graph[members]].ravel()
            a, b = np.concatenate([a[b >= 0], b[b >= 0]]), np.concatenate([b[b >= 0], a[b >= 0]])
            best, least = side, np.inf
            while True:
                cut = side[a] != side[b]
                if cut.sum() >= least:
                    break
                best, least = side.copy(), cut.sum()
                gain = np.bincount(a, np.where(cut, 1, -1), len(members))
                left, right = (half[np.argsort(-gain[half], kind="stable")] for half in (np.flatnonzero(side == 0), np.flatnonzero(side == 1)))
                both = min(len(left), len(right))
                moves = int((gain[left[:both]] + gain[right[:both]] > 0).sum() + 1) // 2
                side[left[:moves]], side[right[:moves]] = 1, 0
            halved[members] = 2 * old + best
        label = halved
    return label


class Router:
    """A network of one hidden layer that gives the probability of each part for a vector's neighbours."""

    def __init__(self, points: np.ndarray, wanted: np.ndarray):
        rng = np.random.default_rng(1)
        width, parts = points.shape[1], wanted.shape[1]
        self.scale = width**0.5
        shapes = (width, HIDDEN), (HIDDEN,), (HIDDEN, parts), (parts,)
        self.weights = [rng.normal(0, s[0] ** -0.5, s) if len(s) > 1 else np.zeros(s) for s in shapes]
        means, squares = ([np.zeros(s) for s in shapes] for _ in range(2))
        step, steps = 0, EPOCHS * -(-len(points) // 256)
        for _ in range(EPOCHS if parts > 1 else 0):
            order = rng.permutation(len(points))
            for at in range(0, len(order), 256):
                x, y = points[order[at : at + 256]] * self.scale, wanted[order[at : at + 256]]
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (self.softmax(hidden @ self.weights[2] + self.weights[3]) - y) / len(x)
                back = error @ self.weights[2].T * (hidden > 0)
                step += 1
                for w, m, s, slope in zip(self.weights, means, squares, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope * slope - s)
                    w -= 0.002 * (1 - step / (steps + 1)) * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        w = self.weights
        return self.softmax(np.maximum(points * self.scale @ w[0] + w[1], 0) @ w[2] + w[3])


def before_each(probabilities: np.ndarray) -> np.ndarray:
    """For each part the probability of all parts that are more probable."""
    order = np.argsort(-probabilities, axis=1, kind="stable")
    sums = np.cumsum(np.take_along_axis(probabilities, order, 1), axis=1)
    out = np.empty_like(sums)
    np.put_along_axis(out, order, np.concatenate([np.zeros((len(sums), 1)), sums[:, :-1]], axis=1), 1)
    return out


def learned(sample: np.ndarray, k: int) -> tuple[Router, float]:
    """A router, and the probability up to which a query's parts are looked into. Does not depend on the order of the sample."""
    points = directions(sample[np.lexsort(sample.T)])
    held_out = np.arange(len(points)) % 8 == 7
    known = points[~held_out]
    parts = 1
    while parts < PARTS and 2 * parts * LEAST_OF_PART <= len(known):
        parts *= 2
    if parts == 1:
        return Router(points, np.ones((len(points), 1))), 1.0
    graph = neighbour_graph(known, GRAPH)
    label = balanced_parts(known, graph, parts)
    wanted = np.zeros((len(known), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(known)), GRAPH), label[graph].ravel()), 1)
    wanted[np.arange(len(known)), label] += 2
    router = Router(known, wanted / (GRAPH + 2))
    filed = router.probabilities(known).argmax(1)
    asked = points[held_out]
    near = np.argpartition(-(asked @ known.T), k, axis=1)[:, :k]
    reached = np.take_along_axis(before_each(router.probabilities(asked)), filed[near], 1)
    return router, float(np.quantile(reached, RECALL))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _learned(k: int):
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [matrix(batch.column(0)) for batch in source if batch.num_rows]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learned(np.concatenate(held), k))], pa.binary())], names=["model"])
    return run


def _routed(shared, asking: bool):
    """The parts (array<int>) that a vector is filed under, or that a query looks into."""
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router, upto = pickle.loads(shared.value)
        for batch in source:
            if not batch.num_rows:
                continue
            probabilities = router.probabilities(directions(matrix(batch.column(1))))
            chosen = before_each(probabilities) <= upto if asking else np.arange(probabilities.shape[1]) == probabilities.argmax(1)[:, None]
            offsets = np.concatenate([[0], np.cumsum(chosen.sum(1))]).astype(np.int32)
            parts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(chosen)[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=["ids", "embedding", "parts"])
    return run


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (query, id, score) the k best rows of each query, ties to the smaller id."""
    order = np.lexsort((found[1], -found[2], found[0]))
    found = [x[order] for x in found]
    starts = np.flatnonzero(np.concatenate([[True], found[0][1:] != found[0][:-1]])) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return [x[place < k] for x in found]


def _compared(k: int):
    """Rows (cell, is_point, ids, embedding) sorted by cell, queries first, to the k best ids of each query in the cell."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def meet(ids, queries, units, points, owners, found):
        """Compare all queries with some points, and keep the best ids of each."""
        for at in range(0, len(points), max(1, SCORES // len(queries))):
            some = points[at : at + max(1, SCORES // len(queries))]
            near = units @ directions(some).T
            # the query itself may be among the best
            least = np.partition(near, -k - 1, axis=1)[:, -k - 1] if near.shape[1] > k else np.full(len(near), -2.0)
            query, point = np.nonzero(near >= least[:, None] - SLACK)
            score = cosines(queries[query], some[point])
            counts = np.array([len(owners[at + p]) for p in point.tolist()], np.int64)
            every = np.concatenate([owners[at + p] for p in point.tolist()]).astype(np.int64)
            query, score = np.repeat(query, counts), np.repeat(score, counts)
            other = every != ids[query]
            found = _best([np.concatenate(x) for x in zip(found, (query[other], every[other], score[other]), strict=True)], k)
        return found

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        cell, asked, found = None, [], nothing

        def results():
            ids = np.concatenate([x for x, _ in asked]) if asked else nothing[0]
            return pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(found[1]), pa.array(found[2])], schema=schema)

        for batch in source:
            cells, is_point = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            edges = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]) | (is_point[1:] != is_point[:-1])])) if len(cells) else []
            for low, high in zip(edges, [*edges[1:], len(cells)]):
                if cells[low] != cell:
                    if len(found[0]):
                        yield results()
                    cell, asked, found = cells[low], [], nothing
                part = batch.slice(low, high - low)
                vectors = matrix(part.column(3))
                if not is_point[low]:
                    asked.append((part.column(2).flatten().to_numpy(), vectors))
                elif asked:
                    ids, queries = (np.concatenate(x) for x in zip(*asked, strict=True))
                    found = meet(ids, queries, directions(queries), vectors, part.column(2).to_pylist(), found)
        if len(found[0]):
            yield results()
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, embedding) with a direction, one for each id: of several vectors, the least counts."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` nearest vectors by cosine, as (query_id, rank, vec_id, score), itself left out.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller vec_id. Rows take no part if the id or vector
    is null, or the vector is zero, holds a null or non-finite component, or has another length than most of ``vectors``.
    Small tables are searched whole. In larger ones about ``RECALL`` of the neighbours are found.
    """
    spark = vectors.sparkSession
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(usable(vectors).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                    .groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")).select("ids", "embedding"), "points")
    widths = points.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = points.where(F.size("embedding") == widths.width)
    sample = points.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(min(1, SAMPLE / widths.n) * (1 << 30))).select("embedding")
    model = sample.repartition(1).mapInArrow(_learned(k), "model binary").first()
    shared = spark.sparkContext.broadcast(bytes(model.model) if model else pickle.dumps(learned(np.ones((1, widths.width)), k)))

    asked = usable(queries).where(F.size("embedding") == widths.width).select(F.array("vec_id").alias("ids"), "embedding")
    shares = -(-widths.n // (PARTS * POINTS_MET)), -(-queries.count() // QUERIES_HELD) or 1  # of points, of queries
    kinds = "ids array<long>, embedding array<{}>, parts array<int>".format(points.schema["embedding"].dataType.elementType.simpleString())
    sides = []
    for side, asking, own, others in ((asked, True, shares[1], shares[0]), (points, False, shares[0], shares[1])):
        mine, theirs = F.pmod(F.xxhash64("ids"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        routed = side.mapInArrow(_routed(shared, asking), kinds).withColumn("part", F.explode("parts")).withColumn("other", theirs)
        share = (F.col("other"), mine) if asking else (mine, F.col("other"))
        cell = (F.col("part") * shares[0] + share[0]) * shares[1] + share[1]
        sides.append(routed.select(cell.cast("long").alias("cell"), F.lit(not asking).alias("is_point"), "ids", "embedding"))
    met = sides[0].union(sides[1]).repartition("cell").sortWithinPartitions("cell", "is_point").mapInArrow(_compared(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
