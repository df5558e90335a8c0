"""Mixing overlapping sources to target weights, by minimum-cost flow.

Each document belongs to one or more sources. What matters for the quotas is only how many words each pattern of
membership holds, so documents are first summed by pattern. A small network then routes words from patterns to the
quotas of their sources. Each further repetition of a pattern costs more, so words are repeated only where nothing
fresh is left. Last, the documents of each pattern are laid out in a seeded order and fill the flows one after the
other, whole documents at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import batches, rows, stored, table

BINS = 4096  # steps in which a pattern's seeded order is summed up before it is sorted


def cheapest_flow(supply: list[int], members: list[list[int]], quotas: list[int], laps: int) -> list[dict[int, int]]:
    """Words that each pattern sends to each of its sources.

    Pattern p holds ``supply[p]`` words, which it can send up to ``laps`` times, each time at a higher cost. The flow fills
    as much of the quotas as can be filled, at the least total cost, by successive cheapest paths.
    """
    start, patterns, end = 0, len(supply), 1 + len(supply) + len(quotas)
    edges: list[list[int]] = []  # to, words left, cost; the edge back follows each
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def edge(a: int, b: int, words: int, cost: int) -> int:
        out[a].append(len(edges))
        out[b].append(len(edges) + 1)
        edges.extend(([b, words, cost], [a, 0, -cost]))
        return len(edges) - 2

    sent = []
    for p, words in enumerate(supply):
        for lap in range(laps):
            edge(start, 1 + p, words, lap * lap)
        sent.append({s: edge(1 + p, 1 + patterns + s, words * laps, 0) for s in members[p]})
    for s, quota in enumerate(quotas):
        edge(1 + patterns + s, end, quota, 0)
    potential = [0] * (end + 1)
    while True:
        cost, came, queue = {start: 0}, {}, [(0, start)]
        while queue:
            now, a = heapq.heappop(queue)
            if now > cost[a]:
                continue
            for e in out[a]:
                b, words, price = edges[e]
                then = now + price + potential[a] - potential[b]
                if words > 0 and then < cost.get(b, 1 << 60):
                    cost[b], came[b] = then, e
                    heapq.heappush(queue, (then, b))
        if end not in cost:
            return [{s: edges[e ^ 1][1] for s, e in found.items()} for found in sent]
        most = max(cost.values())
        potential = [potential[v] + cost.get(v, most) for v in range(end + 1)]
        path, v = [], end
        while v != start:
            path.append(came[v])
            v = edges[came[v] ^ 1][0]
        words = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= words
            edges[e ^ 1][1] += words


def routed(supply: list[int], members: list[list[int]], quotas: list[int], laps: int) -> list[dict[int, int]]:
    """As ``cheapest_flow``, which only gets the patterns that share a source with another or have several.

    All others have one way to go, so a corpus of a million separate sources costs no more than a look at each.
    """
    users = Counter(s for sources in members for s in sources)
    out = [{s: min(quotas[s], laps * words) for s in sources} for words, sources in zip(supply, members, strict=True)]
    tied = [p for p, sources in enumerate(members) if len(sources) > 1 or any(users[s] > 1 for s in sources)]
    names = sorted({s for p in tied for s in members[p]})
    place = {s: k for k, s in enumerate(names)}
    for p, flow in zip(tied, cheapest_flow([supply[p] for p in tied], [[place[s] for s in members[p]] for p in tied], [quotas[s] for s in names], laps), strict=True):
        out[p] = {names[k]: words for k, words in flow.items()}
    return out


def mixed(documents: DataFrame, quotas: dict[str | None, float], laps: int = 2, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Take documents (doc_id, size, sources: array of names) so that each source's words come near its quota.

    Returns doc_id, size, sources, ``takers`` (the source that each repetition of the document counts for) and ``taken``,
    the words taken. No document is taken more than ``laps`` times. The same rows and seed give the same mix in any order
    of rows or partitions, but for equal ids and sizes, which may change places. Null and empty ``sources`` take no part
    unless a quota is named for null, which stands for a null inside the array. Sizes of null or zero are never taken.
    Columns named in ``keep`` stay on their rows. The driver holds a few numbers for each pattern of sources.
    """
    docs = documents.select("doc_id", "size", "sources", *keep, F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))).alias("pattern"),
                            F.coalesce("size", F.lit(0)).cast("long").alias("words"), F.xxhash64("doc_id", F.lit(seed)).alias("order"))
    docs = docs.withColumn("bin", F.floor((F.col("order") / 2.0**64 + 0.5) * BINS).cast("int"))
    sums = stored(docs.groupBy("pattern", "bin").agg(F.sum("words").alias("words")), "bins")
    totals = sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()
    totals.sort(key=lambda r: [(s is None, s or "") for s in r["pattern"]])
    names = list(quotas)
    place = {name: k for k, name in enumerate(names)}
    members = [sorted(place[name] for name in r["pattern"] if name in place) for r in totals]
    flows = routed([r["words"] for r in totals], members, [round(quotas[n]) for n in names], laps)
    plan = []
    for r, flow in zip(totals, flows, strict=True):
        at = 0
        for k, words in flow.items():
            plan.append((r["pattern"], r["words"], names[k], at, at + words))
            at += words
    plan = documents.sparkSession.createDataFrame(plan, "pattern array<string>, total long, taker string, low long, high long")
    plan = plan.where("high > low").groupBy("pattern", "total").agg(F.collect_list(F.struct("taker", "low", "high")).alias("flows"))

    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bin")) - F.col("words")
    starts = sums.select("pattern", "bin", before.alias("start")).join(plan, "pattern")
    inside = F.sum("words").over(Window.partitionBy("pattern", "bin").orderBy("order", "doc_id", "words").rowsBetween(Window.unboundedPreceding, -1))
    placed = docs.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, ["pattern", "bin"], "left")
    # a document's middle, in the first lap and in each later one, falls into the flow that takes it
    middle = F.expr("start + inside + words / 2")
    takers = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(laps - 1)), lambda lap: F.transform(
        F.filter("flows", lambda f: (f["low"] <= middle + lap * F.col("total")) & (middle + lap * F.col("total") < f["high"])), lambda f: f["taker"])))
    takers = F.when(F.col("words") > 0, F.coalesce(takers, F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>"))
    return placed.select("doc_id", "size", "sources", *keep, takers.alias("takers")).withColumn("taken", F.coalesce(F.size("takers") * F.col("size"), F.lit(0)).cast("long"))


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources, in order of name with null last, weigh as ``weights`` says, over and over, and share ``share`` times all words.
    No target exceeds ``most`` times its source's words; what is cut off goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, free, out = share * sum(sizes.values()), set(names), {}
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * each > most * sizes[s]}
        if not full:
            return {s: out.get(s, weight[s] * each) for s in names}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return {s: out[s] for s in names}


def sized(documents: DataFrame, row: str | None = None) -> DataFrame:
    """doc_id, source, ``size`` in words and ``row`` (a column of whole numbers, or null) of every row of ``documents`` (doc_id, text, source)."""
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("size", pa.int64()), ("row", pa.int64())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield from batches(schema, ((doc, name, len((text or "").encode("utf-8", "surrogatepass").split()), number) for doc, name, text, number in rows(batch)))
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", (F.col(row) if row else F.lit(None)).cast("long").alias("row")).mapInArrow(
        run, "doc_id long, source string, size long, row long")


def source_mix(documents: DataFrame, seed: int = 0, row: str | None = None) -> DataFrame:
    """Mix ``documents`` (doc_id, text, source) to the default targets of their sources.

    Returns every row's doc_id, ``size``, ``source_size`` and ``target`` (its source's words and the words wanted of it) and
    ``taken``. A null source is one like any other; a null text has no words. The driver lists the sources. With ``row``, a column
    of whole numbers, each row keeps its number as ``row``, which tells apart rows that share an id.
    """
    docs = stored(sized(documents, row), "sizes")
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    known = docs.sparkSession.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()], "source string, source_size long, target double")
    taken = mixed(docs.select("doc_id", "size", F.array("source").alias("sources"), "row"), targets, seed=seed, keep=("row",))
    return taken.withColumn("source", F.col("sources")[0]).join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", *(["row"] if row else []))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix(table(spark, root, "documents"))
