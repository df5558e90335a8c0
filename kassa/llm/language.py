"""Language identification by compression.

For each language, some labelled text becomes a zstandard raw-content dictionary. A text is compressed with every
dictionary, and the one that makes it smallest names its language: words and endings that the dictionary holds cost
almost nothing. When the runner-up is nearly as small, the margin is too narrow and the answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import batches, rows, table

SAMPLE = 200  # labelled texts that each dictionary is made from
EXCERPT = 1000  # characters taken from each
PIECE = 2000  # characters compressed at a time, so that a long text leans on the dictionary to its end
NARROW = 0.02  # least share by which the best must beat the runner-up
LEVEL = 6
LETTER = regex.compile(r"\p{L}")


def dictionaries(labelled: DataFrame, sample: int = SAMPLE, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """A dictionary for each value of ``lang`` in ``labelled`` (text, lang).

    Each is made of excerpts of ``sample`` texts, those whose hashes are lowest, so the choice depends neither on order
    nor on partitions. That bounds what reaches the driver: some 200 kB a language. The commonest language comes first.
    Nulls and texts without letters are ignored.
    """
    usable = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    usable = usable.select("lang", F.xxhash64("text").alias("at"), "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"), F.count_distinct("at").alias("texts")).orderBy(F.desc("rows"), "lang").collect()
    # a share of each language's hashes that holds the sample twice over, however many copies there are, then the lowest of them
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, (2 * sample + 50) / r["texts"]))])
    likely = usable.where((F.col("at") / 2.0**64 + 0.5) <= share[F.col("lang")]) if sizes else usable
    chosen: dict[str, dict[int, str]] = {r["lang"]: {} for r in sizes}
    for r in likely.select("lang", "at", F.substring("text", 1, excerpt).alias("text")).distinct().toLocalIterator():
        chosen[r["lang"]][r["at"]] = r["text"]
    return {lang: "\n".join(texts[at] for at in sorted(texts)[:sample]).lower().encode() for lang, texts in chosen.items()}


class Classifier:
    def __init__(self, contents: dict[str, bytes], level: int = LEVEL):
        self.coders = {}
        for lang, content in contents.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level)
            self.coders[lang] = zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_dict_id=False)

    def sizes(self, text: str) -> dict[str, int]:
        pieces = [text[at : at + PIECE].lower().encode("utf-8", "surrogatepass") for at in range(0, len(text), PIECE)]
        return {lang: sum(len(coder.compress(piece)) for piece in pieces) for lang, coder in self.coders.items()}

    def classify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and by what share its size beats the next (0 to 1); ``und`` without any letter.

        Of languages that do equally well, as with a word or two, the one whose dictionary came first is taken.
        """
        if not text or not self.coders or not LETTER.search(text):
            return "und", 0.0
        (lang, best), *others = sorted(self.sizes(text).items(), key=itemgetter(1))
        return lang, 1 - best / others[0][1] if others else 1.0


def identified(documents: DataFrame, contents: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """The language of every row of ``documents`` (doc_id, text), judged by its whole text.

    ``lang_pred`` is the likeliest language, ``score`` the share by which it wins, and ``accepted`` tells whether that is
    at least ``narrow``. A text that is null or has no letter is ``und`` with score 0. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(contents)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)

        def records():
            for batch in source:
                for doc, text in rows(batch):
                    lang, score = model.classify(text)
                    yield doc, lang, score, score >= narrow and lang != "und"
        yield from batches(schema, records())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the last third."""
    documents = table(spark, root, "documents")
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identified(documents, dictionaries(documents.where(~third)))
    return found.select("doc_id", third.alias("held_out"), "lang_pred", "score", "accepted")
