"""From raw documents to token ids: the stages of preparing a training corpus, each a Spark job.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes the result of each stage to the
cluster's shared folder and starts the next from there. All stages but the last return the columns of ``documents``.
Rows with a null doc_id pass the filters that need an id to tell rows apart; rows that share an id count by themselves in the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.byte_pairs import encoded
from kassa.llm.mixing import source_mix
from kassa.llm.near_duplicates import near_duplicates
from kassa.llm.perplexity_filter import quality
from kassa.llm.surrogates import with_surrogates
from kassa.llm.tables import stored, table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = quality(docs).where("not kept").select(F.col("doc_id").alias("rejected"))
    return docs.join(rejected, docs.doc_id == rejected.rejected, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, docs.doc_id == copies.copy, "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets; n_chars follows the new text."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    new = with_surrogates(docs.select("text", others), spark.conf.get("kassa.surrogates.key", "not a secret"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return new.select(*[changed.get(c, F.col(f"others.`{c}`")) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights: a document that is taken twice comes twice, one not taken goes."""
    whole = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    taken = source_mix(whole.select("document.doc_id", "document.text", "document.source", "row"), row="row").where("taken > 0")
    laps = F.explode(F.sequence(F.lit(1), F.expr("cast(taken / size as int)")))
    return whole.join(taken.select("row", laps), "row").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests to check them by."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
