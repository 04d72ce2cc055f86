"""From raw documents to a deduplicated, mixed and encoded training corpus.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps; its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, exact_dedup, language, mixing, ngram_join, queries
from starmart.session import checkpoint_root
from starmart.sources import read_table

# Texts whose words speak less clearly than this for any one language go.
LEAST_CERTAIN = 0.4
# What the stages read; other columns pass them by under names that no stage uses.
READ = ("doc_id", "text", "lang", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_others(stage: Stage) -> Stage:
    """A stage that returns the columns it was given, whatever their names."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        apart = {name: f"_other{i}" for i, name in enumerate(docs.columns) if name not in READ}
        kept = stage(spark, docs.withColumnsRenamed(apart), base_dir)
        return kept.withColumnsRenamed({new: name for name, new in apart.items()}).select(*docs.columns)

    return run


@passing_others
def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a clear language; fill in the language where it was missing.

    Where no document names its language there is nothing to learn from: all texts with letters stay.
    """
    field = language.train(language.labelled_sample(docs, F.col("lang"), queries.LANGUAGE_SAMPLE))
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = docs.withColumnRenamed("lang", "_lang")
    told = language.identify(named, field, *[c for c in named.columns if c != "doc_id"])
    return (told.where(F.col("score") >= LEAST_CERTAIN).withColumn("lang", F.coalesce("_lang", "lang_pred")).select(*docs.columns))


@passing_others
def no_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of all texts that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


@passing_others
def no_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: 80 percent of their five-word shingles in common."""
    return ngram_join.one_of_each(docs)


@passing_others
def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Trim sources that are over-represented, down to nine tenths of all tokens; nothing is repeated."""
    levels = {"domain": queries.domain(), "language": F.col("lang"), "source": F.col("source")}
    chosen = mixing.mix(docs, levels, queries.MIX_WEIGHTS, budget_share=0.9, max_epochs=1)
    return chosen.where("mix_copies > 0").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, with the digest of the text they decode to."""
    tokens = byte_bpe.read_ranks(spark, queries.ranks_path(None))
    coded = byte_bpe.encode(docs, tokens, check=True)
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", no_copies),
    ("near-duplicate removal", no_near_copies),
    ("source mixing", mixed),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stages' results lie in the session's checkpoint folder."""
    checkpoint_root(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
