"""Ready-made runs of the operators over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (byte_bpe, corpus_likelihood, exact_dedup, language, mixing, neighbours, ngram_join, packing, quality, secrets,
                          surrogates)
from starmart.sources import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_MODEL = "word_bpe_49k.json"
# Documents per language model and labelled documents per quality model, at most about.
LANGUAGE_SAMPLE, QUALITY_SAMPLE = 1_500, 20_000

# Target shares of the training mix; values that are not named weigh 1.
MIX_WEIGHTS = {
    "domain": {"note": 0.1, "article": 0.6, "book": 0.3},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def ranks_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def domain() -> Column:
    """The kind of a text by its length: ``note``, ``article`` or ``book``."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return F.when(size < 500, "note").when(size < 10_000, "article").otherwise("book")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix: each chosen document once per epoch in which it is read, with its place in that leaf."""
    docs = read_table(spark, base_dir, "documents")
    levels = {"domain": domain(), "language": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, MIX_WEIGHTS, budget_share=0.8, max_epochs=2)
    leaf = F.from_json("mix_leaf", "array<string>")
    return (mixed.where("mix_copies > 0")
            .select("doc_id", leaf[0].alias("domain"), leaf[1].alias("language"), leaf[2].alias("source"),
                    F.col("mix_tokens").alias("n_tokens"), F.explode(F.sequence(F.lit(1), "mix_copies")).alias("epoch"))
            .withColumn("place", mixing.place(F.col("epoch") - 1, F.col("doc_id"))))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three folds out of four."""
    docs = read_table(spark, base_dir, "documents")
    judge = quality.learn(docs.where(fold(4) != 2), read_table(spark, base_dir, "labels").where(fold(4) != 2), QUALITY_SAMPLE)
    return (quality.judge_texts(docs, judge)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three folds out of four."""
    docs = read_table(spark, base_dir, "documents")
    field = language.train(language.labelled_sample(docs.where(fold(4) != 2), F.col("lang"), LANGUAGE_SAMPLE))
    return language.identify(docs, field).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of its copies."""
    groups = exact_dedup.duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for its personal data; a key of its own for each run unless one is given."""
    found = surrogates.replace_personal(read_table(spark, base_dir, "documents"), key or uuid.uuid4().hex)
    return found.select("doc_id", "n_personal", "text")


def document_secrets(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document holds secrets."""
    tokens = byte_bpe.read_ranks(spark, ranks_path(tokenizer_dir))
    found = secrets.scan(read_table(spark, base_dir, "documents"), tokens)

    def spans(which: Column | str) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    written = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans(written), 256).alias("base_sha256"), spans("secrets").alias("spans"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokens = byte_bpe.read_ranks(spark, ranks_path(tokenizer_dir))
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, base_dir, "documents"), tokens), tokens)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its group of near copies: 85 percent of their four-word shingles in common."""
    return ngram_join.near_duplicates(read_table(spark, base_dir, "documents"), words=4, percent=85)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a bigram model learned from nine documents out of ten."""
    scores, tokens = corpus_likelihood.likelihood(read_table(spark, base_dir, "documents"), fold(10) != 0)
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    return (scores.groupBy("doc_id", (~F.col("learn")).alias("held_out")).agg(*sums)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_MODEL)
    cut = packing.token_pieces(read_table(spark, base_dir, "documents"), packing.read_model(spark, model))
    return packing.pack(cut.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
