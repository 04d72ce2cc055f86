"""The whole corpus pipeline on rows made up for the test."""

import random

import corpus_pipeline
from starmart.llm import exact_dedup, mixing, quality
from tests.llm.texts import SCHEMA, rows

DOCS = "doc_id long, text string, lang string, source string, score double, lang_pred string, mix_tokens int, _other0 string"
WORDS = {"en": "the cat house with and water light over green never".split(), "de": "der und nicht haus wasser licht über grün immer schön".split()}


def write(spark, folder, docs):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_whole_run_with_clashing_columns_and_repeated_rows(spark, tmp_path):
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choice(WORDS[lang]) for _ in range(40)), lang, "web", 0.5, "x", i, "y") for i, lang in enumerate(["en", "de"] * 60)]
    odd = [docs[3], docs[3], (None, docs[5][1] + " ", None, None, None, None, None, None), (900, None, "en", "web", None, None, None, None),
           (901, "?! 12", "en", "web", None, None, None, None), (7, "water " * 2000, "en", "web", None, None, None, None)]
    base = write(spark, tmp_path, docs + odd)
    found = corpus_pipeline.run(spark, base).collect()
    ids = [r.doc_id for r in found]
    assert set(ids) <= set(range(120)) | {None} and len(ids) > 90 and ids.count(3) <= 1 and ids.count(None) <= 1
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found)


def test_stages_keep_the_given_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"the cat and the water {i}", "en", "web", 0.5, "x", i, "y") for i in range(30)], DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and all(r.mix_tokens == r.doc_id and r.lang_pred == "x" for r in kept.collect())


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "ab", "x"), (None, "c", "x"), (None, "c", "x"), (2, "d", "x"), (1, "e", "x")],
                                 "doc_id long, text string, kept string")
    left = sorted((r.doc_id or 0, r.text.replace(" ", "")) for r in exact_dedup.drop_copies(docs).collect())
    assert left == [(0, "c"), (1, "ab"), (1, "e"), (2, "d")]


def test_subtree_without_weight_gives_nothing(spark):
    leaves = spark.createDataFrame([("a", "x", 600), ("a", "y", 600), ("b", "x", 800)], "top string, low string, tokens long")
    budget = {(r.top, r.low): r.budget for r in mixing.allot(leaves, ["top", "low"], {"low": {"y": 0.0}}, 0.4, 1).collect()}
    assert budget["a", "y"] == 0 and sum(budget.values()) == 800


def test_judge_without_labels(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge_texts(docs, quality.learn(docs, nothing)).count() == len(rows())
