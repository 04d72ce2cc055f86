import math
import os

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import katz, language, mixing, neighbours, quality, queries
from tests.llm.texts import SCHEMA, rows


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [v.tolist() for v in draw.normal(size=(150, 8)).round(2)]
    vectors += [vectors[0]] * 40 + [None, [0.0] * 8, [None] * 8, [math.nan] * 8, [math.inf] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 10 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.score == np.float64(row.score) and row["rank"] == len(found[row.query_id])
    whole = np.array(vectors[:190])
    for query in range(0, 190, 10):
        scores = (whole * whole[query]).sum(1)
        assert found[query] == [i for i in np.lexsort((np.arange(190), -scores)) if i != query][:20]
    assert len(found) == 19


def test_rounded_bounds_lose_nothing():
    draw = np.random.default_rng(3)
    q, c = draw.normal(size=(30, 24)), draw.normal(size=(500, 24)) * draw.uniform(0.1, 9, (500, 1))
    i, j, score = neighbours.best_pairs(q, c, 10)
    for query in range(30):
        best = set(np.argsort(-(c @ q[query]))[:10])
        assert best <= set(j[i == query])
    assert np.allclose(score, (q @ c.T)[i, j]) and len(i) < 30 * 100


def test_backoff_chances_add_up_to_one(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    model = katz.train(katz.grams(docs, 2), 2)
    one = {r.gram1: r.p for r in model.tables[0].collect()}
    left = 1 - sum(one.values())
    assert 0 < left < 1
    pairs = katz.grams(docs, 2).select("gram1", "gram2", "context2").distinct().join(model.tables[1], "gram2").collect()
    weight = {r.context2: r.weight for r in model.backoff[0].collect()}
    for context in weight:
        seen = {r.gram1: r.p for r in pairs if r.context2 == context}
        rest = left + sum(p for gram, p in one.items() if gram not in seen)
        assert math.isclose(sum(seen.values()) + weight[context] * rest, 1, rel_tol=1e-9)


def test_likelihood_of_held_out_texts(spark, data_root):
    found = queries.document_likelihood(spark, os.path.join(data_root, "sf0.001")).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert found.score > found.base


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000)], "top string, low string, tokens long")
    found = {(r.top, r.low): r.budget for r in
             mixing.allot(leaves, ["top", "low"], {"top": {"a": 3.0}}, 800 / 2100, 1).collect()}
    # a gets 600 of 800; its x can give only 100, so its y gives the other 500
    assert found == {("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 200}
    found = {(r.top, r.low): r.budget for r in
             mixing.allot(leaves, ["top", "low"], {"top": {"b": 9.0}}, 1500 / 2100, 1).collect()}
    assert found[("b", "x")] == 1000 and found[("a", "x")] + found[("a", "y")] == 500


def test_mix_keeps_to_the_budget(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 7 + 1), "en" if i % 3 else None, "s0", 0.5) for i in range(3000)], SCHEMA)
    levels = {"language": F.col("lang"), "source": F.col("source")}
    for share, epochs in ((0.5, 1), (1.0, 1), (1.7, 2)):
        mixed = mixing.mix(docs, levels, {"language": {"en": 2.0}}, share, epochs)
        total = mixed.agg((F.sum(F.col("mix_tokens") * F.col("mix_copies")) / F.sum("mix_tokens")).alias("share"),
                          F.max("mix_copies").alias("most")).first()
        assert abs(total.share - share) < 0.01 and total.most <= epochs
    assert mixing.mix(spark.createDataFrame(rows(), SCHEMA), levels, {}).count() == len(rows())
    assert mixing.mix(spark.createDataFrame([], SCHEMA), levels, {}).count() == 0


def test_languages_of_held_out_texts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = queries.document_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language():
    field = language.train([("der hund und die katze " * 9, "de"), ("the dog and the cat " * 9, "en")], steps=40)
    read = language.Reader(field).read([None, "", "12 ?!", "the cat", "und die " * 500, "the dog and 5"])
    assert [name for name, _ in read] == ["und", "und", "und", "en", "de", "en"]


def test_quality_of_held_out_texts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = queries.document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    judge = quality.fit(np.zeros((0, 12)), np.zeros(0, bool))
    scored = quality.judge_texts(spark.createDataFrame(rows(), SCHEMA), judge).collect()
    assert len(scored) == len(rows()) and all(0 <= r.score <= 1 for r in scored)


def test_copies_do_not_crowd_out_other_texts(spark):
    texts = [("the same text", "aa")] * 3000 + [(f"text {i}", "aa") for i in range(40)] + [(f"other {i}", "bb") for i in range(40)]
    found = language.labelled_sample(spark.createDataFrame(texts, "text string, lang string"), F.col("lang"), 60)
    assert len(found) == len(set(found)) and all(sum(name == one for _, name in found) > 15 for one in ("aa", "bb"))
