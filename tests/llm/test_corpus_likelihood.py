import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import corpus_likelihood, katz
from tests.llm.texts import SCHEMA, rows


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_those_of_the_stored_model(spark, order):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    learn = F.col("doc_id") % 4 != 0
    grams = katz.grams(docs.withColumn("learn", learn), order, "learn")
    model = katz.train(grams.where("learn"), order)
    expected = {r.doc_id: r for r in katz.score(grams, model, "learn").collect()}
    found, tokens = corpus_likelihood.likelihood(docs, learn, order)
    found = found.collect()
    assert len(found) == len(expected) and tokens == model.tokens
    for row in found:
        other = expected[row.doc_id]
        assert (row.learn, row.n_tokens, row.n_known) == (other.learn, other.n_tokens, other.n_known)
        assert math.isclose(row.base_score, other.base_score, rel_tol=1e-9) and math.isclose(row.score, other.score, rel_tol=1e-9)


def test_ngrams_move_in_few_bytes(spark):
    words = np.random.default_rng(4).integers(0, 5_000, (40, 1_000)).astype(str)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(words)], "doc_id long, text string").coalesce(1)
    row = corpus_likelihood.blocks(docs, F.lit(True)).collect()
    assert len(row) == 1
    block = corpus_likelihood.Block(row[0].asDict(), 2)
    asked = block.ask(2, 3, block.learn)
    keys = np.concatenate([np.cumsum(corpus_likelihood.unpacked(part[3], np.uint64), dtype=np.uint64) for part in asked])
    assert np.array_equal(keys, np.unique(katz.chains(*katz.tokens_of(pa.array([r.text for r in docs.collect()])), 2)[0][1]))
    assert sum(len(part[3]) + len(part[4][0]) for part in asked) < 8 * len(keys)


def test_no_texts_give_no_scores(spark):
    found, tokens = corpus_likelihood.likelihood(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert found.collect() == [] and tokens == 0
