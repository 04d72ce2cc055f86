import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import components, exact_dedup, ngram_join
from tests.llm.texts import SCHEMA, rows


def expected_copies(docs):
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), hashlib.sha256(content.encode()).hexdigest())
            for content, group in groups.items() for _, doc_id in group}


def test_exact_copies(spark):
    docs = rows()
    found = exact_dedup.duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in found} == expected_copies(docs)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(docs)


def test_colliding_digests_are_told_apart(spark):
    docs = rows()
    found = exact_dedup.duplicate_groups(spark.createDataFrame(docs, SCHEMA),
                                         digest=lambda content: F.pmod(F.crc32(content.cast("binary")), F.lit(5))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {k: v[:2] for k, v in expected_copies(docs).items()}


def test_dropping_copies_keeps_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {v[0] for v in expected_copies(rows()).values()}


def test_near_copies_match_brute_force(spark):
    docs = rows()
    sets = {}
    for doc_id, text, *_ in docs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = ngram_join.near_duplicates(spark.createDataFrame(docs, SCHEMA), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len({r.component_id for r in found}) < len(docs) - 5


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0


def test_overlaps_of_random_sets():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 12, draw.integers(1, 12))) for _ in range(40)]
    sizes = np.array([len(s) for s in sets])
    i, j = ngram_join.similar(np.concatenate(sets), sizes, 60)

    def groups(pairs):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    true = [(a, b) for a in range(40) for b in range(a)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    assert groups(list(zip(i, j))) == groups(true)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 45)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert found == {**{i: 5 for i in range(5, 46)}, 100: 100, 101: 100}


def test_only_copies_go_where_ids_are_missing_or_repeated(spark):
    texts = [(1, "one text, longer"), (None, "one text,longer"), (None, "alone"), (7, "one  textlonger"), (5, "second text"), (5, "one text,longer"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [tuple(r) for r in exact_dedup.drop_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([texts[0], texts[2], texts[3], texts[4], texts[6]], key=str)


def test_texts_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "één", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
