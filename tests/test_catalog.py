import json

import pytest

from starmart.plans import catalog
from tests.compare import assert_same, duck_rows

SQL_CASES = [
    (catalog.json_length, catalog.JSON_LENGTH_SQL),
    (catalog.json_contains, catalog.JSON_CONTAINS_SQL),
    (catalog.product_tag_counts, catalog.PRODUCT_TAG_COUNTS_SQL),
    (catalog.text_index, catalog.TEXT_INDEX_SQL),
    (catalog.text_search, catalog.TEXT_SEARCH_SQL),
    (catalog.text_search_all_terms, catalog.TEXT_SEARCH_ALL_TERMS_SQL),
    (catalog.hierarchy_levels, catalog.HIERARCHY_LEVELS_SQL),
    (catalog.hierarchy_headcount, catalog.HIERARCHY_HEADCOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def _as_json(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


@pytest.mark.parametrize("job,sql", [(catalog.json_extract, catalog.JSON_EXTRACT_SQL),
                                     (catalog.premium_product_attributes, catalog.PREMIUM_PRODUCT_ATTRIBUTES_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_json_results_match_as_json_values(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = sorted((r[0], _as_json(r[1]), *r[2:]) for r in job(spark, base).collect())
    _, rows = duck_rows(sql, base)
    want = sorted((r[0], _as_json(r[1]), *r[2:]) for r in rows)
    assert got == want


def brute_force_anomalies(rows):
    manager = {r["id"]: r["manager_id"] for r in rows}
    reachable = set()
    for start in manager:
        seen, x = [], start
        while x is not None and x in manager and x not in seen:
            seen.append(x)
            x = manager[x]
        if x is None:
            reachable.update(seen)
    out = {}
    for start in manager:
        if start in reachable:
            continue
        m = manager[start]
        if m == start:
            out[start] = "self_managed"
            continue
        seen, x = [start], m
        while True:
            if x not in manager:
                out[start] = "orphan"
                break
            if x == start:
                out[start] = "cycle"
                break
            if x in seen:
                out[start] = "under_cycle"
                break
            seen.append(x)
            x = manager[x]
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_hierarchy_anomalies_match_chain_walk(spark, request, which):
    from starmart.sources import Warehouse
    base = request.getfixturevalue(which)
    rows = [r.asDict() for r in Warehouse(spark, base).employees.collect()]
    got = {r.id: r.reason for r in catalog.hierarchy_anomalies(spark, base).collect()}
    assert got == brute_force_anomalies(rows)


def test_hierarchy_edge_cases(spark):
    from starmart.operators import hierarchy
    emp = spark.createDataFrame(
        [(1, "root", None), (2, "child", 1), (3, "orphan", 99), (4, "loop a", 5), (5, "loop b", 4),
         (6, "self", 6), (7, "under self", 6), (8, "under orphan", 3)],
        "id bigint, name string, manager_id bigint")
    assert {r.id: r.level for r in hierarchy.hierarchy_levels(emp).collect()} == {1: 1, 2: 2}
    got = {r.id: r.reason for r in hierarchy.hierarchy_anomalies(emp).collect()}
    assert got == {3: "orphan", 8: "orphan", 4: "cycle", 5: "cycle", 6: "self_managed", 7: "under_cycle"}
    counts = {r.id: (r.direct_reports, r.total_reports) for r in hierarchy.hierarchy_headcount(emp).collect()}
    assert counts == {1: (1, 1), 2: (0, 0)}


def test_ranked_search_orders_by_relevance(spark, sf001):
    rows = catalog.search_relevance_ranked(spark, sf001).collect()
    scores = [r.relevance for r in rows]
    assert scores == sorted(scores, reverse=True)
    matched = {r.product_key for r in catalog.text_search(spark, sf001, "wireless charger").collect()}
    assert {r.product_key for r in rows} == matched


def test_ranked_search_scores_match_a_direct_bm25(spark, sf001):
    import math
    from collections import Counter

    import regex

    from starmart.functions.text import STOP_WORDS
    from starmart.sources import Warehouse

    def toks(text):
        found = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        return [t for t in found if len(t) >= 3 and t not in STOP_WORDS]

    docs = {r.product_key: Counter(toks(r.name) + toks(r.description))
            for r in Warehouse(spark, sf001).dim_product.collect()}
    docs = {k: v for k, v in docs.items() if v}
    n = len(docs)
    avg = sum(sum(c.values()) for c in docs.values()) / n
    query = ["wireless", "charger"]
    df = {t: sum(1 for c in docs.values() if t in c) for t in query}
    want = {}
    for k, c in docs.items():
        score = 0.0
        for t in query:
            if t in c:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                tf = c[t] * 2.2 / (c[t] + 1.2 * (1 - 0.75 + 0.75 * sum(c.values()) / avg))
                score += idf * tf
        if score:
            want[k] = round(score, 6)
    got = {r.product_key: r.relevance for r in catalog.search_relevance_ranked(spark, sf001, "wireless charger").collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-5 for k in want)
