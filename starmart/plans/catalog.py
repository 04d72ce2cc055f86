"""Catalog jobs: JSON attributes, full-text search, and the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import catalog, hierarchy, search
from starmart.sources import Warehouse

DEFAULT_SEARCH = "smartphone 5G"
DEFAULT_ALL_OF = ["wireless", "charger"]
DEFAULT_NONE_OF = ["cable"]
DEFAULT_RANKED_SEARCH = "wireless charger"


def json_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.json_extract_tags(Warehouse(spark, base_dir).products)


def json_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.json_length_features(Warehouse(spark, base_dir).products)


def json_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.json_contains_tier(Warehouse(spark, base_dir).products)


def premium_product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.premium_product_attributes(Warehouse(spark, base_dir).products)


def product_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.product_tag_counts(Warehouse(spark, base_dir).products)


def text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.text_index(Warehouse(spark, base_dir).dim_product)


def text_search(spark: SparkSession, base_dir: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    return search.text_search(Warehouse(spark, base_dir).dim_product, query)


def text_search_all_terms(spark: SparkSession, base_dir: str, all_of=None, none_of=None) -> DataFrame:
    return search.text_search_all_terms(Warehouse(spark, base_dir).dim_product,
                                        all_of or DEFAULT_ALL_OF, none_of if none_of is not None else DEFAULT_NONE_OF)


def search_relevance_ranked(spark: SparkSession, base_dir: str, query: str = DEFAULT_RANKED_SEARCH) -> DataFrame:
    return search.search_relevance_ranked(Warehouse(spark, base_dir).dim_product, query)


def hierarchy_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.hierarchy_levels(Warehouse(spark, base_dir).employees)


def hierarchy_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.hierarchy_headcount(Warehouse(spark, base_dir).employees)


def hierarchy_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.hierarchy_anomalies(Warehouse(spark, base_dir).employees)


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.

_META = "CASE WHEN json_valid(metadata) THEN CAST(metadata AS JSON) END"

JSON_EXTRACT_SQL = f"""
SELECT id, CAST(json_extract({_META}, '$.tags') AS VARCHAR) AS tags FROM products
"""

JSON_LENGTH_SQL = f"""
WITH p AS (SELECT id, json_extract({_META}, '$.features') AS f FROM products)
SELECT id, CAST(CASE WHEN f IS NULL THEN NULL WHEN json_type(f) = 'ARRAY' THEN json_array_length(f)
                     WHEN json_type(f) = 'OBJECT' THEN len(json_keys(f)) ELSE 1 END AS INT) AS feature_count
FROM p
"""

_PREMIUM = f"""
  (json_type({_META}, '$.tier') = 'VARCHAR' AND json_extract_string({_META}, '$.tier') = 'premium')
  OR (json_type({_META}, '$.tier') = 'ARRAY'
      AND list_contains(list_transform(CAST(CASE WHEN json_type({_META}, '$.tier') = 'ARRAY' THEN json_extract({_META}, '$.tier')
                                                ELSE '[]' END AS JSON[]),
                                      lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
                        'premium'))
"""

JSON_CONTAINS_SQL = f"""
SELECT id, name FROM products WHERE coalesce({_PREMIUM}, false)
"""

PREMIUM_PRODUCT_ATTRIBUTES_SQL = f"""
SELECT e.id, e.tags, l.feature_count FROM ({JSON_EXTRACT_SQL}) e JOIN ({JSON_LENGTH_SQL}) l ON l.id = e.id
WHERE e.id IN (SELECT id FROM ({JSON_CONTAINS_SQL}))
"""

PRODUCT_TAG_COUNTS_SQL = f"""
WITH t AS (
  SELECT id, unnest(CAST(CASE WHEN json_type({_META}, '$.tags') = 'ARRAY' THEN json_extract({_META}, '$.tags')
                               ELSE '[]' END AS JSON[])) AS e FROM products)
SELECT json_extract_string(e, '$') AS tag, count(DISTINCT id) AS products FROM t
WHERE json_type(e) = 'VARCHAR' GROUP BY 1
"""

_STOP = ("'a','about','an','are','as','at','be','by','com','de','en','for','from','how','i','in','is','it',"
         "'la','of','on','or','that','the','this','to','was','what','when','where','who','will','with','und','www'")

TEXT_INDEX_SQL = f"""
WITH t AS (
  SELECT product_key, unnest(regexp_extract_all(lower(coalesce(name, '')), '[\\p{{L}}\\p{{N}}]+')) AS term FROM dim_product
  UNION ALL
  SELECT product_key, unnest(regexp_extract_all(lower(coalesce(description, '')), '[\\p{{L}}\\p{{N}}]+')) FROM dim_product)
SELECT term, product_key, count(*) AS occurrences FROM t
WHERE length(term) >= 3 AND term NOT IN ({_STOP}) GROUP BY term, product_key
"""

TEXT_SEARCH_SQL = f"""
SELECT product_key, product_id, name FROM dim_product
WHERE product_key IN (SELECT product_key FROM ({TEXT_INDEX_SQL}) WHERE term IN ('smartphone'))
"""

TEXT_SEARCH_ALL_TERMS_SQL = f"""
WITH i AS ({TEXT_INDEX_SQL})
SELECT product_key, product_id, name FROM dim_product
WHERE product_key IN (SELECT product_key FROM i WHERE term = 'wireless')
  AND product_key IN (SELECT product_key FROM i WHERE term = 'charger')
  AND product_key NOT IN (SELECT product_key FROM i WHERE term = 'cable')
"""

HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE r(id, name, manager_id, level) AS (
  SELECT id, name, manager_id, 1 FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.id, e.name, e.manager_id, r.level + 1 FROM employees e JOIN r ON e.manager_id = r.id)
SELECT id, name, manager_id, CAST(level AS INT) AS level FROM r
"""

HIERARCHY_HEADCOUNT_SQL = f"""
WITH RECURSIVE lv AS ({HIERARCHY_LEVELS_SQL}),
up(ancestor, id) AS (
  SELECT manager_id, id FROM lv WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT lv.manager_id, up.id FROM up JOIN lv ON lv.id = up.ancestor WHERE lv.manager_id IS NOT NULL)
SELECT lv.id, lv.level,
       CAST((SELECT count(*) FROM lv c WHERE c.manager_id = lv.id) AS BIGINT) AS direct_reports,
       CAST((SELECT count(*) FROM up WHERE up.ancestor = lv.id) AS BIGINT) AS total_reports
FROM lv
"""
