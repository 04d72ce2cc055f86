"""Full-text search over product names and descriptions.

The postings table (term, product_key, occurrences) is built with one
explode of the token arrays and one grouped count; searches filter the
postings by the (few) query terms and join back to the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import query_tokens, tokens


def text_index(dim_product: DataFrame) -> DataFrame:
    terms = dim_product.select("product_key", F.explode(F.concat(tokens(F.col("name")),
                                                                  tokens(F.col("description")))).alias("term"))
    return terms.groupBy("term", "product_key").agg(F.count(F.lit(1)).alias("occurrences"))


def _matches(dim_product: DataFrame, keys: DataFrame) -> DataFrame:
    return (dim_product.select("product_key", "product_id", "name")
            .join(keys, "product_key", "left_semi"))


def text_search(dim_product: DataFrame, search: str) -> DataFrame:
    """Products holding any indexed token of ``search`` as a whole word."""
    wanted = sorted(set(query_tokens(search)))
    postings = text_index(dim_product)
    keys = postings.where(F.col("term").isin(wanted)).select("product_key").distinct()
    return _matches(dim_product, keys)


def text_search_all_terms(dim_product: DataFrame, all_of: list[str], none_of: list[str]) -> DataFrame:
    """Products holding every ``all_of`` token and no ``none_of`` token."""
    required = sorted({t for w in all_of for t in query_tokens(w)})
    unindexed = [w for w in all_of if not query_tokens(w)]
    excluded = sorted({t for w in none_of for t in query_tokens(w)})
    postings = text_index(dim_product)
    if unindexed or not required:
        return dim_product.select("product_key", "product_id", "name").limit(0)
    hits = (postings.where(F.col("term").isin(required + excluded))
            .groupBy("product_key")
            .agg(F.count_distinct(F.when(F.col("term").isin(required), F.col("term"))).alias("_req"),
                 F.count(F.when(F.col("term").isin(excluded), 1)).alias("_exc"))
            .where((F.col("_req") == len(required)) & (F.col("_exc") == 0))
            .select("product_key"))
    return _matches(dim_product, hits)


def search_relevance_ranked(dim_product: DataFrame, search: str, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Products matching any query word, ranked by BM25 relevance.

    Natural-language full-text search ranks by term frequency weighted by
    inverse document frequency, normalised by document length; BM25 is that
    ranking.  Document statistics come from one pass over the postings.
    """
    wanted = sorted(set(query_tokens(search)))
    postings = text_index(dim_product)
    doc_len = postings.groupBy("product_key").agg(F.sum("occurrences").alias("_len"))
    stats = doc_len.agg(F.count(F.lit(1)).alias("n"), F.avg("_len").alias("avg")).first()
    n_docs, avg_len = int(stats["n"] or 0), float(stats["avg"] or 1.0)
    df_terms = (postings.where(F.col("term").isin(wanted))
                .groupBy("term").agg(F.count(F.lit(1)).alias("_df")))
    # one row per query term: bounded by the query, not the data
    hits = (postings.where(F.col("term").isin(wanted))
            .join(F.broadcast(df_terms), "term").join(doc_len, "product_key"))
    idf = F.log(F.lit(1.0) + (F.lit(n_docs) - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    tf = F.col("occurrences") * (k1 + 1) / (F.col("occurrences") + k1 * (1 - b + b * F.col("_len") / F.lit(avg_len)))
    scores = hits.groupBy("product_key").agg(F.sum(idf * tf).alias("relevance"))
    ranked = (dim_product.select("product_key", "product_id", "name").join(scores, "product_key", "inner"))
    return ranked.select("product_key", "product_id", "name", F.round("relevance", 6).alias("relevance")) \
        .orderBy(F.col("relevance").desc(), F.col("product_key"))
