"""JSON attributes of the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import json as js

PREMIUM = "premium"


def json_extract_tags(products: DataFrame) -> DataFrame:
    return products.select("id", js.json_extract(js.parsed("metadata"), "$.tags").alias("tags"))


def json_length_features(products: DataFrame) -> DataFrame:
    return products.select("id", js.json_length(js.parsed("metadata"), "$.features").alias("feature_count"))


def json_contains_tier(products: DataFrame, candidate: str = PREMIUM) -> DataFrame:
    doc = js.parsed("metadata")
    return products.where(js.json_contains_string(doc, "$.tier", candidate)).select("id", "name")


def premium_product_attributes(products: DataFrame, candidate: str = PREMIUM) -> DataFrame:
    doc = js.parsed("metadata")
    return (products.where(js.json_contains_string(doc, "$.tier", candidate))
            .select("id", js.json_extract(doc, "$.tags").alias("tags"),
                    js.json_length(doc, "$.features").alias("feature_count")))


def product_tag_counts(products: DataFrame) -> DataFrame:
    """Distinct products per tag; a tag repeated within one array counts once."""
    tags = products.select("id", F.explode(F.array_distinct(js.string_elements(js.parsed("metadata"), "$.tags")))
                           .alias("tag"))
    return tags.groupBy("tag").agg(F.count_distinct("id").alias("products"))
