"""What customers praise or criticise: ratings and premium orders behind the terms of their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.profiles import clean_text
from .actions import with_anchor

# A quoted item of a list literal, in single or double quotes; a backslash escapes the character after it.
_ITEM = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_LIST = rf"(?s)^\s*\[\s*(?:{_ITEM}\s*(?:,\s*{_ITEM}\s*)*+,?\s*)?\]\s*$"


def _terms(pieces: Column) -> Column:
    """The different non-empty terms of one review, without outer white space."""
    return F.array_distinct(F.filter(F.transform(pieces, clean_text), lambda term: term.isNotNull()))


def keyword_items(literal: Column) -> Column:
    """The items of a list literal without their quotes; commas and brackets inside an item belong to it."""
    items = F.regexp_extract_all(literal, F.lit(f"(?s)({_ITEM})"), F.lit(1))
    return F.transform(items, lambda item: F.regexp_replace(item.substr(F.lit(2), F.length(item) - 2), r"(?s)\\(.)", "$1"))


def review_terms(cm: DataFrame, od: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, quarantine): one row per source and term, and the reviews whose keywords are not a list literal.

    Sources are 'tag' and 'keyword'. A term counts once per review. ``rating_lift`` is its mean rating less that of all
    reviews; ``premium_share`` is the share of premium orders among the reviews whose order is known.
    """
    reviews = cm.dropDuplicates(["orderid"])
    is_list = F.col("commentsKeyWords").rlike(_LIST)
    orders = od.dropDuplicates(["orderid"]).select("orderid", (F.col("orderType") == 1).cast("double").alias("premium"))
    found = F.array(
        F.struct(F.lit("tag").alias("source"), _terms(F.split(F.coalesce("tags", F.lit("")), "[|]")).alias("terms")),
        F.struct(F.lit("keyword").alias("source"), _terms(F.when(is_list, keyword_items(F.col("commentsKeyWords")))).alias("terms")))
    uses = (reviews.join(orders, "orderid", "left").select("rating", "premium", F.inline(found))
            .select("rating", "premium", "source", F.explode("terms").alias("term")))
    terms = uses.groupBy("source", "term").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                                               F.avg("premium").alias("premium_share"))
    terms = with_anchor(terms, reviews.agg(F.avg("rating").alias("_overall")))
    return terms.select("source", "term", "reviews", "mean_rating", (F.col("mean_rating") - F.col("_overall")).alias("rating_lift"),
                        "premium_share"), reviews.filter(~is_list)
