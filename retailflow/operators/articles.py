"""Article dimension operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailflow.functions.columns import pad_article_id
from retailflow.operators.cleaning import fill_unknown

# Text columns of the prepared article table; nulls become "Unknown".
ARTICLE_TEXT_COLUMNS = [
    "prod_name",
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "detail_desc",
]


def prepare_articles(articles: DataFrame, sold: DataFrame) -> DataFrame:
    """Sold articles with padded ids and ``Unknown`` in empty text fields.

    ``sold`` holds normalised ``article_id`` values.  Nothing is
    deduplicated: repeated records and both spellings of one article stay.
    Only nulls are filled; empty or spaced text is kept as stored.
    """
    padded = articles.withColumn("article_id", pad_article_id("article_id"))
    kept = padded.join(sold.select("article_id").distinct(), "article_id", "left_semi")
    return fill_unknown(kept.select("article_id", *ARTICLE_TEXT_COLUMNS), ARTICLE_TEXT_COLUMNS)
