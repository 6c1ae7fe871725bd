"""Review text analytics: word frequencies, normalised titles and review deduplication.

Text is normalised with JVM-side expressions (``lower``, ``translate`` for
accents, Java regular expressions); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.text import normalise_text, split_words
from feira.model import Marketplace
from feira.operators.ranking import top_k_per_group


def dedupe_reviews(m: Marketplace) -> DataFrame:
    """One row per distinct review row (all seven columns, text compared exactly).

    A review id reused on another order differs in ``order_id`` and stays.
    """
    return m.reviews.distinct()


def review_word_counts(m: Marketplace, k: int = 20) -> DataFrame:
    """The k most frequent words of review messages per score (case and accents ignored)."""
    messages = dedupe_reviews(m).where(F.col("comment_message").isNotNull()).select("score", "comment_message")
    words = messages.select("score", F.explode(split_words("comment_message")).alias("word")).where(
        F.col("word") != ""
    )
    counts = words.groupBy("score", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["score"], "count", k, [F.col("word").asc()], name="rank")
    return top.select("score", "rank", "word", "count")


def review_title_normalised_counts(m: Marketplace) -> DataFrame:
    """Review counts and mean score per title after trimming, case folding and accent removal."""
    titles = dedupe_reviews(m).where(F.col("comment_title").isNotNull()).select(
        normalise_text("comment_title").alias("title"), "score"
    )
    return titles.where(F.col("title") != "").groupBy("title").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score")
    )


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"
