"""Words that unhappy buyers use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A letter with all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_words(order_reviews: DataFrame) -> DataFrame:
    """In how many 1-star and 5-star messages each word stands, and how strongly it marks a complaint.

    Case and Unicode form make no difference, accents do. ``odds_ratio`` compares the odds of the word in 1-star
    messages with those in 5-star ones, half a message added to each count; above 1 it is typical of complaints.
    Copies of a review count once.
    """
    reviews = order_reviews.where("review_score IN (1, 5) AND review_comment_message IS NOT NULL").dropDuplicates(["order_id", "review_id"])
    text = F.lower("review_comment_message")
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    text = F.when(text.rlike(r"[^\x00-\x7F]"), composed).otherwise(text)
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    # The empty word stands for the message itself, so messages with words are counted in the same pass.
    found = reviews.select("review_score", words.alias("words")).where(F.size("words") > 0).select(
        "review_score", F.explode(F.array_append("words", F.lit(""))).alias("word")
    )
    counts = found.groupBy("word").agg(F.count_if(F.col("review_score") == 1).alias("low"), F.count_if(F.col("review_score") == 5).alias("high"))
    messages = counts.where("word = ''").select(F.col("low").alias("n_low"), F.col("high").alias("n_high"))
    odds = lambda n, total: (F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5)
    return counts.where("word != ''").crossJoin(messages).select("word", "low", "high", (odds("low", "n_low") / odds("high", "n_high")).alias("odds_ratio"))
