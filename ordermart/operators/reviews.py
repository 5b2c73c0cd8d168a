"""Review text and answer-time analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import hours_between, parse_wall_clock, valid_score_text
from ordermart.functions.text import fold_text
from ordermart.operators.clean import wall_clock_sql
from ordermart.operators.ranks import exact_medians

# Maximal runs of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
MIN_WORD_LENGTH = 3


def review_words(reviews: DataFrame) -> DataFrame:
    """Scored review messages with the distinct words of each message: text is
    folded (compatibility decomposition, marks removed, lower case) and split
    into runs of letters and digits of at least three characters."""
    score = valid_score_text("review_score")
    group = F.when(score <= 2, "low").when(score >= 4, "high")
    words = F.regexp_extract_all(fold_text("review_comment_message"), F.lit(WORD_PATTERN), 0)
    return (
        reviews.where(F.col("review_comment_message").isNotNull())
        .select(group.alias("score_group"), F.array_distinct(words).alias("words"))
        .where(F.col("score_group").isNotNull())
    )


def review_keyword_counts(reviews: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Per score group (low: 1-2, high: 4-5) and word: reviews containing it.
    Each message contributes a word once; repeated review rows count again."""
    return (
        review_words(reviews)
        .select("score_group", F.explode("words").alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy("score_group", "word")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per valid score: reviews, answered reviews (both dates parse) and the
    exact median hours from creation to answer."""
    rows = reviews.select(
        valid_score_text("review_score").alias("score"),
        parse_wall_clock("review_creation_date").alias("created"),
        parse_wall_clock("review_answer_timestamp").alias("answered_at"),
    ).where(F.col("score").isNotNull())
    answered = F.col("created").isNotNull() & F.col("answered_at").isNotNull()
    counts = rows.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"), F.count_if(answered).alias("answered"))
    return counts.join(exact_medians(rows, "score", {"median_hours": hours_between("created", "answered_at")}), "score", "left")


# DuckDB reference: answer times per score.
REVIEW_RESPONSE_TIMES_SQL = f"""
SELECT score, count(*) AS reviews, count(*) FILTER (WHERE c IS NOT NULL AND a IS NOT NULL) AS answered,
  median((epoch_us(a) - epoch_us(c)) / 3600000000.0) AS median_hours
FROM (SELECT CAST(regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS score,
        {wall_clock_sql('review_creation_date')} AS c, {wall_clock_sql('review_answer_timestamp')} AS a
      FROM reviews WHERE regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') IN ('1', '2', '3', '4', '5'))
GROUP BY 1
"""
