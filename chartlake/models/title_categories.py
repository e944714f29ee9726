"""Predict a video's category from its title using weighted word votes.

The model is a table of votes per word and is applied with a join, so the vocabulary can be any
size. Votes are integers, so their sums and the resulting predictions do not depend on row order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.aggregates import max_by_weight
from chartlake.operators.joins import materialize_lookup
from chartlake.sources.scratch import as_table

# Smoothing pseudocount added to each word's total count to down-weight rare words.
DAMPING = 2
_VOTE_SCALE = 1_000_000
_WORD = r"[\p{L}\p{M}\p{N}]+"


def words(title: Column | str) -> Column:
    """Tokenize a full title into distinct lowercase words, in any Unicode script."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(_WORD), 0))


def describe_videos(observations: DataFrame) -> DataFrame:
    """Return each titled video's minimum title, most frequent category and first chart date."""
    per_category = (
        observations.filter(F.isnotnull("video_id"))
        .groupBy("video_id", "category_id", "title")
        .agg(F.count("*").alias("rows"), F.min("trending_date").alias("debut"))
        .groupBy("video_id", "category_id")
        .agg(
            F.min(F.when(F.trim("title") != "", F.col("title"))).alias("title"),
            F.sum("rows").alias("rows"),
            F.min("debut").alias("debut"),
        )
    )
    return (
        per_category.groupBy("video_id")
        .agg(
            F.min("title").alias("title"),
            max_by_weight("category_id", "rows").alias("known_category_id"),
            F.min("debut").alias("debut"),
        )
        .filter(F.isnotnull("title"))
    )


def learn_votes(train_df: DataFrame) -> DataFrame:
    """Compute a ``vote`` per ``word`` and ``label``: the label's share of the word count, squared.

    Squaring lets one discriminative word outweigh several that are common to all categories.
    """
    tokens = train_df.select("label", F.explode(words("title")).alias("word"))
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + DAMPING)
    vote = F.ceil(share * share * _VOTE_SCALE)
    return (
        tokens.groupBy("word", "label")
        .count()
        .select("word", "label", vote.alias("vote"))
    )


def predict_labels(videos: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the top-voted ``label`` for each video whose title has a word in the vocabulary."""
    return (
        videos.select("video_id", F.explode(words("title")).alias("word"))
        .join(materialize_lookup(votes), "word")
        .groupBy("video_id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("video_id")
        .agg(max_by_weight("label", "votes").alias("label"))
    )


def suggest_categories(observations: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict a category for videos that lack one or first charted on or after ``train_cutoff``.

    The other videos form the training set. Titles with no known word get its most common category.
    """
    videos = as_table(describe_videos(observations))
    is_train = F.isnotnull("known_category_id") & (
        F.col("debut") < train_cutoff
    ).eqNullSafe(True)
    train_df = videos.filter(is_train).select(
        "title", F.col("known_category_id").alias("label")
    )
    score_df = videos.filter(~is_train).drop("debut")
    majority_label = (
        train_df.groupBy("label").count().agg(max_by_weight("label", "count")).scalar()
    )
    return score_df.join(
        predict_labels(score_df, learn_votes(train_df)), "video_id", "left"
    ).select(
        *score_df.columns,
        F.coalesce("label", majority_label).alias("predicted_category_id"),
    )
