"""Sub-category imputation based on the words in a product's name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.logic import first_matching_label, most_frequent
from martwright.operators.joins import lookup
from martwright.storage.scratch import checkpoint

TRAINING = "training"
HOLDOUT = "holdout"
MISSING = "missing"

# Names whose length is a multiple of this are held out from training to measure accuracy.
HOLDOUT_LENGTH_STEP = 5

# A higher exponent favours one discriminative word over several ambiguous ones.
_VOTE_WEIGHT_EXPONENT = 4


def impute_sub_categories(lines_df: DataFrame) -> DataFrame:
    """Predict a sub-category for each unlabelled or holdout product name."""
    names_df = checkpoint(label_product_names(lines_df))
    is_training = F.col("role") == TRAINING
    return predict(names_df.filter(is_training), names_df.filter(~is_training))


def label_product_names(lines_df: DataFrame) -> DataFrame:
    """Return each ``product_name`` with its ``role`` and most frequent ``known_sub_category``."""
    counts_df = (
        lines_df.dropna(subset="product_name")
        .groupBy("product_name", "sub_category")
        .count()
    )
    known_label = most_frequent("sub_category", "count")
    role_conditions = {
        MISSING: known_label.isNull(),
        HOLDOUT: F.length("product_name") % HOLDOUT_LENGTH_STEP == 0,
        TRAINING: F.lit(True),
    }
    return counts_df.groupBy("product_name").agg(
        first_matching_label(role_conditions).alias("role"),
        known_label.alias("known_sub_category"),
    )


def predict(training_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``predicted_sub_category`` to distinct product names using weighted word voting.

    Each word votes for its most frequent sub-category. The weight grows with that sub-category's
    share, smoothed by adding 1 to the denominator, so "stapler" outweighs both "deluxe" and a model
    number seen once. Names with no known words fall back to the most frequent sub-category.
    """
    label_col = "known_sub_category"
    word_counts_df = _explode_words(training_df).groupBy("word", label_col).count()
    smoothed_share = F.max("count") / (F.sum("count") + 1)
    # Use decimals so that vote totals do not depend on summation order.
    weight = F.pow(smoothed_share, _VOTE_WEIGHT_EXPONENT).cast("decimal(8,7)")
    votes_df = word_counts_df.groupBy("word").agg(
        most_frequent(label_col, "count").alias("candidate"), weight.alias("weight")
    )
    fallback_label = (
        training_df.groupBy(label_col)
        .count()
        .agg(most_frequent(label_col, "count"))
        .scalar()
    )
    return (
        lookup(_explode_words(names_df), checkpoint(votes_df), ["word"])
        .groupBy(*names_df.columns, "candidate")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*names_df.columns)
        .agg(most_frequent("candidate", "weight").alias("winner"))
        .select(
            *names_df.columns,
            F.coalesce("winner", fallback_label).alias("predicted_sub_category"),
        )
    )


def _explode_words(names_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"\p{L}[\p{L}\p{M}]*+"), 0
    )
    return names_df.withColumn("word", F.explode_outer(F.array_distinct(words)))
