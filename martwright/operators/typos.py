"""Find strings at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.storage.scratch import checkpoint


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct strings at edit distance 1, in code points.

    Generates every single-character deletion of each string. Two strings differ by a substitution
    if their deletions at the same position match, and by an insertion if a deletion of one equals
    the other. The joins therefore match only the wanted pairs, and the number of strings per join
    key is bounded by the alphabet size.

    The joins shuffle only hashes and ids, which keeps the shuffle size linear in string length.
    A final Levenshtein check on the original strings rules out hash collisions.
    """
    text = F.col("text")
    df = checkpoint(
        df.select(
            F.col(column).alias("text"), F.monotonically_increasing_id().alias("id")
        )
    )
    position = F.col("position")
    deletion_variant = F.concat(
        F.left(text, position - 1), F.substr(text, position + 1)
    )
    deletions = (
        df.filter(text != "")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(text))))
        .select("id", "position", F.xxhash64(deletion_variant).alias("hash"))
        .hint("merge")
    )
    originals = df.select(F.col("id").alias("other_id"), F.xxhash64(text).alias("hash"))

    id_cols = ["id", "other_id"]
    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other_id"), ["hash", "position"]
    )
    substitutions = substitutions.filter(F.col("id") < F.col("other_id")).select(
        id_cols
    )
    insertions = deletions.join(originals, "hash").select(id_cols)

    other_df = df.toDF("other", "other_id")
    pairs = (
        substitutions.union(insertions)
        .distinct()
        .join(df, "id")
        .join(other_df, "other_id")
    )
    return pairs.filter(F.levenshtein("text", "other", threshold=1) == 1).select(
        F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")
    )
