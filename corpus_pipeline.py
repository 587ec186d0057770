"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the input
columns, including any extra ones. See the individual operators for how nulls, duplicate rows and
empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.packing import pack_chunks
from martwright.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_CAPACITY,
    quality_model,
    build_token_chunks,
)
from martwright.llm.rows import ROW_COLUMN, unwrap_rows, wrap_rows
from martwright.llm.runtime import store
from martwright.llm.suffix_array_dedup import remove_repeated_bytes
from martwright.sources.tables import read_table
from martwright.storage.scratch import new_output_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all of them if there are no labels."""
    model = quality_model(spark, sf_dir)
    if not model.examples:
        return docs
    return unwrap_rows(
        model.score(wrap_rows(docs, "text")).filter(F.col("score") >= MIN_QUALITY_SCORE)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Those with nothing removed pass through unchanged.
    """
    cleaned_df = remove_repeated_bytes(wrap_rows(docs, "doc_id", "text"), min_bytes=200)
    is_unchanged = F.col("n_removed") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            is_unchanged, F.col(ROW_COLUMN)["n_chars"]
        ).otherwise(new_length)
    return unwrap_rows(
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return pack_chunks(build_token_chunks(docs), SEQUENCE_CAPACITY)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
