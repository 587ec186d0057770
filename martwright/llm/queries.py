"""Queries that run the corpus operators on a data folder's full tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.constants import complex_lit
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.embedding_dedup import link_embeddings
from martwright.llm.jaccard_join import group_near_duplicates
from martwright.llm.license_scan import scan_licenses
from martwright.llm.packing import SequenceCapacity, pack_chunks
from martwright.llm.quality_classifier import QualityModel, train_quality_model
from martwright.llm.substring_dedup import remove_repeated_words
from martwright.llm.suffix_array_dedup import remove_repeated_bytes
from martwright.llm.tokenization import tokenize_documents
from martwright.llm.url_filter import ALLOW, BLOCK, classify_urls
from martwright.llm.warc import read_archives, write_archives
from martwright.sources.tables import read_table
from martwright.storage.scratch import new_output_path

MIN_QUALITY_SCORE = 0.7

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)

URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, the first one, and their strictest category."""
    scanned = scan_licenses(_read_texts(spark, data_dir))
    first_license = F.get("licenses", 0).alias("license")
    return scanned.select(
        "doc_id", first_license, "licenses", "category", "sentence_ids"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, verbatim or with different values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    folder = new_output_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word runs and hash the remaining words."""
    cleaned = remove_repeated_words(_read_texts(spark, data_dir), min_words=35)
    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )
    return cleaned.withColumn("kept", words).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules_literal = complex_lit(
        URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
    )
    rules = spark.range(1, numPartitions=1).select(F.inline(rules_literal))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    prediction = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its group, and whether it is kept."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return link_embeddings(vectors, threshold=0.9).drop("embedding")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    cleaned = remove_repeated_bytes(
        _read_texts(spark, data_dir), min_bytes=200, whole_characters=False
    )
    return cleaned.select(
        "doc_id",
        (F.length("text") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 over 5-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), 0.75, shingle_words=5
    ).drop("text")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's placement."""
    return pack_chunks(
        build_token_chunks(_read_texts(spark, data_dir)).drop("token_ids"),
        SEQUENCE_CAPACITY,
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the folder's labels, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(_read_texts(spark, data_dir), labels)


def build_token_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add a checksum of each chunk's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    max_chunk_tokens = SEQUENCE_CAPACITY.longest_piece
    chunks = tokenize_documents(
        documents, path, END_OF_DOCUMENT_ID, max_chunk_tokens, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
