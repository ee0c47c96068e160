"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from fleetledger.llm import bpe, web_archives
from fleetledger.llm.exact_dedup import find_exact_duplicates
from fleetledger.llm.frames import WHITESPACE_PATTERN, sanitize_text
from fleetledger.llm.html_extraction import extract_main_text
from fleetledger.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from fleetledger.llm.packing import pack_best_fit, split_into_pieces
from fleetledger.llm.quality_classifier import score_quality, train_quality_model
from fleetledger.llm.quality_rules import evaluate_documents
from fleetledger.llm.substring_dedup import remove_repeated_spans
from fleetledger.llm.token_files import read_token_files, write_token_files
from fleetledger.llm.tokenizer import resolve_tokenizer_path
from fleetledger.sources.exports import repartition_if_small, table_path
from fleetledger.sources.workspace import create_temp_folder

_MIN_GOOD_SCORE = 0.3
_NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), by="doc_id"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_documents(spark, data_dir),
        tokenizer_path or resolve_tokenizer_path(),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A fifth of the ids are held out, and their labels are never used."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)
    model = train_quality_model(
        docs, spark.read.parquet(table_path(data_dir, "labels")).where(~is_held_out)
    )
    predicted = (col("score") >= _MIN_GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, keeping the largest id in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, then read the records back and return their metadata."""
    output = output or create_temp_folder(spark, "archive")
    web_archives.write_packages(
        spark.read.parquet(table_path(data_dir, "pages")), output
    )
    records_df = web_archives.read_records(
        web_archives.read_index(web_archives.list_packages(spark, output))
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules. No shuffle is needed."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_documents(
        spark.read.parquet(table_path(data_dir, "documents"))
    )
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_chars"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_path)


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    pieces_df = split_into_pieces(docs, tokenizer_path or resolve_tokenizer_path())
    return pack_best_fit(
        pieces_df.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_spans(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace(
            sanitize_text(), f"{WHITESPACE_PATTERN}{{2,}}|[\\x09-\\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output = output or create_temp_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output,
        tokenizer_path or resolve_tokenizer_path(),
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("packed_ids"))
        .drop("packed_ids")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return find_jaccard_components(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
