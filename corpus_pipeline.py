"""From raw documents to packed training sequences: clean, deduplicate three ways, and pack.

Each stage takes the documents that the one before it kept. All but the last return the columns that
they were given, with ``n_chars`` brought up to date where they change a text. Other columns, whatever
their names, pass through untouched, nulls included. A null text counts as empty, and an empty table
gives an empty one. Repeated rows become one in the two stages that remove copies.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fleetledger.llm.exact_dedup import drop_exact_duplicates
from fleetledger.llm.frames import lasting, limit_arrow_batch_size, step
from fleetledger.llm.jaccard_join import drop_near_duplicates
from fleetledger.llm.packing import pack_best_fit, split_into_pieces
from fleetledger.llm.quality_rules import clean_documents
from fleetledger.llm.queries import read_documents
from fleetledger.llm.substring_dedup import deduplicate_substrings
from fleetledger.llm.tokenizer import resolve_tokenizer_path
from fleetledger.session import get_session
from fleetledger.sources.workspace import short_lived_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    return _refresh_char_count(clean_documents(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left with no words."""
    return _refresh_char_count(deduplicate_substrings(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a 2,048-token sequence and return it with its ``packed_ids`` and their checksum.

    A sequence consists of its pieces' token ids ordered by offset; ``assemble_sequences`` merges them into one row.
    """
    return pack_best_fit(split_into_pieces(docs, resolve_tokenizer_path())).withColumn(
        "ids_crc32", crc32("packed_ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, packing_stage) = STAGES
    with short_lived_steps():
        for _, stage in filter_stages:
            docs = step(stage(spark, docs, sf_dir))
        return lasting(packing_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the placed pieces with their token ids"
    )
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
