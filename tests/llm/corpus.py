"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.exports import table_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "kept",
    "removed",
    "rank",
    "first",
    "verdict",
    "words",
    "count",
)

_VOCABULARY = list(
    map(
        "".join,
        product(
            ["ka", "Lo", "mü", "né", "si"], "bdfgklmnprst", ["a", "en", "ió", "us"]
        ),
    )
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text with eight words per sentence and forty words per line."""
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    separators = (
        ".\n" if position % 40 == 0 else ". " if position % 8 == 0 else " "
        for position in range(1, n_words + 1)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(split_words(text))
    )


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long texts, unusual whitespace, ties, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "two  words"),
        (7, "École no-break em\x1cunit\x85next \x00nul"),
        (8, "école no-break em\x1cunit\x85next \x00nul"),
        (
            9,
            "it's  they'LL\n\n\nwe've   <|endoftext|> x<|endoftext|>y 12345 3.14, ?! 日本語。 🙂🙂  \n",
        ),
        (10, " leading and trailing   \u3000 é ÷ "),
        (11, "x" * 30_000),
        (12, generate_prose(12, 30_000)),
        (13, "la " * 200),
        (14, "la " * 120),
        (20, generate_prose(20, 90)),
        (20, generate_prose(20, 90)),
        (21, generate_prose(21, 70)),
        (21, generate_prose(22, 70)),
        (None, generate_prose(21, 70)),
        (None, generate_prose(23, 60)),
        (None, None),
        (-(2**63), generate_prose(24, 55)),
        (2**63 - 1, generate_prose(24, 55)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return _table(spark, rows, {"doc_id": "int64", "text": "string"})


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return _table(spark, rows, {"page_id": "int64", "url": "string", "html": "string"})


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def corpus_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement over the corpus tables in a data folder and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).fetchall()


def _table(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, str]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).coalesce(3)
