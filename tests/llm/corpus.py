"""Helpers for building test corpora. All words, malformed texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from finstress.llm.tables import CORPUS_SCHEMAS
from finstress.sources.tables import create_report_df

_SYLLABLES = "an ble de er fo gi ha in jo ka lo me nu or pe qui ra st th un".split()

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"row id key keep kept lines line position n_lines score prediction lang_pred size begin origin count".split(),
    *"content ids piece length offset rank part leader fingerprint text_hash shard block place others".split(),
    "dotted.name",
)


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_ROWS = [
    (0, generate_text(0, 80), "en", "web"),
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\r\n\x0b\x0c ", "en", ""),
    (4, generate_text(0, 80), "en", "books"),
    (5, generate_text(5, 40_000), "en", "books"),
    (6, "x" * 30_000, None, "web"),
    (7, "Ünï\x00cödé \x01 ΟΔΟΣ 食堂　😀 a b <|endoftext|>", "xx", None),
    (8, generate_text(8, 30), "en", "web"),
    (8, generate_text(8, 30), "en", "web"),
    (9, generate_text(9, 30), "en", "web"),
    (9, generate_text(10, 30), "en", "web"),
    (None, generate_text(11, 30), "en", "web"),
    (-(2**63), "12 + 34", "en", "😀"),
    (2**63 - 1, "one", "en", "￮"),
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return create_report_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, CORPUS_SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or "*").collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def sql_row_multiset(source: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return row_multiset(connection.sql(query).fetchall())


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer_path: str, text: str | None, end_id: int
) -> list[int]:
    """Encode the full text directly with the tokenizer library and append ``end_id``."""
    return [
        *_tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
