"""Corpus tables, tokenizer paths and the train/holdout split shared by the built-in jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from finstress.sources.tables import source_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a table listed in ``CORPUS_SCHEMAS``, inferring the types and any extra columns from its files."""
    return spark.read.parquet(source_path(source, table_name))


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return f"{tokenizer_dir.rstrip('/')}/{file_name}"


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labelled as high quality and not held out."""
    return docs.join(
        labels.filter((col("quality") == 1) & ~is_held_out()), "doc_id", "left_semi"
    )
