"""Queries that run each operator on a full source table, with large outputs reduced to checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finstress.cluster.scratch import create_scratch_dir
from finstress.llm import (
    block_search,
    html_text,
    language,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
)
from finstress.llm.minhash import Similarity
from finstress.llm.near_duplicates import find_near_duplicates
from finstress.llm.tables import (
    is_held_out,
    read_table,
    get_tokenizer_path,
    get_trusted_documents,
)
from finstress.llm.token_files import read_token_files, write_token_files


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on positive labels that are not held out."""
    docs = read_table(spark, source, "documents")
    model = quality.fit_quality_model(
        get_trusted_documents(docs, read_table(spark, source, "labels")), docs
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop all lines that occur in ten or more documents, and return line counts and a checksum per document."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, source, "documents"), min_documents=10, keep_first=False
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def stored_tokens(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    corpus_dir = create_scratch_dir(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, source, "documents"), corpus_dir, tokenizer_path, end_id=2
    )
    return read_token_files(spark, corpus_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 4096 tokens and return each piece's position."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.split_into_pieces(
        read_table(spark, source, "documents"), tokenizer_path, end_id=1, capacity=4096
    )
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), capacity=4096
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(read_table(spark, source, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out."""
    docs = read_table(spark, source, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Build a graph index of all embeddings and find 20 approximate nearest neighbours for each id divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_graph_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), Similarity(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, source, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    ).usage()


def highest_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find its top five quantised inner products with all others."""
    vectors = read_table(spark, source, "embeddings")
    index = block_search.build_block_index(vectors, scale=256)
    return block_search.search_top_k(index, vectors.filter("vec_id % 50 = 0"), k=5)
