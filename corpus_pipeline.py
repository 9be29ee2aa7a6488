"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source directory. All stages except the last
preserve their input columns, including extra ones, and every stage returns an empty result for empty input.
Run it with ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, struct

from finstress.cluster.folders import HadoopPath
from finstress.cluster.scratch import create_scratch_dir
from finstress.llm import line_dedup, mixing, near_duplicates, packing, quality
from finstress.llm.minhash import Similarity
from finstress.llm.tables import read_table, get_tokenizer_path, get_trusted_documents
from finstress.llm.words import WHITE_SPACE
from finstress.plans.runs import RunOptions, open_run
from finstress.session import build_session
from finstress.sources.tables import fingerprint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on trusted documents versus the full corpus.

    Null or blank text is rejected, the score threshold is inclusive, and duplicate rows get the same result.
    """
    model = quality.fit_quality_model(
        get_trusted_documents(docs, read_table(spark, sf_dir, "labels")), docs
    )
    return quality.filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines found in ten or more documents, and drop documents that become blank.

    ``n_chars`` is recomputed. Text that is already null or blank is unchanged, and duplicate rows count as one document.
    """
    passthrough_cols = docs.drop("text").columns
    nested_df = docs.select(
        "doc_id",
        "text",
        struct(*(f"`{name}`" for name in passthrough_cols)).alias("others"),
    )
    deduped_df = line_dedup.drop_repeated_lines(
        nested_df, min_documents=10, keep_first=True
    )
    filtered_df = deduped_df.filter(
        (col("n_dropped") == 0) | (btrim("text", lit(WHITE_SPACE)) != "")
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return filtered_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Documents with no words or no id are never treated as near-duplicates. Rows that share an id are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(
        docs, Similarity(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents for up to three epochs, with source weights that cycle through 1, 2 and 3.

    Null is treated as its own source. Documents with no words contribute nothing to the mix and are dropped.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)), max_epochs=3
    ).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token ids, into sequences of at most 4096 tokens.

    Null or empty text yields only the EOS token, and duplicate rows are each packed separately.
    """
    packed_df = packing.pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the stages on ``documents``, materializing each result under ``output`` or a scratch directory.

    Each completed stage is recorded with its directory and row count. An interrupted run resumes after its last
    completed stage when restarted with the same input and output.
    """
    output = output or create_scratch_dir(spark, "corpus")
    run_identity = {
        "stages": [name for name, _ in STAGES],
        "input": fingerprint(spark, sf_dir, "documents", "labels"),
    }
    docs = read_table(spark, sf_dir, "documents")
    with open_run(spark, output, run_identity, options) as journal:
        for name, stage in STAGES:
            record = journal.step(
                name,
                partial(
                    _write_stage, partial(stage, spark, docs, sf_dir), output, name
                ),
            )
            docs = spark.read.parquet(f"{output}/{record['folder']}")
    return docs


def _write_stage(
    compute: Callable[[], DataFrame], output: str, name: str
) -> dict[str, str | int]:
    """Write a stage's result under ``name``, adding an attempt suffix if needed to avoid overwriting earlier output."""
    df = compute()
    spark = df.sparkSession
    candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    folder = next(
        candidate
        for candidate in candidates
        if not (HadoopPath(spark, output) / candidate).exists()
    )
    df.write.parquet(f"{output}/{folder}")
    return {"folder": folder, "rows": spark.read.parquet(f"{output}/{folder}").count()}


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder that receives one table per stage; an unfinished run there is resumed",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
