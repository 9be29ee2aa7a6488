"""Binary storage for a tokenized corpus, with random access to individual tokens.

A corpus directory contains the token files in ``codes/`` and a Parquet table with one row per file in ``manifest/``.
The manifest is written last, so its presence marks the corpus as complete. A token file consists of:

- a JSON header, padded with spaces to 256 bytes;
- the document ids and their token offsets, as little-endian 64-bit integers;
- the tokens as directly addressable codes (see ``direct_codes``), and a trailing newline.

The files are written with Spark's text writer because it copies bytes unchanged and commits on any file system.
The writer also adds the trailing newline and the ``.txt`` extension.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    from_json,
    lit,
    substring,
    substring_index,
)

from finstress.llm import direct_codes
from finstress.llm.ragged import to_binary_array, lengths_to_offsets
from finstress.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts, broadcast_tokenizer
from finstress.llm.workers import (
    SLICE_BYTES,
    prepare_workers,
    release_memory,
    text_slices,
)

FORMAT = "direct-codes-1"
_HEADER_BYTES = 256
# ``part`` is the range partition written by one task; ``offset`` is the file's token offset within that partition.
_HEADER_SCHEMA = "part int, offset bigint, n_docs bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_INTEGER = np.dtype("<i8")


class TokenFile:
    """A parsed token file with its ``header``, ``doc_ids``, per-document token offsets (``bounds``) and ``tokens``."""

    def __init__(self, content):
        self.header = json.loads(bytes(content[:_HEADER_BYTES]))
        if self.header.get("format") != FORMAT:
            raise ValueError(f"not a token file of format {FORMAT}")
        n_docs = self.header["n_docs"]
        words = np.frombuffer(
            content,
            _INTEGER,
            (len(content) - _HEADER_BYTES) // _INTEGER.itemsize,
            _HEADER_BYTES,
        )
        self.doc_ids = pa.array(
            words[:n_docs], mask=np.arange(n_docs) < self.header["n_null_ids"]
        )
        self.bounds = words[n_docs : 2 * n_docs + 1]
        self.tokens = direct_codes.DirectCodes(
            words[2 * n_docs + 1 :].view(direct_codes.WORD)
        )

    @classmethod
    def open(cls, path: str) -> TokenFile:
        """Memory-map a local file, as a training job's data loader would."""
        return cls(np.memmap(path, mode="r"))


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    ``corpus_dir`` must not already contain a corpus. Files roll over soon after reaching ``file_tokens``, always at a
    document boundary. A null or empty text encodes to just ``end_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered by text. Empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _PartWriter(TaskContext.get().partitionId())
        for batch in batches:
            for row_slice in text_slices(
                batch["text"], min(2 * SLICE_BYTES, file_tokens)
            ):
                tokens, offsets = encode_texts(
                    tokenizer_broadcast.value,
                    batch["text"][row_slice],
                    end_id,
                    cache_bits=21,
                )
                writer.add(batch["doc_id"][row_slice], tokens, offsets)
                if writer.pending_tokens >= file_tokens:
                    yield writer.close_file()
        if writer.pending_tokens:
            yield writer.close_file()
        release_memory()

    (
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_partition, "content binary")
        .selectExpr("string(content)")
        .write.option("maxRecordsPerFile", 1)
        .text(f"{corpus_dir}/codes", compression="none", lineSep="\n")
    )
    header = from_json(
        substring("content", 1, _HEADER_BYTES).cast("string"), _HEADER_SCHEMA
    )
    headers = (
        _read_binary_files(spark, f"{corpus_dir}/codes")
        .select("file", header.alias("header"))
        .select("file", "header.*")
    )
    headers.write.parquet(f"{corpus_dir}/manifest")
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per ``file`` with its header fields and ``start``, its global token offset."""
    manifest = spark.read.schema(f"file string, {_HEADER_SCHEMA}").parquet(
        f"{corpus_dir}/manifest"
    )
    return _with_global_offset(manifest, manifest)


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    prepare_workers(spark)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_py())
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids,
                        "part": np.full(
                            len(file.doc_ids), file.header["part"], np.int32
                        ),
                        "offset": file.header["offset"] + file.bounds[:-1],
                        "n_tokens": np.diff(file.bounds),
                        "ids": to_binary_array(
                            file.tokens.decode().astype(TOKEN_ID_DTYPE, copy=False),
                            file.bounds,
                        ),
                    }
                )

    schema = "doc_id bigint, part int, offset bigint, n_tokens bigint, ids binary"
    docs = _read_binary_files(spark, f"{corpus_dir}/codes").mapInArrow(
        decode_files, schema
    )
    return _with_global_offset(docs, read_manifest(spark, corpus_dir)).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def read_tokens_at(
    spark: SparkSession, corpus_dir: str, positions: Sequence[int]
) -> DataFrame:
    """Return ``position`` and ``token_id`` for the requested positions, skipping any that are out of range.

    Only the files containing those positions are read, and only the requested tokens are decoded.
    """
    prepare_workers(spark)
    requested = np.unique(np.asarray(positions, np.int64))
    requested_col = lit(requested.tolist()).cast("array<bigint>")
    contains_position = exists(
        requested_col,
        lambda pos: (pos >= col("start")) & (pos < col("start") + col("n_tokens")),
    )
    start_by_file = dict(
        read_manifest(spark, corpus_dir)
        .filter(contains_position)
        .select("file", "start")
        .collect()
    )

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
                tokens = TokenFile(content.as_py()).tokens
                start = start_by_file[file_name]
                matched = requested[
                    (requested >= start) & (requested < start + len(tokens))
                ]
                yield pa.record_batch(
                    {
                        "position": matched,
                        "token_id": tokens.take(matched - start).astype(np.int64),
                    }
                )

    files = _read_binary_files(
        spark, [f"{corpus_dir}/codes/{file_name}" for file_name in start_by_file]
    )
    return files.mapInArrow(lookup_tokens, "position bigint, token_id bigint")


def _read_binary_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile").select(
        substring_index("path", "/", -1).alias("file"), "content"
    )


def _with_global_offset(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global offsets. There is at most one ``part`` per shuffle partition."""
    totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    return (
        df.join(broadcast(part_offsets), "part")
        .withColumn("start", col("base") + col("offset"))
        .drop("base")
    )


class _PartWriter:
    """Buffers one partition's encoded documents and serialises them one file at a time."""

    def __init__(self, part: int):
        self._part, self._offset = part, 0
        self._pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        self.pending_tokens = 0

    def add(self, doc_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._pending.append((doc_ids, tokens, np.diff(offsets)))
        self.pending_tokens += len(tokens)

    def close_file(self) -> pa.RecordBatch:
        doc_id_batches, token_batches, length_batches = zip(*self._pending)
        doc_ids = pa.concat_arrays(doc_id_batches)
        header = {
            "format": FORMAT,
            "part": self._part,
            "offset": self._offset,
            "n_docs": len(doc_ids),
            "n_null_ids": doc_ids.null_count,
            "n_tokens": self.pending_tokens,
            "first_doc_id": doc_ids[0].as_py(),
            "last_doc_id": doc_ids[-1].as_py(),
        }
        sections = (
            json.dumps(header).encode().ljust(_HEADER_BYTES),
            doc_ids.fill_null(0).to_numpy().astype(_INTEGER).tobytes(),
            lengths_to_offsets(np.concatenate(length_batches))
            .astype(_INTEGER)
            .tobytes(),
            direct_codes.encode(np.concatenate(token_batches)),
        )
        self._offset += self.pending_tokens
        self._pending, self.pending_tokens = [], 0
        return pa.record_batch({"content": pa.array([b"".join(sections)], pa.binary())})
