"""Compression-based language identification: pick the language whose sample encodes a document in the fewest bits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    row_number,
    struct,
    when,
    xxhash64,
)

from finstress.llm.cross_parsing import (
    TextWindows,
    count_phrases,
    normalise_texts,
    build_suffix_automaton,
)
from finstress.llm.workers import map_texts, prepare_workers

UNDETERMINED = "und"

# Maximum total sample size across languages. The broadcast model takes at most 36 bytes per sample byte.
MODEL_BYTES = 4 << 20
MAX_LANGUAGES = 1024
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The name, sample length and suffix automaton of each language, sorted by name in code point order."""

    languages: list[str]
    sample_lengths: list[int]
    automata: list[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` per text. Each extra phrase in the parse halves a language's odds."""
        normalised = normalise_texts(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            windows = TextWindows.of(normalised)
            non_empty = np.flatnonzero([len(text) for text in normalised])
            pointer_bits = np.log2(np.array(self.sample_lengths) + 256)[:, None]
            bits = pointer_bits * [
                count_phrases(automaton, windows)[non_empty]
                for automaton in self.automata
            ]
            labels[non_empty] = np.array(self.languages, object)[bits.argmin(axis=0)]
            scores[non_empty] = 1 / np.exp2(
                (bits.min(axis=0) - bits) / pointer_bits.mean()
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled: DataFrame, sample_documents: int = 200, sample_bytes: int = 100_000
) -> LanguageModel:
    """Build one suffix automaton per ``lang``, on the executors, from a sample of its ``text``.

    Up to ``sample_documents`` are sampled per language by hashing ``doc_id``. They are concatenated shortest first,
    so that no single document dominates, and truncated to ``sample_bytes``. Rows with a null language or no letters
    are ignored; if no rows remain, the model has no languages.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    training_df = labelled.select(
        col("lang").cast("string"),
        _sanitised_text().alias("text"),
        xxhash64("doc_id").alias("draw"),
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    lang_counts = training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    byte_budget = min(sample_bytes, MODEL_BYTES // max(len(lang_counts), 1))

    def fit_language(sample: pa.Table) -> pa.Table:
        texts = {
            text.tobytes().strip()
            for text in normalise_texts(sample["text"].combine_chunks())
        }
        sample_text = b" ".join(sorted(texts, key=lambda text: (len(text), text)))[
            :byte_budget
        ]
        transitions = build_suffix_automaton(sample_text).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "length": [len(sample_text)],
                "moves": [transitions],
            }
        )

    # Pre-filter to a small multiple of the sample size so that the window never sorts all rows of a large language.
    automata_df = (
        training_df.join(broadcast(spark.createDataFrame(lang_counts)), "lang")
        .filter(f"pmod(draw, count) < {2 * sample_documents + 32}")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(f"place <= {sample_documents}")
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, length bigint, moves binary")
    )
    model_rows = sorted(automata_df.collect())
    automata = [np.frombuffer(row.moves, np.int32).reshape(-1, 3) for row in model_rows]
    return LanguageModel(
        [row.lang for row in model_rows], [row.length for row in model_rows], automata
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's full ``text``.

    Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
    language that sorts first. Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns pass
    through. Empty input returns no rows.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    prediction = map_texts(
        spark,
        _sanitised_text(),
        lambda texts: model_bc.value.predict(texts),
        schema,
        _SLICE_BYTES,
    )
    scored_df = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), prediction.alias("prediction")
    )
    return scored_df.select("row.*", "prediction.*")


def _sanitised_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced, or null if it contains no letters."""
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))
