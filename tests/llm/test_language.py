"""Language identification tests: cross-parsing against brute-force substring search, and held-out accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from finstress.llm import language, queries
from finstress.llm.cross_parsing import (
    WINDOW_BYTES,
    TextWindows,
    count_phrases,
    build_suffix_automaton,
)
from finstress.llm.language import fit_language_model, identify_languages
from finstress.llm.tables import is_held_out, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text

# Syllables for synthetic languages, two of which share an alphabet.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu".split(),
    "bb": "ak ik uk at it ut kt".split(),
    "cy": "да не жи ст во".split(),
    "ha": list("食堂山川日月"),
}


def count_phrases_brute_force(sample: bytes, text: bytes) -> int:
    phrase_count = 0
    for start in range(0, len(text), WINDOW_BYTES):
        remaining = text[start : start + WINDOW_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            remaining = remaining[length:]
            phrase_count = phrase_count + 1
    return phrase_count


@given(
    st.text("abc", min_size=1, max_size=80),
    st.lists(st.text("abcd", max_size=60), max_size=5),
    st.integers(1, 30),
)
@settings(deadline=None, database=None)
def test_suffix_automaton_finds_longest_matches(sample, texts, repeats):
    texts = [text.encode() * repeats for text in texts]
    transitions = build_suffix_automaton(sample.encode())
    phrase_counts = count_phrases(
        transitions, TextWindows.of([np.frombuffer(text, np.uint8) for text in texts])
    )
    assert phrase_counts.tolist() == [
        count_phrases_brute_force(sample.encode(), text) for text in texts
    ]
    assert len(transitions) <= 3 * len(sample)


def test_held_out_accuracy(spark, medium_book):
    joined = queries.predicted_languages(spark, medium_book).join(
        read_table(spark, medium_book, "documents"), "doc_id"
    )
    assert (
        joined.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_book, output):
    docs = read_table(spark, small_book, "documents").repartition(5)
    docs = docs.withColumn("lang", when(is_held_out(), "other").otherwise(col("lang")))
    docs.write.parquet(f"{output}/documents.parquet")
    assert row_multiset(queries.predicted_languages(spark, output)) == row_multiset(
        queries.predicted_languages(spark, small_book)
    )


def test_handles_class_imbalance_and_scores_full_text(spark):
    train_rows = [(n, generate_text(n, 40, SYLLABLES["aa"]), "aa") for n in range(2000)]
    train_rows += [
        (-n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n in range(1, 6)
        for lang in ("bb", "cy", "ha")
    ]
    model = fit_language_model(documents(spark, train_rows), sample_documents=100)
    assert 15_000 < model.sample_lengths[0] < 25_000
    test_rows = [
        (n, generate_text(5000 + n, 12, SYLLABLES[lang]).upper(), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    test_rows.append(
        (
            0,
            generate_text(1, 3000, SYLLABLES["aa"])
            + generate_text(2, 30_000, SYLLABLES["bb"]),
            "bb",
        )
    )
    assert (
        identify_languages(documents(spark, test_rows), model)
        .filter("lang <> lang_pred")
        .count()
        == 0
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert row_multiset(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == {("aa", 0.5): 2}


def test_handles_edge_case_rows(odd_docs):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs))
    assert sorted(predictions.columns) == sorted(odd_docs.columns)
    rows = predictions.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        1,
        2,
        3,
        -(2**63),
    }
    assert all(
        row.lang_pred == row.lang for row in rows if row.doc_id in (0, 5, 7, None)
    )


def test_empty_table(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert row_multiset(identify_languages(odd_docs, model), "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_ROWS)
    }
    assert identify_languages(no_docs, model).count() == 0


def test_rejects_model_too_large_to_broadcast(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(odd_docs)
