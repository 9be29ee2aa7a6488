"""Tests for the quality classifier: held-out accuracy, class prior estimation, and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from finstress.llm import queries
from finstress.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from finstress.llm.quality import fit_quality_model, filter_by_quality, score_quality
from finstress.llm.quality_features import extract_text_features
from finstress.llm.tables import is_held_out, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text

# Synthetic low-quality text: all caps with exclamation marks, symbol spam and a single repeated word.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " $$ "),
    lambda text: " ".join(text.split()[:1] * 60),
)


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
                if n % 4 == 0
                else generate_text(n, 60)
            ),
        )
        for n in range(1200)
    ]
    positives = [(n, generate_text(n, 60)) for n in range(2000, 2600)]
    return fit_quality_model(
        documents(spark, positives), documents(spark, corpus), sample_rows=500
    )


def test_held_out_accuracy(spark, medium_book):
    labelled_df = queries.quality_scores(spark, medium_book).join(
        read_table(spark, medium_book, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(avg("predicted"))
        .collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, small_book, output
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small_book, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{output}/labels.parquet")
    text_only_df = (
        read_table(spark, small_book, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    text_only_df.write.parquet(f"{output}/documents.parquet")
    assert row_multiset(queries.quality_scores(spark, output)) == row_multiset(
        queries.quality_scores(spark, small_book)
    )


def test_detects_low_quality_text_without_negative_labels(model):
    assert model.prior == pytest.approx(0.75, abs=0.06)
    unseen_text = generate_text(9999, 200)
    clean_score, *corrupted_scores = model.probabilities(
        pa.array([unseen_text, *(corrupt(unseen_text) for corrupt in TEXT_CORRUPTIONS)])
    ).to_pylist()
    assert clean_score > 0.9 and max(corrupted_scores) < 0.3


def test_end_of_long_text_affects_score(model):
    text_with_corrupted_tail = (
        generate_text(1, 2000) + " " + TEXT_CORRUPTIONS[0](generate_text(2, 20_000))
    )
    assert model.probabilities(pa.array([text_with_corrupted_tail]))[0].as_py() < 0.3


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_estimates_prior_of_known_mixture(prior):
    rng = np.random.default_rng(1)
    is_positive = np.concatenate((np.ones(2000, bool), rng.random(4000) < prior))
    features = np.column_stack(
        (rng.normal(is_positive[:, None], 0.25, (6000, 3)), np.ones(6000))
    )
    assert estimate_prior(
        features[:2000], features[2000:], np.full(4, 1e-4)
    ) == pytest.approx(prior, abs=0.03)


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    positives, unlabelled = np.random.default_rng(2).normal(0, 0.05, (2, 40, 300))
    weights = minimise_risk(positives, unlabelled, 0.5, np.zeros(300))
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.02
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


def test_edge_case_rows(model, odd_docs):
    scored_df = score_quality(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[0] == scores[4] > 0.7
        and scores[5] > 0.7
    )
    filtered_df = filter_by_quality(odd_docs, model)
    assert row_multiset(filtered_df, "doc_id", "score") == row_multiset(
        (row.doc_id, "extra") for row in rows if row.score >= 0.7
    )


def test_keeps_all_non_blank_documents_without_positive_examples(odd_docs, no_docs):
    model = fit_quality_model(no_docs, odd_docs)
    assert filter_by_quality(odd_docs, model).count() == len(EDGE_CASE_ROWS) - 3
    assert score_quality(no_docs, fit_quality_model(no_docs, no_docs)).count() == 0
