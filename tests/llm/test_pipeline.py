"""End-to-end tests for the five-stage corpus pipeline, checking each stage against the previous stage's output."""

import json
from pathlib import Path

import pytest

import corpus_pipeline
from finstress.llm.tables import CORPUS_SCHEMAS
from finstress.plans.runs import RunOptions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows

NOTICE = generate_text(999, 60)


def write_source_tables(spark, source_dir, docs_df, positive_ids):
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    create_df(
        spark, [(n, 1) for n in positive_ids], CORPUS_SCHEMAS["labels"]
    ).write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


def test_every_stage_produces_expected_output(spark, tmp_path, output):
    clean = {
        n: f"{generate_text(n, 60)}\n{generate_text(1000 + n, 60)}" for n in range(300)
    }
    texts = {
        n: f"{text}\n{NOTICE}" if n % 10 == 5 else text for n, text in clean.items()
    }
    # Synthetic low-quality text, exact and near duplicates, and a document containing only the boilerplate notice.
    low_quality = {
        n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(300, 350)
    }
    duplicates = {400: clean[1], 401: clean[1], 402: clean[2] + " More.", 403: NOTICE}
    rows = [
        (n, text, "en", "aab"[n % 3], len(text))
        for n, text in (texts | low_quality | duplicates).items()
    ]
    source_dir = write_source_tables(
        spark, tmp_path / "source", documents(spark, rows), range(0, 300, 3)
    )

    packed_df = corpus_pipeline.run(spark, source_dir, output)
    filtered_df, line_deduped_df, deduped_df, mixed_df = (
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert row_multiset(filtered_df) == row_multiset(
        row for row in rows if row[0] not in low_quality
    )
    expected = {
        n: text for n, text in (clean | duplicates | {5: texts[5]}).items() if n != 403
    }
    assert row_multiset(line_deduped_df, "doc_id", "text", "n_chars") == row_multiset(
        (n, text, len(text)) for n, text in expected.items()
    )
    assert row_multiset(deduped_df) == row_multiset(
        line_deduped_df.filter("doc_id < 300")
    )
    assert row_multiset(mixed_df).keys() < row_multiset(deduped_df).keys()
    assert [row_multiset(mixed_df, "source")[name,] for name in "ab"] == pytest.approx(
        [100, 200], abs=2
    )
    assert row_multiset(packed_df, "doc_id") == row_multiset(mixed_df, "doc_id")
    assert max(row["offset"] + row["length"] for row in collect_rows(packed_df)) <= 4096


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    source_dir = write_source_tables(
        spark, tmp_path / "source", documents(spark, [(1, "a"), (2, "b")]), []
    )
    started_stages = []

    def first_stage(spark, docs_df, sf_dir):
        started_stages.append("first")
        return docs_df.filter("doc_id = 2")

    def second_stage(spark, docs_df, sf_dir):
        started_stages.append("second")
        if started_stages.count("second") == 1:
            Path(output, "second").mkdir()
            raise OSError("made-up failure halfway through a write")
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, source_dir, output, RunOptions(retries=0))
    assert row_multiset(
        corpus_pipeline.run(spark, source_dir, output), "doc_id"
    ) == row_multiset([(2,)])
    assert started_stages == ["first", "second", "second"]
    (record_path,) = Path(output).glob("runs/*/second.json")
    assert json.loads(record_path.read_text()) == {"folder": "second-2", "rows": 1}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_tables(spark, tmp_path, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    source_dir = write_source_tables(spark, tmp_path, docs_df, [0, 4, 5, 8, 8, 9, None])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, source_dir)
        assert bool(result_df.collect()) == bool(rows)
        assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
