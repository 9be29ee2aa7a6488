"""End-to-end tests of every CLI command on small synthetic inputs."""

import pytest

from finstress.llm.cli import main
from finstress.llm.tables import CORPUS_SCHEMAS
from finstress.llm.token_files import read_token_files
from tests.llm.corpus import (
    row_multiset,
    documents,
    create_df,
    reference_token_ids,
    generate_text,
)

ROWS = [
    (1, "menu\nthe red house", "en", "a"),
    (2, "Menu\nthe red house", "en", "a"),
    (3, "das rote Haus", "de", "b"),
]


@pytest.fixture
def stored(tmp_path_factory):
    def write_parquet(df):
        path = str(tmp_path_factory.mktemp("input") / "table")
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def corpus(spark, stored):
    return stored(documents(spark, ROWS))


@pytest.fixture
def result_of(spark, output):
    def run_command(command, input_path, *options):
        main([command, input_path, output, *options], spark)
        return spark.read.parquet(output)

    return run_command


def test_extract(spark, stored, result_of):
    page = f"<nav><a href='/'>Home</a></nav><article><p>{generate_text(1, 80)}</p></article>"
    texts = result_of(
        "extract", stored(create_df(spark, [(1, None, page)], CORPUS_SCHEMAS["pages"]))
    )
    assert row_multiset(texts) == row_multiset([(1, None, generate_text(1, 80))])


def test_filter_quality(spark, stored, result_of):
    corpus = stored(documents(spark, [*ROWS, (4, " ")]))
    trusted = stored(documents(spark, ROWS[:1]))
    assert row_multiset(
        result_of("filter-quality", corpus, "--trusted", trusted), "doc_id"
    ) == row_multiset([(1,), (2,), (3,)])


def test_tag_languages(corpus, result_of):
    tagged = result_of("tag-languages", corpus, "--labelled", corpus)
    assert row_multiset(tagged, "doc_id", "lang_pred") == row_multiset(
        [(1, "en"), (2, "en"), (3, "de")]
    )


def test_dedup_lines(corpus, result_of):
    cleaned = result_of("dedup-lines", corpus, "--min-documents", "2", "--drop-first")
    assert row_multiset(cleaned, "doc_id", "text") == row_multiset(
        [(1, ""), (2, ""), (3, "das rote Haus")]
    )


def test_dedup_documents(corpus, result_of):
    assert row_multiset(result_of("dedup-documents", corpus), "doc_id") == row_multiset(
        [(1,), (3,)]
    )


def test_mix(spark, stored, corpus, result_of):
    weights = stored(create_df(spark, [("b", 1.0)], "source string, weight double"))
    assert row_multiset(
        result_of("mix", corpus, "--weights", weights, "--max-epochs", "2"), "doc_id"
    ) == {(3,): 2}


def test_tokenize(spark, corpus, output, byte_tokenizer):
    main(
        ["tokenize", corpus, output, "--tokenizer", byte_tokenizer, "--end-id", "2"],
        spark,
    )
    expected = (
        (doc_id, len(reference_token_ids(byte_tokenizer, text, 2)))
        for doc_id, text, *_ in ROWS
    )
    assert row_multiset(
        read_token_files(spark, output), "doc_id", "n_tokens"
    ) == row_multiset(expected)


def test_pack(corpus, result_of, byte_tokenizer):
    (sequence,) = result_of(
        "pack", corpus, "--tokenizer", byte_tokenizer, "--end-id", "2"
    ).collect()
    expected_ids = [
        token
        for doc_id in sequence.doc_ids
        for token in reference_token_ids(byte_tokenizer, ROWS[doc_id - 1][1], 2)
    ]
    assert sorted(sequence.doc_ids) == [1, 2, 3]
    assert sequence.ids == b"".join(
        token.to_bytes(4, "little") for token in expected_ids
    )


@pytest.mark.parametrize(("options", "score"), [([], 2.0), (["--exact"], 2 * 256**2)])
def test_search(spark, stored, result_of, options, score):
    vectors = create_df(
        spark, [(1, [1, 0]), (2, [2, 1]), (3, [0, 1])], CORPUS_SCHEMAS["embeddings"]
    )
    queries = stored(vectors.filter("vec_id = 1"))
    neighbors = result_of(
        "search", stored(vectors), "--queries", queries, "--count", "1", *options
    )
    assert row_multiset(neighbors) == row_multiset([(1, 1, 2, score)])
