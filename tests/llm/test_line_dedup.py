"""Tests for line deduplication against a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from finstress.cluster.scratch import ScratchSpace
from finstress.llm import definitions, line_dedup, queries
from finstress.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, sql_row_multiset

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows, min_documents, keep_first):
    def key(line):
        return line.encode().strip().lower()

    doc_ids_by_key, seen = defaultdict(set), set()
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_key[key(line)].add(doc_id)
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if (
                not key(line)
                or len(doc_ids_by_key[key(line)]) < min_documents
                or (keep_first and key(line) not in seen)
            ):
                kept_lines.append(line)
            seen.add(key(line))
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def make_skewed_rows():
    """Return documents where a third of the lines are variants of one hot key; others are near the threshold."""
    rng = random.Random(1)
    common_lines = [
        "Menu",
        " MENU\t",
        "menu\r",
        "\x0bmenu",
        "",
        "  ",
        "É",
        "é",
        "menu ",
    ]

    def random_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.7
            else f"line {rng.randrange(300)}"
        )

    return [
        (n, "\n".join(random_line() for _ in range(rng.choice([1, 3, 8, 64, 65, 200]))))
        for n in range(-20, 180)
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (10, True), (1, True)]
)
def test_matches_reference_implementation(
    spark, like_a_cluster, min_documents, keep_first
):
    rows = make_skewed_rows()
    deduped_df = drop_repeated_lines(documents(spark, rows), min_documents, keep_first)
    assert row_multiset(deduped_df, *RESULT_COLUMNS) == row_multiset(
        reference_line_dedup(rows, min_documents, keep_first)
    )


def test_query_matches_sql_definition(spark, medium_book):
    assert row_multiset(
        queries.deduplicated_lines(spark, medium_book)
    ) == sql_row_multiset(medium_book, definitions.DEDUPLICATED_LINES)


def test_repeats_within_one_document_count_once(spark):
    docs_df = documents(spark, [(1, "again\n" * 5000), (2, "again")])
    assert row_multiset(
        drop_repeated_lines(docs_df, 3), "n_lines", "n_dropped"
    ) == row_multiset([(5001, 0), (1, 0)])


def test_duplicate_rows_keep_first_occurrence_and_count_once(spark):
    docs_df = documents(
        spark, [(None, "shared\nown"), (None, "shared\nown"), (2, "shared")]
    )
    assert row_multiset(drop_repeated_lines(docs_df, 2), "doc_id", "text") == {
        (None, "shared\nown"): 2,
        (2, ""): 1,
    }


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    long_text = "\n".join("shared" if n == 130 else f"own {n}" for n in range(300))
    docs_df = documents(spark, [(1, "shared"), (2, long_text), (3, "alone")])
    assert [
        (row.doc_id, row.keep) for row in build_keep_bitmaps(docs_df, 2).collect()
    ] == [(2, {2: ~(1 << 2)})]


def test_hot_key_is_spread_across_partitions_with_one_shuffle(spark, like_a_cluster):
    docs_df = documents(spark, [(n, "menu") for n in range(3000)])
    with ScratchSpace(spark, "test") as scratch:
        dropped_df = line_dedup._find_lines_to_drop(
            scratch.keep(line_dedup._hash_lines(docs_df)), 10, True, scratch
        )
        plan = dropped_df._jdf.queryExecution().executedPlan().toString()
        partition_sizes = [
            row["count"]
            for row in dropped_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        re.findall(r"Exchange (\w+)partitioning", plan) == ["range"]
        and "Python" not in plan
    )
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 1000


def test_edge_case_rows(odd_docs):
    deduped_df = drop_repeated_lines(odd_docs, min_documents=2)
    expected = [
        (n, "" if n == 4 else text, (text or "").count("\n") + 1, int(n == 4))
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert row_multiset(deduped_df, *RESULT_COLUMNS) == row_multiset(expected)
    assert (
        set(deduped_df.columns) == {*odd_docs.columns, "n_dropped"}
        and deduped_df.first().keep == "extra"
    )


def test_empty_table(no_docs):
    assert drop_repeated_lines(no_docs).count() == 0
