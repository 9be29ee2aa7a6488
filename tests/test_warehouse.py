"""Tests for warehouse publishing, updates and appends, Bloom filtering, and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from finstress.cluster.scratch import ScratchSpace, get_checkpoint_dir
from finstress.cluster.sieve import split_by_bloom_filter
from finstress.sources.warehouse import Warehouse
from tests.support import get_data_file_mtimes


@pytest.fixture
def pairs(spark):
    return lambda values_sql: spark.sql(
        f"SELECT int(key) AS key, value FROM VALUES {values_sql} AS rows (key, value)"
    )


def read_stored_values(warehouse):
    return sorted(row.value for row in warehouse.table("t").collect())


def test_writes_are_not_visible_until_published(spark, output, pairs):
    for value in ("first", "second"):
        writer = Warehouse(spark, output)
        writer.replace("t", pairs(f"(1, '{value}')"))
        writer.publish()
    assert read_stored_values(writer.previous()) == ["first"]
    for value in ("abandoned", "abandoned again"):
        Warehouse(spark, output).replace("t", pairs(f"(1, '{value}')"))
    assert read_stored_values(Warehouse(spark, output)) == ["second"]


def test_concurrent_writers_cannot_publish_same_version(spark, output):
    first_writer = Warehouse(spark, output)
    second_writer = Warehouse(spark, output)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_published_version_is_immutable(spark, output, pairs):
    writer = Warehouse(spark, output)
    writer.replace("t", pairs("(1, 'first')"))
    writer.publish()
    snapshot_df = Warehouse(spark, output).table("t")
    for value in ("second", "third"):
        writer.update("t", ["key"], pairs(f"(1, '{value}')"))
        writer.publish()
    writer.replace("t", pairs("(1, 'unpublished')"))
    assert snapshot_df.first().value == "first" and read_stored_values(
        Warehouse(spark, output, 1)
    ) == ["first"]


@pytest.mark.parametrize("expected_rows", [5, 10**6])
def test_update_upserts_and_deletes_by_key(spark, output, pairs, expected_rows):
    warehouse = Warehouse(spark, output)
    warehouse.replace_by_key(
        "t",
        pairs("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"),
        "key",
        expected_rows,
    )
    warehouse.publish()
    original_mtimes = get_data_file_mtimes(output)

    warehouse.update("t", ["key"], pairs("(1, 'f')"), scope=pairs("(1, ''), (2, '')"))
    warehouse.publish()
    assert read_stored_values(warehouse) == ["d", "e", "f"]
    warehouse.update("t", ["key"], pairs("(2, 'g'), (NULL, 'h'), (4, 'i')"))
    warehouse.publish()
    assert read_stored_values(Warehouse(spark, output)) == ["d", "f", "g", "h", "i"]
    assert read_stored_values(warehouse.previous()) == ["d", "e", "f"]
    assert original_mtimes.items() <= get_data_file_mtimes(output).items()


@pytest.mark.parametrize(
    "named", ["(1, ''), (NULL, '')", "(1, ''), (1, ''), (2, ''), (NULL, '')"]
)
def test_revise_some_or_all_buckets(spark, output, pairs, named):
    warehouse = Warehouse(spark, output)
    warehouse.replace_by_key(
        "t", pairs("(1, 'a'), (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'b')"), "key", 20_000
    )
    warehouse.revise(
        "t", pairs(named).select("key"), lambda df: df.filter("value <> 'b'")
    )
    assert read_stored_values(warehouse) == ["a", "a", "c"]
    stamp = warehouse.stamp("t")
    warehouse.revise("t", pairs(named).select("key").filter("false"), lambda df: df)
    assert warehouse.stamp("t") == stamp


@pytest.mark.parametrize(
    ("size", "key"), [(0, "id"), (600, "NULL"), (600, "7"), (600, "nullif(id % 3, 0)")]
)
def test_base_preserves_rows_with_null_or_duplicate_keys(spark, output, size, key):
    warehouse = Warehouse(spark, output)
    df = spark.range(size).selectExpr(f"string({key}) AS key", "id AS value")
    warehouse.replace_as_base("t", df, "key")
    assert read_stored_values(warehouse) == list(range(size))
    assert warehouse.table("t", only=df.select("key")).count() == size


def test_update_rewrites_only_affected_partition_and_read_uses_single_scan(
    spark, output, pairs
):
    warehouse = Warehouse(spark, output)
    warehouse.update("t", ["key"], pairs("(0, 'small at first')"))
    warehouse.update(
        "t", ["key"], spark.range(40_000).selectExpr("int(id) AS key", "'old' AS value")
    )
    for key in (1, 2, 3):
        files_before = set(warehouse.table("t").inputFiles())
        warehouse.update("t", ["key"], pairs(f"({key}, 'new')"))
        warehouse.publish()
        assert (
            len(files_before) == 13
            and len(set(warehouse.table("t").inputFiles()) - files_before) == 1
        )
    assert (
        len(warehouse.table("t", only=pairs("(7, '')").select("key")).inputFiles()) == 1
    )
    plan = warehouse.table("t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan

    active_dirs = {
        str(Path(urlparse(file).path).parent)
        for file in warehouse.table("t").inputFiles()
    }
    assert (
        set(warehouse.expired(keep_versions=1))
        == {str(Path(file).parent) for file in get_data_file_mtimes(output)}
        - active_dirs
    )
    assert [len(warehouse.expired(keep_versions)) for keep_versions in (1, 2, 9)] == [
        4,
        3,
        2,
    ]


def test_updates_supersede_base_rows_without_rewriting_base(spark, output, pairs):
    warehouse = Warehouse(spark, output)
    warehouse.replace_as_base(
        "t",
        spark.range(2000).selectExpr("int(nullif(id, 0)) AS key", "'old' AS value"),
        "key",
    )
    warehouse.publish()
    base_dirs = {str(Path(file).parent) for file in get_data_file_mtimes(output)}
    for values_sql in ("(1, 'a'), (5000, 'b')", "(1, 'c'), (NULL, 'd')"):
        warehouse.update("t", ["key"], pairs(values_sql))
        warehouse.publish()
    assert read_stored_values(Warehouse(spark, output)) == [
        "b",
        "c",
        "d",
        *["old"] * 1998,
    ]
    assert read_stored_values(warehouse.previous()) == ["a", "b", *["old"] * 1999]
    matched_df = warehouse.table(
        "t", only=pairs("(1, ''), (1500, ''), (NULL, ''), (-1, '')").select("key")
    )
    assert sorted(row.value for row in matched_df.collect()) == ["c", "d", "old"]
    assert len(base_dirs) == 3 and base_dirs.isdisjoint(
        warehouse.expired(keep_versions=1)
    )
    with pytest.raises(ValueError, match="has a base"):
        warehouse.update(
            "t", ["key"], pairs("(1, 'e')"), scope=pairs("(1, ''), (2, '')")
        )


def test_lookup_skips_base_files_for_out_of_range_keys(spark, output, pairs):
    warehouse = Warehouse(spark, output)
    warehouse.replace_as_base("t", pairs("(10, 'least'), (20, 'greatest')"), "key")
    assert not warehouse.table(
        "t", only=pairs("(9, ''), (21, '')").select("key")
    ).inputFiles()
    boundary_keys_df = pairs("(10, ''), (20, '')").select("key")
    assert warehouse.table("t", only=boundary_keys_df).count() == 2
    # A base written in the legacy layout has no min/max key metadata.
    del warehouse.tables["t"]["base"]["span"]
    assert warehouse.table("t", only=boundary_keys_df).count() == 2


def test_update_migrates_legacy_table_layout(spark, output, pairs):
    warehouse = Warehouse(spark, output)
    warehouse.replace_by_key("t", pairs("(1, 'a'), (2, 'b'), (3, 'c')"), "key", 5000)
    warehouse.tables["t"]["key"] = warehouse.tables["t"].pop("hashed")
    warehouse.update("t", ["key"], pairs("(1, 'd')"))
    assert (
        read_stored_values(warehouse) == ["b", "c", "d"]
        and warehouse.tables["t"]["hashed"] == "key"
    )


@pytest.mark.parametrize(("max_words", "most"), [(1, 20_000), (1000, 2_500)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most
):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), max_words
    )
    assert (
        candidates_df.filter("id % 20 = 0").count() == 1000
        and candidates_df.count() <= most
    )
    assert candidates_df.count() + unmatched_df.count() == 20_000


def test_sparse_bloom_filter_has_few_false_positives(spark):
    candidates_df, _ = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20)
    )
    assert 1000 <= candidates_df.count() < 1010


def test_unpublished_append_is_never_visible(spark, output, pairs):
    for value, is_published in (
        ("a", True),
        ("lost", False),
        ("b", True),
        ("lost too", False),
    ):
        writer = Warehouse(spark, output)
        writer.append("t", pairs(f"(1, '{value}')"))
        if is_published:
            writer.publish()
    assert read_stored_values(Warehouse(spark, output)) == ["a", "b"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        path = Path(urlparse(scratch.keep(spark.range(1)).inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


@pytest.mark.parametrize(
    ("codec", "ending"), [("zstd", ".zstd.parquet"), (None, ".snappy.parquet")]
)
def test_scratch_tables_use_configured_compression_codec(spark, codec, ending):
    with ScratchSpace(spark, "test", codec) as scratch:
        for scratch_df in (
            scratch.keep(spark.range(9)),
            scratch.keep_bucketed(spark.range(9), 2, "id"),
        ):
            assert scratch_df.count() == 9 and all(
                file.endswith(ending) for file in scratch_df.inputFiles()
            )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
