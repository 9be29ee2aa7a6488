"""Distribute skewed keys, such as a pooled account, across tasks when rows cannot be pre-aggregated.

Skewed keys are detected from a small sample of the table. The sample only affects partitioning: no rows are
dropped, and results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, pmod, struct, xxhash64

from finstress.cluster.sieve import split_by_bloom_filter
from finstress.functions.formulas import named, project

# Target rows per block when splitting a skewed key.
BLOCK_ROWS = 25_000

SAMPLES_PER_BLOCK = 256

# Approximate maximum rows per task when sorting individual transactions.
TASK_ROWS = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return enough partitions for ``TASK_ROWS`` rows each. Spark sizes by compressed bytes and never adds any."""
    if row_count is None:
        row_count = df.count()
    return max(get_shuffle_partitions(df.sparkSession), 1 + row_count // TASK_ROWS)


def get_max_blocks(spark: SparkSession) -> int:
    """Return the block count above which the block size grows: two per shuffle partition, and at least 1000.

    This way an unsplit key adds at most half a partition's rows to a task, and the sample and broadcast sizes
    scale with the session configuration rather than the table size.
    """
    return max(2 * get_shuffle_partitions(spark), 1000)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "transaction_id",
    block_rows: int = BLOCK_ROWS,
    on_demand: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with one row per join key.

    If either side is within Spark's broadcast threshold, this is a plain join. Otherwise rows with skewed keys
    are salted by their unique ``row_id``, and only those keys' lookup rows are replicated, once per salt.
    Use ``on_demand`` for an inner join in a view: queries that read no lookup columns then avoid shuffling the rows.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return df.join(lookup_df, keys, how)
    skewed_keys_df = broadcast(find_skewed_keys(df, keys, row_id, block_rows))

    # Compare keys as a struct so that skewed null keys, which a left join preserves, are also salted.
    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.withColumn("_key", struct(*keys)).join(
            skewed_keys_df, "_key", "left"
        )
        return joined_df.select(*side_df.columns, *named(_salt=salt_expr))

    salted_df = add_salt(df, f"if(_salts IS NULL, 0, pmod(hash({row_id}), _salts))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    if on_demand and how == "inner":
        return _join_by_match_count(salted_df, replicated_df, lookup_df, keys).drop(
            "_salt"
        )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _join_by_match_count(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Inner join salted rows in two branches, at the cost of counting the lookup matches per key.

    Rows with exactly one match are left joined to ``replicated_df``. If no lookup columns are read, Spark eliminates
    that join along with the skew detection scans. The other branch always runs, so it does not use salts. Instead,
    both of its sides are Bloom filtered to drop unmatched rows before the shuffle, however many there are.
    """
    non_null_df = salted_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    all_keys_df = project(non_null_df, *keys, _partners="0").unionByName(
        project(lookup_df, *keys, _partners="1")
    )
    missing_or_duplicate_keys_df = (
        all_keys_df.groupBy(*keys)
        .agg(*named(_partners="sum(_partners)"))
        .filter("_partners <> 1")
        .select(*keys)
    )
    unresolved_df, single_match_df = split_by_bloom_filter(
        non_null_df, missing_or_duplicate_keys_df
    )
    # Spark needs shuffle statistics on the filtered lookup before it can broadcast it or split a skewed join.
    filtered_lookup_df = split_by_bloom_filter(lookup_df, missing_or_duplicate_keys_df)[
        0
    ].hint("rebalance")
    candidates_df, _ = split_by_bloom_filter(
        unresolved_df, filtered_lookup_df.select(*keys)
    )
    joined_df = single_match_df.join(
        replicated_df.dropDuplicates([*keys, "_salt"]), [*keys, "_salt"], "left"
    )
    return joined_df.unionByName(candidates_df.join(filtered_lookup_df, keys))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return keys that fill at least one block, as a ``_key`` struct and a ``_salts`` count (at most one per block)."""
    return (
        sample_by_hash(df, row_id, block_rows)
        .groupBy(struct(*keys).alias("_key"))
        .agg(*named(_salts=f"1 + count(*) div {SAMPLES_PER_BLOCK}"))
        .filter("_salts > 1")
    )


def sample_by_hash(df: DataFrame, row_id: str, block_rows: int) -> DataFrame:
    """Sample about ``SAMPLES_PER_BLOCK`` rows per block. Hashing keeps the sample deterministic across task retries."""
    block_size = df.agg(
        expr(f"greatest({block_rows}, count(*) div {get_max_blocks(df.sparkSession)})")
    ).scalar()
    return df.filter(pmod(xxhash64(expr(row_id)), block_size) < SAMPLES_PER_BLOCK)
