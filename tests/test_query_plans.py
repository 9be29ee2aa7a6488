"""Test physical plan properties that determine scalability on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from finstress.analytics import propagation
from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import join_lookup
from finstress.plans.models import MODEL_NAMES, Models
from finstress.queries import dashboard, quality, streams, studies
from tests.support import assert_same_rows, day, make_transaction, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize("model", MODEL_NAMES)
def test_models_use_jit_compilable_codegen(spark, small_book, settings, model):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = getattr(Models.read(spark, small_book), model)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", get_query_plan(df))
    # HotSpot does not JIT-compile methods above 8000 bytes, which makes a stage several times slower.
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(-?\d+)", get_query_plan(df, "codegen")
        )
    ]
    assert method_sizes and all(0 < size < 8000 for size in method_sizes)


def test_scoring_prunes_columns_and_pushes_down_user_filter(spark, small_book):
    plan = get_query_plan(
        Models.read(spark, small_book).stress_scores.where("user_id = 'someone'"),
        "formatted",
    )
    assert (
        "struct<user_id:string,transaction_date:date,category:string,amount:double,transaction_type:string>"
        in plan
    )
    assert plan.count("EqualTo(user_id,someone)") == 2


@pytest.mark.parametrize(
    "query",
    [
        dashboard.intervention_candidates,
        studies.profile_history,
        studies.stress_episodes,
        studies.smoothed_stress,
        studies.score_drivers,
        studies.income_shock_recovery,
        studies.calendar_filled_scores,
    ],
)
def test_per_user_queries_add_no_shuffle(spark, small_book, settings, query):
    settings(NO_BROADCAST)
    plan = re.sub(r"#\d+", "", get_query_plan(query(spark, small_book)))
    shuffles = re.findall(r"Exchange (.*), [A-Z_]+, \[plan_id", plan)
    assert sorted(shuffles) == ["hashpartitioning(user_id, 8)"] * 2 + [
        "hashpartitioning(user_id, txn_month, 8)"
    ]


def test_scoring_shuffles_totals_only_as_cents(spark, small_book, settings):
    settings(NO_BROADCAST)
    plan = get_query_plan(Models.read(spark, small_book).stress_scores, "formatted")
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert (
        "monthly_spend_cents#" in shuffled_columns
        and "monthly_spend#" not in shuffled_columns
    )


def test_velocity_partitions_by_user_and_block(spark, small_book, settings):
    settings(NO_BROADCAST)
    plan = get_query_plan(Models.read(spark, small_book).spend_velocity, "formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*amount.*\nArguments: (.*)", plan)
    assert len(shuffles) == 1 and re.match(
        r"hashpartitioning\(user_id#\d+, block", shuffles[0]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_keys_evenly(spark, settings, how):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], how, row_id="id", block_rows=300
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


def get_executed_plan_nodes(df):
    """Execute the DataFrame and yield (description, metrics) for each physical plan node."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        yield node.simpleString(100), node.metrics()


def test_open_ended_periods_generate_only_bins_with_transactions(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    transactions = [
        make_transaction(f"t{n}", f"u{n}", "2024-01-05") for n in range(20)
    ] + [make_transaction("stray", "u0", "9999-12-31")]
    periods = [
        {
            "user_id": f"u{n}",
            "start_date": day("2024-01-01"),
            "end_date": day("9999-12-31"),
        }
        for n in range(20)
    ]
    source = write_tables(
        tmp_path, raw_transactions=transactions, stress_periods=periods * 3
    )
    tagged_df = studies.tag_stress_periods(spark, source)
    bin_counts = [
        metrics.apply("numOutputRows").value()
        for name, metrics in get_executed_plan_nodes(tagged_df)
        if "Generate" in name
    ]
    assert bin_counts == [21] and tagged_df.where("in_period").count() == 21


def test_double_charges_shuffles_only_rows_with_duplicate_hashes(
    spark, small_book, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = quality.double_charges(spark, small_book)
    shuffles = [
        metrics
        for name, metrics in get_executed_plan_nodes(duplicates_df)
        if name.startswith("Exchange")
    ]
    assert [metrics.apply("shuffleRecordsWritten").value() for metrics in shuffles] == [
        duplicates_df.count()
    ]


def test_propagation_avoids_edge_shuffle_and_salts_skewed_merchant(spark, settings):
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    edges_df = spark.range(8000).selectExpr("string(id) AS user_id", "'m' AS merchant")
    with ScratchSpace(spark, "test") as scratch:
        bucketed_edges = propagation._BucketedEdges.lay_out(
            edges_df, "merchant", "user_id", 100, scratch
        )
        merchants_df = scratch.keep(
            spark.sql("SELECT 'm' AS merchant, 8000L AS link_count, 0.5D AS level")
        )
        means_df = bucketed_edges.mean_of(merchants_df, "level")
        shuffles = [
            metrics
            for name, metrics in get_executed_plan_nodes(means_df)
            if name.startswith("Exchange") and "salt" in name
        ]
        assert [
            metrics.apply("shuffleRecordsWritten").value() for metrics in shuffles
        ] == [81]
        assert means_df.where("mean = 0.5").count() == 8000
        assert (
            max(
                row["count"]
                for row in bucketed_edges.rows.groupBy(input_file_name())
                .count()
                .collect()
            )
            < 2000
        )
    assert not spark.catalog.listTables(pattern="finstress_*")
