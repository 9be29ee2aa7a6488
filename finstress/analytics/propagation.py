"""Stress propagation over the bipartite graph of users and the merchants they pay.

A merchant's level is the mean level of its customers. A user's level is half their own lifetime stress plus
half the mean level of their merchants. Together, these form a linear system over the users that is symmetric
when users are weighted by degree and has condition number 2. The conjugate gradient method therefore converges
by a factor of at least 5.8 per pass over the edges, compared with 2 for fixed-point iteration.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.cluster.skew import BLOCK_ROWS, join_lookup, get_shuffle_partitions
from finstress.functions.formulas import with_columns, named
from finstress.operators.staging import IS_DEBIT

_MAX_ITERATIONS = 100

# Per-iteration metrics: weighted inner products of the residual, the search direction and its product with the
# system matrix (``image``). The error in any level is at most twice the largest absolute residual.
_CONVERGENCE_METRICS = {
    "error": "2 * max(abs(residual))",
    "residual_norm": "sum(link_count * residual * residual)",
    "curvature": "sum(link_count * direction * image)",
    "image_norm": "sum(link_count * image * image)",
}


class _BucketedEdges(NamedTuple):
    """Edges bucketed by ``sender`` and ``salt`` for message passing in one direction."""

    rows: DataFrame
    sender: str
    receiver: str
    block_rows: int

    @classmethod
    def lay_out(
        cls,
        edges: DataFrame,
        sender: str,
        receiver: str,
        block_rows: int,
        scratch: ScratchSpace,
    ) -> _BucketedEdges:
        """Salt and bucket the edges, with one salt value per ``block_rows`` edges of each sender."""
        degrees = edges.groupBy(sender).agg(*named(link_count="count(*)"))
        edges_with_degree = join_lookup(
            edges,
            degrees,
            [sender],
            row_id=f"xxhash64({sender}, {receiver})",
            block_rows=block_rows,
        )
        salted_edges = with_columns(
            edges_with_degree,
            salt=f"pmod(xxhash64({receiver}), 1 + link_count div {block_rows})",
        ).drop("link_count")
        bucketed_edges = scratch.keep_bucketed(
            salted_edges, get_shuffle_partitions(edges.sparkSession), sender, "salt"
        )
        return cls(bucketed_edges, sender, receiver, block_rows)

    def mean_of(self, senders: DataFrame, value_col: str) -> DataFrame:
        """Return each receiver's ``link_count`` and ``mean`` sender value. The join shuffles only the senders."""
        salt_expr = f"explode(sequence(0, link_count div {self.block_rows})) AS salt"
        replicated_senders = senders.selectExpr(self.sender, value_col, salt_expr)
        messages = self.rows.join(replicated_senders, [self.sender, "salt"])
        return messages.groupBy(self.receiver).agg(
            *named(link_count="count(*)", mean=f"avg({value_col})")
        )


def propagate_stress(
    transactions: DataFrame,
    profiles: DataFrame,
    tolerance: float = 1e-9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the stress level of every user and merchant connected by a debit, to within ``tolerance``.

    Edges are bucketed once per direction. Each iteration runs two joins that do not shuffle the edges, each followed
    by a partial aggregation, and materializes its result to truncate the lineage.
    """
    spark = transactions.sparkSession
    with ScratchSpace(spark, "propagation") as scratch:
        debits = transactions.filter(
            f"{IS_DEBIT} AND merchant_name IS NOT NULL"
        ).select("user_id", "merchant_name")
        base_stress = scratch.keep(
            profiles.select("user_id", *named(level="lifetime_avg_stress"))
        )
        edges = scratch.keep(
            debits.distinct().join(base_stress, "user_id").drop("level")
        )
        user_to_merchant, merchant_to_user = run_concurrently(
            spark,
            lambda: _BucketedEdges.lay_out(
                edges, "user_id", "merchant_name", block_rows, scratch
            ),
            lambda: _BucketedEdges.lay_out(
                edges, "merchant_name", "user_id", block_rows, scratch
            ),
        )

        def with_merchant_mean(users: DataFrame, value_col: str) -> DataFrame:
            return users.drop("link_count").join(
                merchant_to_user.mean_of(
                    user_to_merchant.mean_of(users, value_col), "mean"
                ),
                "user_id",
            )

        connected_users = base_stress.join(
            edges.groupBy("user_id").agg(*named(link_count="count(*)")), "user_id"
        )
        state = scratch.keep(
            with_columns(
                with_merchant_mean(connected_users, "level"),
                residual="(mean - level) / 2",
            ).drop("mean")
        )
        users = with_columns(state, direction="residual")
        for _ in range(_MAX_ITERATIONS):
            observation, previous_state = Observation(), state
            users = with_columns(
                with_merchant_mean(users, "direction"), image="direction - mean / 2"
            ).drop("mean")
            users = state = scratch.keep(
                users.observe(observation, *named(**_CONVERGENCE_METRICS))
            )
            scratch.discard(previous_state)
            metrics = observation.get
            if metrics.get("curvature"):
                alpha = metrics["residual_norm"] / metrics["curvature"]
                beta = max(
                    alpha * metrics["image_norm"] / metrics["curvature"] - 1, 0.0
                )
                users = with_columns(
                    users,
                    level=f"level + {alpha!r}D * direction",
                    residual=f"residual - {alpha!r}D * image",
                )
                users = with_columns(
                    users, direction=f"residual + {beta!r}D * direction"
                )
            if (metrics.get("error") or 0) <= tolerance:
                merchants = _select_node_levels(
                    user_to_merchant.mean_of(users, "level"),
                    "merchant",
                    "merchant_name",
                    "mean",
                )
                return checkpoint(
                    _select_node_levels(users, "user", "user_id", "level").union(
                        merchants
                    )
                )
    raise ArithmeticError(f"stress levels did not settle to within {tolerance}")


def _select_node_levels(
    df: DataFrame, node_type: str, key: str, level_col: str
) -> DataFrame:
    return df.select(
        *named(
            node_type=f"'{node_type}'",
            node_id=key,
            link_count="link_count",
            stress_level=level_col,
        )
    )
