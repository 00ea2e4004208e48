"""Graph algorithms as iterative joins. They run to convergence and checkpoint to scratch space to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import sum_where
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import salted_join
from dealmart.operators.reshape import union_by_name
from dealmart.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    The smallest node itself has no output row. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the iteration count is
    logarithmic in the length of a chain, and the edge count never increases.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")
    edges_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    edges_df = materialize(edges_df.where(high != low).distinct())
    while not _is_star_forest(edges_df):
        min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
            "high", "low"
        )
        large_star_df = salted_join(edges_df, min_neighbours_df, ["low"]).select(
            high, F.coalesce(min_neighbour, low).alias("low")
        )
        joined_df = salted_join(
            large_star_df,
            _get_min_neighbours(large_star_df),
            ["high"],
            hot=HotKeys(["high"], edges_df),
        )
        small_star_df = joined_df.select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges_df = materialize(small_star_df.distinct())
    return edges_df.toDF("node", "component")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max(F.col("end") == "high").alias("points_down")
    )
    return nodes_df.where(F.col("points_down") & (F.col("degree") > 1)).isEmpty()


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges.

    Returns ``node``, ``received`` (incoming weight), ``given`` (outgoing weight) and ``score``.
    Dangling nodes distribute their score uniformly. That only adds to the base value shared by all
    nodes, so the base can be the constant 1 as long as the final scores are normalized to sum to 1.
    Values increase monotonically and have converged once no relative increase exceeds ``tolerance``.
    """
    edges_df = materialize(edges_df)
    endpoints_df = edges_df.unpivot("weight", ["source", "target"], "end", "node")
    nodes_df = materialize(
        endpoints_df.groupBy("node").agg(
            sum_where(F.col("end") == "target", "weight").alias("received"),
            sum_where(F.col("end") == "source", "weight").alias("given"),
        )
    )
    out_edges_df = salted_join(
        edges_df.withColumnRenamed("source", "node"),
        nodes_df.hint("shuffle_hash"),
        ["node"],
    )
    links_df = materialize(
        out_edges_df.select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("given")).alias("share"),
        )
    )
    hot_sources = HotKeys(["node"], links_df)
    ranks_df = base_ranks_df = nodes_df.select("node", F.lit(1.0).alias("value"))
    while True:
        previous_df = ranks_df
        for _ in range(_CHECKPOINT_INTERVAL):
            # Without the hint, Spark would broadcast one side, collecting it on the driver in every iteration.
            joined_df = salted_join(
                links_df, ranks_df.hint("shuffle_hash"), ["node"], "inner", hot_sources
            )
            contributions_df = joined_df.select(
                F.col("target").alias("node"),
                (F.col("share") * F.col("value")).alias("value"),
            )
            ranks_df = (
                base_ranks_df.union(contributions_df)
                .groupBy("node")
                .agg(F.sum("value").alias("value"))
            )
        ranks_df = materialize(ranks_df)
        if not _has_total_increased(ranks_df, previous_df, tolerance):
            break
    score = F.col("value") / ranks_df.agg(F.sum("value")).scalar()
    return nodes_df.join(ranks_df.hint("merge"), "node").select(
        "node", "received", "given", score.alias("score")
    )


def absorption_probabilities(
    transitions_df: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the absorption probability (``chance``) per ``state`` from ``(state, next_state, share)`` transitions.

    A null ``next_state`` is the absorbing state. If a state's shares sum to less than 1, the remaining probability
    mass is lost. Each iteration squares the transition matrix with a self-join, doubling the steps it covers.
    """

    def sum_absorbed_mass(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("state").alias("node")).agg(
            sum_where(F.isnull("next_state"), "share").alias("value")
        )

    matrix_df = transitions_df = materialize(
        transitions_df.select("state", "next_state", "share")
    )
    while True:
        previous_df = matrix_df
        paths_df = salted_join(
            matrix_df,
            matrix_df.toDF("next_state", "last_state", "next_share"),
            ["next_state"],
            "inner",
        )
        squared_df = paths_df.select(
            "state", "last_state", F.col("share") * F.col("next_share")
        )
        matrix_df = matrix_df.where(F.isnull("next_state")).union(squared_df)
        matrix_df = materialize(
            matrix_df.groupBy("state", "next_state").agg(F.sum("share").alias("share"))
        )
        if not _has_total_increased(
            sum_absorbed_mass(matrix_df), sum_absorbed_mass(previous_df), tolerance
        ):
            break
    all_states_df = matrix_df.union(transitions_df.withColumn("share", F.lit(0.0)))
    return sum_absorbed_mass(all_states_df).select(
        F.col("node").alias("state"), F.least("value", F.lit(1.0)).alias("chance")
    )


def _has_total_increased(
    current_df: DataFrame, previous_df: DataFrame, tolerance: float
) -> bool:
    by_node = union_by_name(
        [current_df, previous_df.withColumnRenamed("value", "before")]
    ).groupBy("node")
    return (
        not by_node.agg(
            (F.sum("value") * (1 - tolerance) > F.sum("before")).alias("grew")
        )
        .where("grew")
        .isEmpty()
    )
