"""Iterative graph algorithms. Each iteration is written to shared storage, so executor loss recomputes only one."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from payerlake.functions.numbers import zero_if_null
from payerlake.operators.skew import ROWS_PER_SALT, with_group_aggregate
from payerlake.runtime import materialize, scratch_folder
from payerlake.sources.table import Table, TableSpec


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, ["node"], "least", F.min, "other", spread_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(other < node) AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it. These root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The steps never increase the edge count, and they halve a path instead of traversing it hop by hop.
    """
    oriented = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    current_edges = materialize(oriented.filter("node <> other").distinct(), "links")
    while not _is_star_forest(current_edges):
        large_star = (
            _with_min_neighbour(_symmetrise_edges(current_edges))
            .filter("other > node")
            .selectExpr("other AS node", "least(least, node) AS other")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        )
        current_edges = materialize(small_star.distinct(), "links")
    return current_edges.withColumnRenamed("other", "component")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and a ``score`` that sums to 1.

    ``nodes`` must have a ``node`` column with every endpoint of ``edges`` (``source``, ``target``, ``weight``).
    The score of dangling nodes (those without outgoing edges) is redistributed evenly across all nodes.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("source", "target", "weight"), "edges")
    stat_cols = ["weight_in", "weight_out", "edges_out"]
    endpoints = edges.selectExpr(
        f"stack(2, target, weight, 0L, 0L, source, 0L, weight, 1L) AS (node, {', '.join(stat_cols)})"
    )
    nodes = materialize(
        endpoints.unionByName(
            nodes.selectExpr("node", *[f"0L AS {name}" for name in stat_cols])
        )
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in stat_cols]),
        "nodes",
    )
    # Salt and bucket the edges once, so each iteration shuffles only the scores, replicated per salt of their node.
    num_salts = expr(f"edges_out div {edges_per_salt} + 1")
    with_degree = with_group_aggregate(
        edges, ["source"], "edges_out", F.sum, lit(1), spread_by="target"
    )
    salted_edges = with_degree.select(
        "source", pmod(xxhash64("target"), num_salts).alias("salt"), "target", "weight"
    )
    edge_spec = TableSpec(
        salted_edges.schema.toNullable().toDDL(), key=("source", "salt"), bucketed=True
    )
    edge_table = Table(spark, scratch_folder(spark, "salted-edges"), edge_spec)
    edge_table.replace(salted_edges)
    num_nodes, num_dangling = nodes.agg(
        count("*"), expr("count_if(weight_out = 0)")
    ).first()
    uniform_score = 1 / max(num_nodes, 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    dangling_mass = num_dangling * uniform_score
    for _ in range(iterations):
        salt = explode(sequence(lit(0), num_salts - 1)).alias("salt")
        salted_scores = edge_table.aligned(
            scores.select(col("node").alias("source"), salt, "score", "weight_out")
        )
        scored_edges = edge_table.read().join(
            salted_scores.hint("shuffle_hash"), ["source", "salt"]
        )
        contributions = scored_edges.selectExpr(
            "target AS node", "score * weight / weight_out AS received"
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        new_scores = (
            nodes.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[F.max(name).alias(name) for name in stat_cols],
                (zero_if_null(F.sum("received")) * damping + base_score).alias("score"),
            )
        )
        observation = Observation()
        scores = materialize(
            new_scores.observe(
                observation, expr("sum(if(weight_out = 0, score, 0)) AS dangling")
            ),
            "scores",
        )
        dangling_mass = observation.get["dangling"] or 0.0
    return scores.drop("edges_out")
