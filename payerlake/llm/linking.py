"""Helpers shared by the two similarity joins: tiled comparison of large groups, and clustering of linked nodes.

A task that compares two tiles may find a million links, so it returns *link summaries* instead, one row per linked
node: ``node``, the smallest node in its task-local connected component (``other``), and its ``n_links`` within the
task. The summaries produce the same clusters and link counts as the full edge list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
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

from payerlake.llm.frames import join_lookup
from payerlake.operators.graph import connected_components
from payerlake.runtime import materialize

LINK_SUMMARY_SCHEMA = "node bigint, other bigint, n_links bigint"


def explode_tile_pairs(nodes: DataFrame, n_tiles: Column) -> DataFrame:
    """Hash each ``node`` to a ``tile`` within its group, and replicate it for every tile pair that includes that tile.

    Any two nodes then appear together under exactly one (``low_tile``, ``high_tile``) key that matches their tiles.
    """
    return (
        nodes.withColumn("tile", pmod(xxhash64("node"), n_tiles))
        .withColumn("partner", explode(sequence(lit(0).cast("long"), n_tiles - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .drop("partner")
    )


def split_tile_pair(tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the low and high tiles, and a mask that selects each pair to compare once."""
    tile = tile_pair["tile"].to_numpy()
    low = tile_pair["low_tile"][0].as_py()
    high = tile_pair["high_tile"][0].as_py()
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    return left, right, (left[:, None] < right) | (low != high)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def summarise_links(
    tile_pair: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarise the links between rows ``left[i]`` and ``right[i]``, weighting each node by its ``copies``."""
    nodes, node_idx = np.unique(tile_pair["node"].to_numpy(), return_inverse=True)
    copies = tile_pair["copies"].to_numpy()
    n_nodes = len(nodes)
    n_links = np.bincount(node_idx[left], copies[right], n_nodes) + np.bincount(
        node_idx[right], copies[left], n_nodes
    )
    roots = nodes[_find_component_roots(n_nodes, node_idx[left], node_idx[right])]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": roots[has_links],
            "n_links": n_links[has_links].astype(np.int64),
        }
    )


def with_exact_duplicate_groups(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``node``, the smallest id among rows with the same ``digest``, and ``copies``, the number of those rows.

    Rows with a null digest are never treated as duplicates.
    """
    duplicate_groups = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(id_column).alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(df, duplicate_groups, "digest", spread_by=id_column)
    return joined.withColumn("node", coalesce("node", id_column)).fillna({"copies": 1})


def with_components(
    members: DataFrame, summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to `with_exact_duplicate_groups` output, using its nodes' link summaries."""
    summaries = materialize(summaries, "link-summaries")
    node_components = (
        summaries.select("node", "n_links")
        .unionByName(
            connected_components(summaries, "node", "other"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("n_links").alias("n_links"), F.min("component").alias("component_id")
        )
    )
    return join_lookup(
        members, node_components, "node", spread_by=id_column
    ).withColumns(
        {
            "component_id": coalesce("component_id", "node"),
            "n_links": expr("coalesce(n_links, 0) + copies - 1"),
        }
    )
