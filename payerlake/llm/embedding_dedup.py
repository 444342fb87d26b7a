"""Exact near-duplicate clustering of embeddings, using tiled int8 matrix products with error bounds.

Identical vectors are collapsed into one *node*. Each label's nodes are hash-partitioned into tiles, and each tile pair
is a task, so even a label with a third of all rows causes no skew. The first pass shuffles only int8 codes and keeps
the nodes in candidate pairs, which may reach the threshold. The second pass fetches the full vectors of those nodes
and computes exact similarities for the candidate pairs only.

Upper bound: write a unit vector u as its dequantised form a plus an error e, and likewise v = b + f. Then
u.v = a.b + e.v + a.f <= a.b + |e| + (1 + |e|) |f|, where each vector's error is measured, not estimated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from payerlake.llm.batches import (
    TextBuffer,
    offsets_to_segment_ids,
    sum_segments,
    to_text_buffer,
)
from payerlake.llm.frames import join_lookup
from payerlake.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    explode_tile_pairs,
    summarise_links,
    split_tile_pair,
    with_components,
    with_exact_duplicate_groups,
)
from payerlake.runtime import materialize

# Far larger than any double-precision rounding error in a cosine similarity or its upper bound.
ROUNDING_MARGIN = 1e-9

_TILE_PAIR_KEYS = ("block", "low_tile", "high_tile")


def _flatten_and_scale(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values as doubles, with their offsets.

    Each vector is scaled losslessly by a power of two so that its squares stay in floating-point range.
    """
    values = vectors.flatten().to_numpy().astype(float)
    offsets = vectors.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -exponents[offsets_to_segment_ids(offsets)]), offsets


def quantise(vectors: pa.ListArray) -> pa.StructArray:
    """Normalise and quantise each vector, returning its int8 ``codes``, ``scale`` and L2 quantisation ``error``."""
    values, offsets = _flatten_and_scale(vectors)
    row_ids = offsets_to_segment_ids(offsets)
    normalised = values / np.sqrt(sum_segments(values**2, offsets, float))[row_ids]
    scale = np.maximum.reduceat(np.abs(normalised), offsets[:-1]) / 127
    codes = np.rint(normalised / scale[row_ids]).astype(np.int8)
    error = np.sqrt(
        sum_segments((normalised - codes * scale[row_ids]) ** 2, offsets, float)
    )
    packed = TextBuffer(codes.view(np.uint8), offsets).to_arrow().cast(pa.binary())
    return pa.StructArray.from_arrays(
        [packed, pa.array(scale), pa.array(error)], ["codes", "scale", "error"]
    )


def cosine_upper_bounds(
    nodes: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return cosine upper bounds between rows ``left`` and ``right`` of quantised vectors of equal dimension."""
    codes = (
        to_text_buffer(nodes["codes"].combine_chunks())
        .data.view(np.int8)
        .reshape(len(nodes), -1)
    )
    # BLAS does not support integers, but floats represent these dot products exactly.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    scale = nodes["scale"].to_numpy()
    error = nodes["error"].to_numpy()
    bounds = (codes[left] @ codes[right].T) * scale[right]
    bounds *= scale[left, None]
    bounds += np.outer(1 + error[left], error[right])
    bounds += error[left, None] + ROUNDING_MARGIN
    return bounds


def _build_link_summaries(
    nodes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    def find_candidate_pairs(
        tile_pair: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = split_tile_pair(tile_pair)
        return (
            left,
            right,
            pair_mask & (cosine_upper_bounds(tile_pair, left, right) >= threshold),
        )

    def filter_candidate_nodes(tile_pair: pa.Table) -> pa.Table:
        left, right, candidate_mask = find_candidate_pairs(tile_pair)
        return tile_pair.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    def verify_candidate_pairs(tile_pair: pa.Table) -> pa.Table:
        left, right, link_mask = find_candidate_pairs(tile_pair)
        vectors = _flatten_and_scale(tile_pair["embedding"].combine_chunks())[
            0
        ].reshape(len(tile_pair), -1)
        squared_norms = (vectors**2).sum(axis=1)
        for row, row_mask in zip(left, link_mask):
            candidates = right[row_mask]
            dot_products = (vectors[candidates] * vectors[row]).sum(axis=1)
            row_mask[row_mask.copy()] = (
                dot_products / np.sqrt(squared_norms[candidates] * squared_norms[row])
                >= threshold
            )
        left_idx, right_idx = np.nonzero(link_mask)
        return summarise_links(tile_pair, left[left_idx], right[right_idx])

    tile_counts = nodes.groupBy("block").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    quantised = join_lookup(
        nodes.drop("embedding", "copies"),
        tile_counts,
        "block",
        spread_by="node",
        how="inner",
    )
    tiled = explode_tile_pairs(quantised, col("tiles")).drop("tiles")
    candidate_nodes = tiled.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        filter_candidate_nodes, tiled.schema.toNullable()
    )
    candidate_vectors = candidate_nodes.join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    return candidate_vectors.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        verify_candidate_pairs, LINK_SUMMARY_SCHEMA
    )


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Cluster by ``embedding`` within each ``label``; return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Vectors with the same label and dimension are linked when their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.
    ``tile_rows`` controls task size and does not affect results. Cost is quadratic in the distinct vectors per label.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Rows with a null ``vec_id`` are dropped. Rows are deduplicated by ``vec_id``, keeping the maximum by label
    and then embedding. Empty input gives empty output, and other columns are ignored.
    """
    if threshold > 1:
        raise ValueError("no cosine is above 1")

    @arrow_udf("codes binary, scale double, error double")
    def quantise_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(quantise, batches)

    is_valid = expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    digest = when(
        is_valid, array(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)))
    )
    deduplicated = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("vector"))
        .select("vec_id", "vector.*")
    )
    members = with_exact_duplicate_groups(
        materialize(deduplicated.withColumn("digest", digest), "vectors"), "vec_id"
    )
    blocking_key = struct("label", size("embedding").alias("length")).alias("block")
    nodes = members.filter("vec_id = node AND digest IS NOT NULL").withColumn(
        "coded", quantise_udf("embedding")
    )
    nodes = materialize(
        nodes.select("node", "copies", "embedding", blocking_key, "coded.*"), "nodes"
    )
    summaries = _build_link_summaries(nodes, threshold, tile_rows)
    clusters = with_components(
        members.select("vec_id", "node", "copies"), summaries, "vec_id"
    )
    return clusters.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )
