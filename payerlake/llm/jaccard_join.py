"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Following Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017), the global
shingle order is split into fragments, each pair's overlap is counted per fragment, and the partial counts are summed.
Three filters prune the candidate pairs without introducing false negatives:

1. Documents with identical sets are collapsed into one *node*.
2. A set with more unshared shingles than the threshold allows cannot match any other. The first fragments are enough
   to rule out most unique documents, so only the remaining documents have their full sets shuffled.
3. Matching sets must share a shingle in their *prefixes*, the rarest few shingles of each. Every shared prefix shingle
   is assigned to one *group*, and a set is compared only within the groups of its prefix, usually just one.

Small groups are self-joined by segment. Large groups are split into tiles, and the partial counts are summed in the
task that computes them, so their pairs are never materialized as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    max_by,
    shiftrightunsigned,
    sort_array,
    struct,
)

from payerlake.llm.batches import offsets_to_segment_ids
from payerlake.llm.frames import join_lookup, pack_row
from payerlake.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    explode_tile_pairs,
    summarise_links,
    split_tile_pair,
    with_components,
    with_exact_duplicate_groups,
)
from payerlake.llm.shingles import count_unshared_shingles, shingle_documents
from payerlake.runtime import materialize


@dataclass(frozen=True)
class JaccardSettings:
    """Two sets of ``shingle_size``-word shingles are linked when 100 * intersection >= ``percent`` * union.

    The other settings tune performance and do not affect results.
    """

    shingle_size: int = 5
    percent: int = 80
    segment_bits: int = 2
    small_group: int = 8
    tile_sets: int = 1024
    task_shingles: int = 1_000_000
    tile_fragment: int = 2048
    rare_up_to: int = 16

    def __post_init__(self):
        if self.shingle_size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 100"
            )

    def slack(self) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return expr(f"(n_shingles * {100 - self.percent}) div 100")

    def reached_by(self, overlap, size_sum):
        """Check whether two sets meet the threshold, given their overlap and summed sizes as columns or arrays."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def _assign_nodes(docs: DataFrame, settings: JaccardSettings) -> tuple[DataFrame, dict]:
    """Return each document with its node, plus observed metrics: the counts of ``shingles`` and ``repeated_ids``."""
    observation = Observation()
    digests = (
        shingle_documents(docs, settings.shingle_size, with_sets=False)
        .groupBy("doc_id")
        .agg(
            F.max(struct("n_shingles", "digest")).alias("set"), count("*").alias("rows")
        )
        .observe(
            observation,
            F.sum("set.n_shingles").alias("shingles"),
            expr("count_if(rows > 1) AS repeated_ids"),
        )
    )
    return (
        with_exact_duplicate_groups(
            materialize(digests.select("doc_id", "rows", "set.*"), "digests"), "doc_id"
        ),
        observation.get,
    )


def _build_candidate_sets(
    docs: DataFrame, members: DataFrame, metrics: dict, settings: JaccardSettings
) -> DataFrame:
    # Sampling three times the allowed mismatch fraction prunes most sets with over a third of their shingles unshared.
    sample_fraction = min(max(3 * (100 - settings.percent), 10), 100) / 100
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_fragments = max(
        int((metrics["shingles"] or 0) * sample_fraction / settings.task_shingles),
        n_partitions,
    )
    candidates = (
        members.filter("doc_id = node AND n_shingles > 0")
        .join(
            count_unshared_shingles(
                docs, settings.shingle_size, sample_fraction, n_fragments
            ),
            "doc_id",
            "left",
        )
        .filter(
            expr("rows > 1 OR n_unshared IS NULL")
            | (col("n_unshared") <= settings.slack())
        )
        .select("doc_id", "copies", col("digest").alias("counted"))
    )
    sets = shingle_documents(
        join_lookup(docs, candidates, "doc_id", how="inner"),
        settings.shingle_size,
        with_sets=True,
    )
    if metrics["repeated_ids"]:
        sets = sets.filter("digest = counted").dropDuplicates(["doc_id"])
    return materialize(
        sets.selectExpr("doc_id AS node", "copies", "n_shingles", "shingles"),
        "shingle-sets",
    )


def _extract_prefix_shingles(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return ``node`` and ``shingle`` for each set's first slack + 1 shingles, ordered rarest first, then by hash."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequent_shingles = (
        postings.groupBy("shingle").count().filter(col("count") > settings.rare_up_to)
    )
    frequent_by_node = (
        join_lookup(
            postings, frequent_shingles, "shingle", spread_by="node", how="inner"
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "common"
            )
        )
    )
    suffix = coalesce("common", array().cast("array<bigint>"))
    prefix = F.slice(
        concat(array_except("shingles", suffix), suffix),
        1,
        settings.slack().cast("int") + 1,
    )
    return sets.join(frequent_by_node, "node", "left").select(
        "node", explode(prefix).alias("shingle")
    )


def _with_candidate_groups(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Keep the sets that share a prefix shingle with another set, and add a sorted list of their ``groups``.

    Each set proposes its most frequent prefix shingle, and a shingle's group is the top proposal among the sets whose
    prefix contains it. Near-duplicates therefore land in one group instead of being compared once per shared shingle.
    """
    prefixes = materialize(_extract_prefix_shingles(sets, settings), "prefixes")
    shared_shingles = (
        prefixes.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    proposals = (
        join_lookup(prefixes, shared_shingles, "shingle", spread_by="node", how="inner")
        .groupBy("node")
        .agg(
            F.max(struct("holders", "shingle")).alias("proposal"),
            collect_list("shingle").alias("shared"),
        )
        .select("node", "proposal", explode("shared").alias("shingle"))
    )
    proposals = materialize(proposals, "proposals")
    shingle_groups = proposals.groupBy("shingle").agg(
        F.max("proposal")["shingle"].alias("group")
    )
    node_groups = (
        join_lookup(
            proposals.drop("proposal"),
            shingle_groups,
            "shingle",
            spread_by="node",
            how="inner",
        )
        .groupBy("node")
        .agg(sort_array(collect_set("group")).alias("groups"))
    )
    return materialize(sets.join(node_groups, "node"), "grouped-sets")


def _join_segments(grouped: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build link summaries for small groups. A pair that shares several groups is counted only in the first."""
    shift = 64 - settings.segment_bits
    segments = grouped.withColumn(
        "fragment", explode(lit(list(range(2**settings.segment_bits))))
    ).select(
        "group",
        "fragment",
        struct("node", "copies", "n_shingles").alias("set"),
        "groups",
        F.filter(
            "shingles",
            lambda shingle: shiftrightunsigned(shingle, shift) == col("fragment"),
        ).alias("segment"),
    )
    partial_overlaps = (
        segments.alias("a")
        .join(segments.alias("b"), ["group", "fragment"])
        .filter(
            "a.set.node < b.set.node AND array_min(array_intersect(a.groups, b.groups)) = group"
        )
        .selectExpr(
            "a.set AS one",
            "b.set AS two",
            "size(array_intersect(a.segment, b.segment)) AS overlap",
        )
    )
    pairs = partial_overlaps.groupBy("one", "two").agg(
        F.sum("overlap").alias("overlap")
    )
    links = pairs.filter(
        settings.reached_by(col("overlap"), expr("one.n_shingles + two.n_shingles"))
    )
    return links.selectExpr(
        "stack(2, one.node, one.node, two.copies, two.node, one.node, one.copies) AS (node, other, n_links)"
    )


def _compute_intersection_sizes(
    column: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, fragment_size: int
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets in rows ``left`` and ``right``, one fragment at a time."""
    sets = column.combine_chunks()
    values = sets.flatten().to_numpy()
    row_ids = offsets_to_segment_ids(sets.offsets.to_numpy())
    order = np.argsort(values)
    _, counts = np.unique(values[order], return_counts=True)
    row_ids = row_ids[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    offset = 0
    for start in range(0, len(counts), fragment_size):
        fragment_counts = counts[start : start + fragment_size]
        column_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        incidence = np.zeros((len(sets), len(fragment_counts)), np.float32)
        incidence[row_ids[offset : offset + len(column_ids)], column_ids] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
        offset += len(column_ids)
    return overlaps


def _join_tiles(grouped: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build link summaries for large groups. A pair that shares several groups is counted only in the first."""

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        left, right, pair_mask = split_tile_pair(tile_pair)
        sizes = tile_pair["n_shingles"].to_numpy()
        overlaps = _compute_intersection_sizes(
            tile_pair["shingles"], left, right, settings.tile_fragment
        )
        shares_earlier_group = (
            _compute_intersection_sizes(
                tile_pair["earlier"], left, right, settings.tile_fragment
            )
            > 0
        )
        link_mask = (
            pair_mask
            & ~shares_earlier_group
            & settings.reached_by(overlaps, sizes[left, None] + sizes[right])
        )
        left_idx, right_idx = np.nonzero(link_mask)
        return summarise_links(tile_pair, left[left_idx], right[right_idx])

    n_tiles = ceil(
        greatest(
            col("sets") / settings.tile_sets, col("volume") / settings.task_shingles
        )
    )
    nodes = grouped.withColumn(
        "earlier", F.filter("groups", lambda group_id: group_id < col("group"))
    ).drop("groups")
    return (
        explode_tile_pairs(nodes, n_tiles)
        .groupBy("group", "low_tile", "high_tile")
        .applyInArrow(compare_tiles, LINK_SUMMARY_SCHEMA)
    )


def cluster_by_jaccard(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per ``doc_id``.

    Shingles are built from the full ``text`` with A-Z lower-cased. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` is the number of directly linked documents.

    The similarity threshold is inclusive. Texts that are null or have no words are never linked, even to each other.
    Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the largest shingle set.
    Empty input gives empty output, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    members, metrics = _assign_nodes(docs, settings)
    candidates = _build_candidate_sets(docs, members, metrics, settings)
    sets = _with_candidate_groups(candidates, settings).withColumn(
        "group", explode("groups")
    )
    group_sizes = sets.groupBy("group").agg(
        count("*").alias("sets"), F.sum("n_shingles").alias("volume")
    )
    grouped = join_lookup(sets, group_sizes, "group", spread_by="node", how="inner")
    is_small = col("sets") <= settings.small_group
    summaries = _join_segments(grouped.filter(is_small), settings).union(
        _join_tiles(grouped.filter(~is_small), settings)
    )
    return with_components(members, summaries, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one unchanged row per `cluster_by_jaccard` cluster, with the smallest id. Rows with null ids are all kept."""
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    flags = (
        cluster_by_jaccard(docs, settings)
        .join(duplicate_ids, "doc_id", "left")
        .filter("doc_id <> component_id OR count > 1")
        .selectExpr("doc_id", "doc_id = component_id AS keep_once")
    )
    flagged = join_lookup(docs.select(pack_row(docs), "doc_id"), flags, "doc_id")
    deduplicated = flagged.filter("keep_once IS NULL").select("row")
    if not duplicate_ids.isEmpty():
        longest_row = max_by("row", struct(length("row.text"), "row.text")).alias("row")
        deduplicated = deduplicated.union(
            flagged.filter("keep_once").groupBy("doc_id").agg(longest_row).select("row")
        )
    return deduplicated.select("row.*")
