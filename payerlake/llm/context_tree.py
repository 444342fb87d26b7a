"""Score texts with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision has a context tree over the preceding bytes, with a
Krichevsky-Trofimov (KT) estimator at every node, and each node mixes its own estimate with the product of its
children's. The model depends only on counts, so training consists of counting byte n-grams (a byte plus its
full-depth context), and the model is a table of n-gram probabilities.

Subtrees are partitioned by the two most recent context bytes and weighted in separate tasks. The two levels above
them have fewer than 2^16 nodes regardless of corpus size and are weighted on the driver.
"""

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from payerlake.llm.batches import (
    TextBuffer,
    is_space,
    sizes_to_offsets,
    sum_segments,
    to_text_buffer,
    to_word_buffer,
)
from payerlake.llm.tallies import HEAD_KEYS, count_keys, sum_key_values
from payerlake.runtime import materialize, materialize_counted

# This byte never occurs in valid UTF-8. It serves as start-of-text padding and as the end-of-text marker.
BOUNDARY = b"\xff"

SUBTREE_DEPTH = 2
# Limits each subtree to 256^3 n-grams, which bounds task memory.
MAX_DEPTH = 4
GRAMS_PER_TASK = 20_000
_TOP_NODES = 256**SUBTREE_DEPTH


def _normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, trim each text and collapse whitespace to single spaces."""
    data, starts, ends, offsets = to_word_buffer(texts, lower=True)
    has_next_word = np.ones(len(ends), bool)
    has_next_word[offsets[offsets > 0] - 1] = False
    keep_mask = ~is_space(data)
    keep_mask[ends], data[ends] = has_next_word, ord(" ")
    return TextBuffer(
        data[keep_mask],
        sizes_to_offsets(sum_segments(ends - starts + has_next_word, offsets)),
    ).to_arrow()


def _extract_byte_ngrams(
    texts: pa.Array, depth: int, fold: bool
) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte or end-of-text marker, with its ``depth`` preceding bytes, into a big-endian integer."""
    data, offsets = to_text_buffer(
        _normalise_text(texts) if fold else texts, BOUNDARY * depth, BOUNDARY
    )
    is_symbol = np.ones(len(data), bool)
    is_symbol[offsets[:-1, None] + np.arange(depth)] = False
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=1)
    return pa.array(
        (byte_windows & (256 ** (depth + 1) - 1))[is_symbol]
    ), offsets - depth * np.arange(len(offsets))


class _Nodes(NamedTuple):
    """Context-tree nodes, keyed by context plus a decision byte: a 1 bit followed by the symbol's preceding bits."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct_values.tolist()])[
        inverse_indices
    ]


def _weight_ancestors(
    nodes: _Nodes, depths: Iterable[int]
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Weight the levels above the given nodes, deepest first. For leaves, ``log_weighted`` is None.

    Return the last level processed, plus ``base`` and ``scale`` for each input node. If the node predicts a 1 bit
    with probability ``p``, the weighted probability at that level is ``base + scale * p``.
    """
    ancestor_indices = np.arange(len(nodes.keys))
    base = 0.0
    scale = 1.0
    for depth in depths:
        keys, parent_indices = np.unique(
            nodes.keys & (256 ** (depth + 1) - 1), return_inverse=True
        )
        zeros = np.bincount(parent_indices, nodes.zeros)
        ones = np.bincount(parent_indices, nodes.ones)
        ancestor_indices = parent_indices[ancestor_indices]
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if nodes.log_weighted is None:
            log_weighted, kt_weight = log_kt, 1.0
        else:
            log_total = np.logaddexp(
                log_kt, np.bincount(parent_indices, nodes.log_weighted)
            )
            log_weighted = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)[ancestor_indices]
        kt_estimate = ((ones + 0.5) / (zeros + ones + 1))[ancestor_indices]
        base = kt_weight * kt_estimate + (1 - kt_weight) * base
        scale = (1 - kt_weight) * scale
        nodes = _Nodes(keys, zeros, ones, log_weighted)
    return nodes, base, scale


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterable[tuple[np.ndarray, np.ndarray, _Nodes, np.ndarray]]:
    """Yield (node keys, bit values, subtree roots, probabilities of a 1 bit) for each of the eight bit positions."""
    ngram_keys = ngrams["key"].to_numpy()
    counts = ngrams["n_train"].to_numpy()
    for position in range(8):
        node_keys = ngram_keys & ~255 | (ngram_keys & 255 | 256) >> (position + 1)
        bits = ngram_keys >> position & 1
        leaves = _Nodes(node_keys, counts * (1 - bits), counts * bits, None)
        roots, prob_one, _ = _weight_ancestors(
            leaves, range(depth, SUBTREE_DEPTH - 1, -1)
        )
        yield node_keys, bits, roots, prob_one


def _score_ngrams(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute each counted n-gram's ``score``: the log10 weighted probability of the symbol given its context."""
    counts_df, num_ngrams = materialize_counted(counts_df, "grams")
    num_tasks = max(
        num_ngrams // GRAMS_PER_TASK,
        int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    subtree_key = shiftright("key", 8) % 256**SUBTREE_DEPTH
    grouped_subtrees = counts_df.withColumn(
        "task", pmod(xxhash64(subtree_key), lit(num_tasks))
    ).groupBy("task")

    def compute_subtree_roots(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(roots._asdict())
            for _, _, roots, _ in _iter_bit_decisions(ngrams, depth)
        )

    root_totals_df = (
        grouped_subtrees.applyInArrow(
            compute_subtree_roots,
            "keys bigint, zeros double, ones double, log_weighted double",
        )
        .groupBy(col("keys") % _TOP_NODES)
        .sum("zeros", "ones", "log_weighted")
    )
    children = _Nodes(
        *(column.to_numpy() for column in root_totals_df.toArrow().columns)
    )
    base, scale = np.zeros((2, _TOP_NODES))
    _, base[children.keys], scale[children.keys] = _weight_ancestors(
        children, reversed(range(SUBTREE_DEPTH))
    )

    def score_group(ngrams: pa.Table) -> pa.Table:
        scores = np.zeros(len(ngrams))
        for node_keys, bits, _, prob_one in _iter_bit_decisions(ngrams, depth):
            prob_one = (
                base[node_keys % _TOP_NODES] + scale[node_keys % _TOP_NODES] * prob_one
            )
            scores += np.log10(np.where(bits, prob_one, 1 - prob_one))
        return ngrams.select(["key", "n_all"]).append_column("score", pa.array(scores))

    return materialize(
        grouped_subtrees.applyInArrow(
            score_group, "key bigint, n_all bigint, score double"
        ),
        "gram-scores",
    )


def score_with_context_trees(
    docs_df: DataFrame,
    is_training: Column,
    depth: int = MAX_DEPTH,
    fold: bool = False,
    head_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the log10 probability of the full ``text``) and ``bits_per_byte`` for each row.

    The trees are trained on all rows where ``is_training`` is true and are not updated during scoring. The end-of-text
    marker is encoded and counted like a byte. With ``fold``, A-Z are lowercased and words are separated by one space.

    Null or empty text is scored as just the end-of-text marker. Rows are not deduplicated: every occurrence counts
    in training and scoring, regardless of its ID. With no training rows, every byte costs eight bits. Empty input
    produces empty output, and other columns are ignored.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth, fold=fold)
    counts_df = count_keys(
        docs_df.select("text", is_training.alias("training")), extract_ngrams, "bigint"
    )
    scored_df = sum_key_values(
        docs_df, extract_ngrams, _score_ngrams(counts_df, depth), ["score"], head_keys
    )
    return scored_df.select(
        "doc_id",
        "score",
        (-col("score") * math.log2(10) / col("n_keys")).alias("bits_per_byte"),
    )
