"""Compute each document's set of word shingles as 64-bit hashes.

For two documents with n shingles each, the probability of a hash collision is about n^2 / 2^63.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payerlake.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64_finalise,
    slice_batches,
    to_word_buffer,
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each lower-cased text as a flat array and offsets.

    A text with fewer than ``shingle_size`` words becomes a single shingle, and a text with no words has no shingles.
    """
    words = to_word_buffer(texts, lower=True)
    n_words = np.diff(words.offsets)
    pad_offsets = (shingle_size - 1) * np.arange(len(words.offsets))
    # Zero-pad after each text so that shingles never cross document boundaries.
    padded = np.zeros(words.offsets[-1] + pad_offsets[-1] + shingle_size - 1, np.uint64)
    starts = (words.offsets + pad_offsets)[:-1]
    padded[concat_ranges(starts, n_words)] = words.hashes()
    window_hashes = padded[: len(padded) - shingle_size + 1]
    for step in range(1, shingle_size):
        window_hashes = (
            splitmix64_finalise(window_hashes)
            + padded[step : step + len(window_hashes)]
        )
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    hashes = window_hashes[concat_ranges(starts, counts)].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def shingle_documents(docs: DataFrame, shingle_size: int, with_sets: bool) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and a 128-bit ``digest`` of the shingle set (null if the set is empty).

    If ``with_sets`` is true, also include the hashes as ``shingles``.
    """
    passthrough_schema = docs.drop("text").schema.toNullable()

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = compute_shingle_sets(batch["text"], shingle_size)
            digests = [
                (
                    hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                    if end > start
                    else None
                )
                for start, end in pairwise(offsets.tolist())
            ]
            columns = {name: batch[name] for name in passthrough_schema.names}
            columns |= {
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(
                columns
                | ({"shingles": to_list_array(hashes, offsets)} if with_sets else {})
            )

    schema = f"{passthrough_schema.toDDL()}, n_shingles bigint, digest binary" + (
        ", shingles array<bigint>" if with_sets else ""
    )
    return docs.mapInArrow(shingle_batches, schema)


def _find_run_starts_and_singletons(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values and a mask of the runs of length 1."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))
    return starts, np.diff(starts, append=len(sorted_values)) == 1


def _pack_partitions(
    partition_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack each run of equal partition ids into one row of arrays, which shuffles much faster than a row per entry."""
    starts = _find_run_starts_and_singletons(partition_ids)[0]
    offsets = np.append(starts, len(partition_ids))
    return pa.record_batch(
        {"part": partition_ids[starts]}
        | {name: to_list_array(values, offsets) for name, values in columns.items()}
    )


def _unpack_columns(table: pa.Table, *names: str) -> list[pa.Array]:
    return [table[name].combine_chunks().flatten() for name in names]


def count_unshared_shingles(
    docs: DataFrame, shingle_size: int, fraction: float, n_partitions: int
) -> DataFrame:
    """Count the shingles unique to each row within the lowest ``fraction`` of the hash space.

    That hash range is split into ``n_partitions`` partitions, which are processed independently. To limit skew, each
    input slice emits a shingle at most once, along with its ``doc_id`` if only one row in the slice contains it. The
    partial counts, at most one per emitted entry, are then summed by document to give ``doc_id`` and ``n_unshared``.
    """
    partition_width = max(int(min(fraction, 1.0) * 2**62) // n_partitions, 1)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = compute_shingle_sets(batch["text"], shingle_size)
            indices = np.flatnonzero(
                (hashes >> 2) < partition_width * n_partitions - 2**61
            )
            indices = indices[np.argsort(hashes[indices])]
            starts, is_singleton = _find_run_starts_and_singletons(hashes[indices])
            indices = indices[starts]
            owner_ids = pa.array(
                batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)[indices]],
                mask=~is_singleton,
            )
            yield _pack_partitions(
                ((hashes[indices] >> 2) + 2**61) // partition_width,
                shingles=hashes[indices],
                holders=owner_ids,
            )

    def count_singletons(partition: pa.Table) -> pa.Table:
        hashes, owner_ids = _unpack_columns(partition, "shingles", "holders")
        order = np.argsort(hashes.to_numpy())
        starts, is_singleton = _find_run_starts_and_singletons(hashes.to_numpy()[order])
        doc_ids, counts = np.unique(
            owner_ids.take(order[starts[is_singleton]]).drop_null().to_numpy(),
            return_counts=True,
        )
        partition_ids = (
            splitmix64_finalise(doc_ids.view(np.uint64)) % np.uint64(n_partitions)
        ).view(np.int64)
        order = np.argsort(partition_ids, kind="stable")
        return pa.table(
            _pack_partitions(
                partition_ids[order], doc_ids=doc_ids[order], counts=counts[order]
            )
        )

    def sum_counts(partition: pa.Table) -> pa.Table:
        counts = pa.table(
            _unpack_columns(partition, "doc_ids", "counts"), names=["doc_id", "count"]
        )
        sums = counts.group_by("doc_id", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns({"count_sum": "n_unshared"})

    return (
        docs.select("doc_id", "text")
        .mapInArrow(
            partition_shingles,
            "part bigint, shingles array<bigint>, holders array<bigint>",
        )
        .groupBy("part")
        .applyInArrow(
            count_singletons, "part bigint, doc_ids array<bigint>, counts array<bigint>"
        )
        .groupBy("part")
        .applyInArrow(sum_counts, "doc_id bigint, n_unshared bigint")
    )
