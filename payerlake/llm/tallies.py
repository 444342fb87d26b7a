"""Count keys across a corpus, and sum per-key values for each document from a lookup table of any size.

The language models share these two steps and differ in the keys they use. An ``extract_keys`` function maps a text
column to a flat array of keys and the offsets at which each text's keys start.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from payerlake.llm.batches import to_list_array, sum_segments, slice_batches
from payerlake.runtime import materialize

KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Maximum number of broadcast keys and maximum bytes per broadcast key. Neither affects results.
HEAD_KEYS = 2**19
HEAD_KEY_BYTES = 64

# A task merges and flushes its partial counts once it has buffered more than this many.
MAX_PARTIAL_COUNTS = 1_000_000


def _flush_partial_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
    """Merge the partial counts, clear the buffer and release memory that Arrow's pool would otherwise retain."""
    sums = (
        pa.concat_tables(buffer)
        .group_by("key", use_threads=False)
        .aggregate([("n_all", "sum"), ("n_train", "sum")])
    )
    buffer.clear()
    pa.default_memory_pool().release_unused()
    merged = sums.select(["key", "n_all_sum", "n_train_sum"]).rename_columns(
        ["key", "n_all", "n_train"]
    )
    return merged.to_batches(max_chunksize=2**16)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Count each ``key`` in ``text`` across all rows (``n_all``) and rows where ``training`` is true (``n_train``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            training = batch["training"].fill_null(False).to_numpy(zero_copy_only=False)
            for is_training in np.unique(training):
                keys, counts = (
                    extract_keys(batch["text"].filter(training == is_training))[0]
                    .value_counts()
                    .flatten()
                )
                buffer.append(
                    pa.table(
                        {
                            "key": keys,
                            "n_all": counts,
                            "n_train": counts.to_numpy() * is_training,
                        }
                    )
                )
            if sum(map(len, buffer)) > MAX_PARTIAL_COUNTS:
                yield from _flush_partial_counts(buffer)
        if buffer:
            yield from _flush_partial_counts(buffer)

    partial_counts = docs.select("text", "training").mapInArrow(
        count_partition, f"key {key_type}, n_all bigint, n_train bigint"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _select_most_frequent_keys(key_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent keys within `HEAD_KEY_BYTES`, using a histogram to avoid a sort."""
    short_keys = key_counts.where(
        octet_length(col("key").cast("string")) <= HEAD_KEY_BYTES
    )
    bucket = floor(8 * log2("n_all"))
    cum_keys = 0
    min_bucket = None
    for bucket_id, n_keys in sorted(
        short_keys.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cum_keys := cum_keys + n_keys) <= limit:
            min_bucket = bucket_id
    return short_keys.where(bucket >= lit(min_bucket))


def sum_key_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    value_cols: Sequence[str],
    max_hot_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_keys`` and the sum over its keys of each double column in ``value_cols``.

    ``lookup`` must be the output of `count_keys` for the same documents, with the value columns added. Hot keys are
    broadcast and looked up map-side. The remaining keys use a shuffle join, which is therefore not skewed.
    """
    hot_keys = (
        _select_most_frequent_keys(lookup, max_hot_keys)
        .select("key", *value_cols)
        .toArrow()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        hot_keys.combine_chunks()
    )

    def sum_hot_key_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_lookup.value["key"].to_numpy())
        # Unmatched keys get position -1, which selects the appended 0. The shuffle join adds their values later.
        columns = {
            name: np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in slice_batches(batches):
            keys, offsets = extract_keys(batch["text"])
            if pa.types.is_integer(keys.type):
                positions = index.get_indexer(keys.to_numpy())
            else:
                encoded = keys.dictionary_encode()
                positions = index.get_indexer(
                    encoded.dictionary.to_numpy(zero_copy_only=False)
                )[encoded.indices.to_numpy()]
            missing = np.flatnonzero(positions < 0)
            rare_keys = to_list_array(
                keys.take(missing), np.searchsorted(missing, offsets)
            )
            sums = {
                name: sum_segments(column[positions], offsets, np.float64)
                for name, column in columns.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": np.diff(offsets),
                    "rare": rare_keys,
                }
                | sums
            )

    schema = f"doc_id bigint, n_keys bigint, rare array<{dict(lookup.dtypes)['key']}>"
    texts = docs.select(col("doc_id").cast("long"), "text")
    partial_sums = texts.mapInArrow(
        sum_hot_key_values,
        ", ".join([schema, *(f"{name} double" for name in value_cols)]),
    )
    # Row ids only need to be unique. Materializing makes them stable before anything downstream depends on them.
    partial_sums = materialize(
        partial_sums.withColumn("number", monotonically_increasing_id()), "partial-sums"
    )
    rare_values = (
        partial_sums.select("number", explode("rare").alias("key"))
        .join(lookup, "key")
        .select("number", *value_cols)
    )
    return (
        partial_sums.drop("rare")
        .unionByName(rare_values, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.max("doc_id").alias("doc_id"),
            *(F.sum(name).alias(name) for name in ("n_keys", *value_cols)),
        )
        .drop("number")
    )
