"""Skew-resistant `lag` and `lead` for keys that may hold a large share of all rows.

A window sorts each key in a single task. This module samples the data to find oversized keys and choose split
points in their sort order. The window then runs per slice, and each slice's boundary row is passed to the adjacent
slice. Sampling only affects partitioning: any split points give the same, exact result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from payerlake.runtime import materialize

MIN_SLICE_ROWS = 50_000
MAX_SPLIT_POINTS = 8_192
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Sequences:
    """Row sequences partitioned by ``keys`` and sorted by ``order``, which must be unique within a sequence."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    cut_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> "Sequences":
        """Choose split points by sampling ``df``, which may be the input or a cheaper table with the same hot keys."""
        unsplit = cls(tuple(keys), tuple(order))
        row_count = df.count()
        rows_per_slice = max(min_slice_rows, 2 * row_count // MAX_SPLIT_POINTS)
        if row_count <= rows_per_slice:
            return unsplit
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        splits = (
            df.select(*keys, struct(*order).alias("_cut"))
            .sample(stride / rows_per_slice, seed=0)
            .withColumn(
                "_place", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
            )
            .filter(col("_place") % stride == 0)
            .limit(MAX_SPLIT_POINTS)
            .toArrow()
        )
        if not splits.num_rows:
            return unsplit
        grouped = df.sparkSession.createDataFrame(splits).groupBy(*keys)
        return cls(
            unsplit.keys,
            unsplit.order,
            grouped.agg(sort_array(collect_list("_cut")).alias("_cuts")),
            len(splits),
        )

    def prepared(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any sequence is split, since the input is then read twice."""
        return df if self.cuts is None else materialize(df, "sequence")

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a struct ``previous`` with ``columns`` from the preceding row; null for a sequence's first row."""
        return self._with_neighbour(df, "previous", struct(*columns), lag, max_by)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a struct ``next`` with ``columns`` from the following row; null for a sequence's last row."""
        return self._with_neighbour(df, "next", struct(*columns), lead, min_by)

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> DataFrame:
        if self.cuts is None:
            return df.withColumn(
                output_col,
                offset_fn(value).over(
                    Window.partitionBy(*self.keys).orderBy(*self.order)
                ),
            )
        sliced_df = self._sliced(df)
        slice_keys = [*self.keys, "_slice"]
        # Small enough to broadcast: one row per slice of a split key, at most 2 * MAX_SPLIT_POINTS.
        boundaries = (
            sliced_df.filter("_is_cut")
            .groupBy(*slice_keys)
            .agg(boundary_fn(value, struct(*self.order)).alias("_edge"))
            .withColumn(
                "_edge",
                offset_fn("_edge").over(
                    Window.partitionBy(*self.keys).orderBy("_slice")
                ),
            )
        )
        return (
            sliced_df.withColumn(
                output_col,
                offset_fn(value).over(
                    Window.partitionBy(*slice_keys).orderBy(*self.order)
                ),
            )
            .join(broadcast(boundaries), slice_keys, "left")
            .withColumn(output_col, coalesce(output_col, "_edge"))
            .drop("_slice", "_is_cut", "_edge")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Count the split points at or before each row by binary search. At most `MAX_SPLIT_POINTS` are broadcast."""
        sliced_df = df.join(broadcast(self.cuts), list(self.keys), "left").withColumn(
            "_slice", lit(0)
        )
        sort_key = struct(*self.order)
        slice_index = col("_slice")
        for bit in reversed(range(self.cut_count.bit_length())):
            can_advance = get("_cuts", slice_index + (2**bit - 1)) <= sort_key
            sliced_df = sliced_df.withColumn(
                "_slice", when(can_advance, slice_index + 2**bit).otherwise(slice_index)
            )
        return sliced_df.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")
