"""Exact global ranks and running totals without moving all rows into a single window partition.

Values are binned into narrow logarithmic bands. Windows are partitioned by band, then offset by the totals of the
preceding bands. The band depends only on the value, so ties share a band and no sampling is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log1p,
    rank,
    signum,
    size,
    when,
)

from payerlake.functions.numbers import zero_if_null
from payerlake.operators.skew import MAX_HOT_KEYS, ROWS_PER_SALT, SALT, with_salt

# Each band has a relative width of 1/64, so signed 38-digit numbers need fewer than 12,000 bands.
BANDS_PER_LOG_UNIT = 64
BAND_SENTINEL = 1_000_000


def _band_index(value: Column, descending: bool) -> Column:
    """Return an integer band index that is non-decreasing in rank order, with nulls first."""
    sort_key = value.cast("double") * (-1 if descending else 1)
    return coalesce(
        floor(signum(sort_key) * log1p(F.abs(sort_key)) * BANDS_PER_LOG_UNIT),
        lit(-BAND_SENTINEL),
    )


def _aggregate_by_value(
    df: DataFrame, value_col: str, group_cols: Sequence[str], descending: bool
) -> DataFrame:
    """Return each distinct value per group with its row count (``ties``), ``_sum`` and ``_band``."""
    value = col(value_col)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
        .withColumns(
            {
                "_band": _band_index(value, descending),
                "_sum": value * col("ties").cast("decimal(15,0)"),
            }
        )
    )


def _compute_offsets(
    value_counts: DataFrame, within: Sequence[str], segment_cols: Sequence[str]
) -> DataFrame:
    """Compute each rank segment's preceding row count and sum, its own sum, and the totals of its group."""
    window = Window.partitionBy(*within).orderBy(*segment_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        value_counts.groupBy(*within, *segment_cols)
        .agg(F.sum("ties").alias("ties"), F.sum("_sum").alias("_own_sum"))
        .select(
            *within,
            *segment_cols,
            "_own_sum",
            zero_if_null(F.sum("ties").over(preceding_window)).alias("_rows_before"),
            zero_if_null(F.sum("_own_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("ties").over(full_window).alias("population"),
            F.sum("_own_sum").over(full_window).alias("grand_total"),
        )
    )


def rank_values(
    df: DataFrame, value_col: str, within: Sequence[str] = (), descending: bool = True
) -> DataFrame:
    """Rank the values of a numeric column, nulls first, in each group of the non-null ``within`` columns.

    Ties are pre-aggregated before any shuffle. Returns one row per group and value, with:

    - ``ties``: the number of input rows with this value;
    - ``rank``: 1 plus the number of input rows that sort strictly before it;
    - ``running_total``: the cumulative sum up to this value, including all its ties;
    - ``population`` and ``grand_total``: the group's input row count and sum.
    """
    value = col(value_col)
    band_keys = [*within, "_band"]
    value_counts = _aggregate_by_value(df, value_col, within, descending)
    band_window = Window.partitionBy(*band_keys).orderBy(
        value.desc() if descending else value.asc()
    )
    cumulative_window = band_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ties_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        value_counts.withColumns(
            {
                "_rows_ahead": F.sum("ties").over(cumulative_window)
                - F.sum("ties").over(ties_window),
                "_sum_through": F.sum("_sum").over(cumulative_window),
            }
        )
        .join(_compute_offsets(value_counts, within, ["_band"]), band_keys)
        .selectExpr(
            *within,
            value_col,
            "ties",
            "_rows_before + _rows_ahead + 1 AS rank",
            "_sum_before + _sum_through AS running_total",
            "population",
            "grand_total",
        )
    )


def with_rank(
    df: DataFrame,
    value_col: str,
    identity: str,
    descending: bool = True,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add ``rank``, ``running_total``, ``population`` and ``grand_total``, as in `rank_values`, to every row.

    Rows are shuffled once, by band. A hot value, with more than ``rows_per_salt`` ties, gets its own segment of
    the band. Its rows need only that segment's totals, so they can be salted on ``identity`` and split across tasks.
    """
    value = col(value_col)
    segment_cols = ["_band", "_hot_ahead", "_is_hot"]
    value_counts = _aggregate_by_value(df, value_col, [], descending)
    hot_df = (
        value_counts.filter(col("ties") > rows_per_salt)
        .orderBy(desc("ties"), value_col)
        .limit(MAX_HOT_KEYS)
    )
    hot_by_band = broadcast(
        hot_df.groupBy("_band").agg(collect_list(value_col).alias("_hot"))
    )

    def assign_segments(banded_df: DataFrame) -> DataFrame:
        hot_values = coalesce("_hot", array())
        preceding = F.filter(
            hot_values, lambda x: x > value if descending else x < value
        )
        is_hot = value.isNull() | array_contains(hot_values, value)
        return banded_df.join(hot_by_band, "_band", "left").withColumns(
            {"_hot_ahead": size(preceding), "_is_hot": is_hot}
        )

    # Small enough to broadcast: one row per band, plus up to two per hot value.
    offsets = broadcast(
        _compute_offsets(assign_segments(value_counts), [], segment_cols)
    )
    salted_df = with_salt(
        assign_segments(df.withColumn("_band", _band_index(value, descending))),
        identity,
    )
    segment_window = Window.partitionBy(*segment_cols, SALT).orderBy(
        value.desc() if descending else value.asc()
    )
    segment_running_sum = when(col("_is_hot"), col("_own_sum")).otherwise(
        col("_sum_through")
    )
    return (
        salted_df.withColumn(SALT, when(col("_is_hot"), col(SALT)))
        .withColumns(
            {
                "_place": rank().over(segment_window),
                "_sum_through": F.sum(value_col).over(segment_window),
            }
        )
        .join(offsets, segment_cols, "left")
        .select(
            *df.columns,
            (col("_rows_before") + col("_place")).alias("rank"),
            (col("_sum_before") + segment_running_sum).alias("running_total"),
            "population",
            "grand_total",
        )
    )
