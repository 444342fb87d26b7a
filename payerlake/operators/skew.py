"""Salted joins and group aggregates that avoid sending all rows of a hot key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from payerlake.functions.columns import ColumnOrName

SALT = "_salt"
SALT_BITS = 10
SALTS = 2**SALT_BITS

# Keys with more rows than this are salted. Only the most frequent need it: any other has a tiny share of all rows.
ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 4_096


def _salt(spread_by: ColumnOrName) -> Column:
    """Derive a deterministic salt from the row's content, so task retries produce the same salts."""
    return shiftrightunsigned(xxhash64(spread_by), 64 - SALT_BITS)


def with_salt(df: DataFrame, spread_by: ColumnOrName) -> DataFrame:
    return df.withColumn(SALT, _salt(spread_by))


def find_hot_keys(
    df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` hot keys, each with the number of salts (``_salts``) to distribute it across."""
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key, f"int(least(ceil(count / {rows_per_salt}), {SALTS})) AS _salts"
        )
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a lookup table with one row per key, using the result of `find_hot_keys` on ``df``.

    Rows with a hot or null join key are distributed across several salts. Only the lookup rows for hot keys are
    replicated. The choice of hot keys never affects the result.
    """
    hot_keys = broadcast(hot_keys)
    num_salts = expr(f"if({key} IS NULL, {SALTS}, coalesce(_salts, 1))")
    salted_df = df.join(hot_keys, key, "left").withColumn(
        SALT, _salt(spread_by) % num_salts
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, SALT], how)
        .drop(SALT)
    )


def skew_join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner `skew_join` on a composite key, detecting hot keys in ``df`` or in a cheaper proxy, ``like``."""
    join_key = struct(*keys).alias("_key")
    hot_keys = find_hot_keys((like or df).select(join_key), "_key")
    left_df = df.dropna(subset=list(keys)).select("*", join_key)
    right_df = lookup_df.select("*", join_key).drop(*keys)
    return skew_join(left_df, right_df, "_key", spread_by, hot_keys, "inner").drop(
        "_key"
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_fn: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add ``agg_fn(value)`` over each row's group, like a window partitioned by non-null ``keys``.

    ``agg_fn`` must be able to merge its own partial results, as `min`, `max` and `sum` can. Each group is
    pre-aggregated per salt present, a window merges those partials, and the result is joined back on key and salt.
    A hot group is therefore split `SALTS` ways, while a small one is not replicated.
    """
    salted_df = with_salt(df, spread_by)
    partial_aggs = salted_df.groupBy(*keys, SALT).agg(agg_fn(value).alias(output_col))
    group_aggs = partial_aggs.withColumn(
        output_col, agg_fn(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_aggs, [*keys, SALT]).drop(SALT)
