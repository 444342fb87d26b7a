"""DataFrame transformations for deduplication, upserts and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from payerlake.functions.columns import quoted
from payerlake.functions.numbers import zero_if_null

KEY_BUCKETS = 16_384
INCOMING = "_incoming"


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``.

    Spark plans this as a partial ``WindowGroupLimit``: each task shuffles one row per key, however many
    duplicates it holds, so a hot key's rows never all end up in one task.
    """
    return _top_row_per_key(df, keys, [desc(name) for name in order])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order`` (nulls first); see `last_per_key`."""
    return _top_row_per_key(df, keys, [asc(name) for name in order])


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``source`` into ``target``, overwriting every column of matched rows, even with nulls. Never deletes.

    A target row is kept if it sorts strictly later by the ``order`` columns (nulls first). The `INCOMING` column
    flags the keys present in the source.

    Keys must be unique on both sides. A single outer join reads each side once and does not shuffle a bucketed side.
    """
    # Keep the columns flat: packing rows into structs would copy every target row several times.
    aliases = {name: f"_new_{name}" for name in target.columns if name not in keys}
    incoming_df = source.select(*keys, *aliases, lit(True)).toDF(
        *keys, *aliases.values(), INCOMING
    )
    use_source = is_incoming = isnotnull(INCOMING)
    if order:
        use_source &= struct(*order) <= struct(
            *[col(aliases[name]).alias(name) for name in order]
        )
    merged_cols = {
        name: expr(f"if(_wins, {quoted(aliases[name])}, {quoted(name)})")
        for name in aliases
    }
    joined_df = target.join(incoming_df, list(keys), "full").withColumns(
        {"_wins": use_source, INCOMING: is_incoming}
    )
    return joined_df.withColumns(merged_cols).select(*target.columns, INCOMING)


def with_surrogate_keys(
    df: DataFrame, key_col: str, id_cols: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Assign surrogate keys greater than all those in ``existing_df[key_col]``.

    ``id_cols`` must uniquely identify each row. Rows are hashed into buckets and numbered within each, so keys are
    unique by construction, whereas plain hashes collide across billions of rows. Keys are deterministic regardless
    of input partitioning, but are not consecutive.
    """
    max_key = zero_if_null(existing_df.agg(F.max(key_col)).scalar())
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_bucket").orderBy(*id_cols))
        .cast("long")
    )
    return (
        df.withColumn("_bucket", pmod(xxhash64(*id_cols), lit(KEY_BUCKETS)))
        .withColumn(key_col, (row_number - 1) * KEY_BUCKETS + col("_bucket") + 1)
        .withColumn(key_col, col(key_col) + max_key)
        .drop("_bucket")
    )
