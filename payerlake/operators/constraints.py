"""Database-style constraint checks that report the violating rows.

Every check returns ``offending_id`` and ``row_count``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from payerlake.operators.skew import find_hot_keys, skew_join


def find_duplicate_keys(
    df: DataFrame, check_name: str, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Check uniqueness: return the non-null keys that are duplicated among rows with equal ``within`` columns."""
    return (
        df.filter(isnotnull(key))
        .groupBy(key, *within)
        .count()
        .filter("count > 1")
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"))
        .select(
            lit(check_name).alias("check_name"),
            col(key).alias("offending_id"),
            "row_count",
        )
    )


def with_parents(
    df: DataFrame, id_col: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each foreign key's parent row as the struct ``<key>_parent``, which is null if no parent matches."""
    joined_df = df
    for key, parent_df in parents.items():
        lookup_df = parent_df.select(key, struct("*").alias(f"{key}_parent"))
        joined_df = skew_join(joined_df, lookup_df, key, id_col, find_hot_keys(df, key))
    return joined_df


def find_rule_violations(
    df: DataFrame, id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate row-level rules in one pass, returning one row per input row and true violation condition."""
    violations = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    return df.select(
        explode(violations).alias("check_name"),
        col(id_col).alias("offending_id"),
        expr("1L AS row_count"),
    ).filter("check_name IS NOT NULL")
