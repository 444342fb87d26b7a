"""Resolve potentially overlapping versions into disjoint intervals for point-in-time joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)


def build_timeline(
    versions: DataFrame,
    key: str,
    value_col: str,
    priority_col: str,
    start: Column,
    end: Column,
    num_ticks: int,
) -> DataFrame:
    """Resolve each key's value over the ticks ``0 .. num_ticks - 1``, which may be days, months or quarters.

    A version covers the ticks in ``[start, end)`` and is open-ended if ``end`` is null. Where versions overlap, the
    one with the highest priority is used. A key's output intervals, ``[first_tick, end_tick)``, are disjoint and
    omit ticks that no version covers.

    Work per key is bounded by the number of ticks, not versions. Each interval is split in two at the point with
    the most trailing zero bits, leaving at most ``num_ticks * log2(2 * num_ticks)`` distinct subintervals. Only the
    highest-priority version of each is kept before a key's subintervals are collected.
    """
    intervals = (
        versions.select(
            key,
            struct(
                col(priority_col).alias("priority"), col(value_col).alias("value")
            ).alias("winner"),
            greatest(start, lit(0)).cast("int").alias("low"),
            least(end, lit(num_ticks)).cast("int").alias("high"),
        )
        .filter("low < high")
        .withColumn("shift", expr("length(bin(low ^ high)) - 1"))
        .withColumn("middle", expr("shiftleft(shiftright(high, shift), shift)"))
    )
    subintervals = (
        intervals.selectExpr(
            key, "winner", "stack(2, low, middle, middle, high) AS (low, high)"
        )
        .filter("low < high")
        .groupBy(key, "low", "high")
        .agg(F.max("winner").alias("winner"))
        .groupBy(key)
        .agg(collect_list(struct("low", "high", "winner")).alias("halves"))
    )
    disjoint_intervals_sql = """
        transform(edges, (edge, i) -> named_struct(
            'first_tick', edge,
            'end_tick', get(edges, i + 1),
            'winner', array_max(filter(halves, half -> half.low <= edge AND edge < half.high).winner)))
    """
    return (
        subintervals.withColumn(
            "edges", expr("sort_array(array_union(halves.low, halves.high))")
        )
        .select(key, inline(expr(disjoint_intervals_sql)))
        .filter("winner IS NOT NULL")
        .select(key, "first_tick", "end_tick", col("winner.value").alias(value_col))
    )
