"""Multiplicative pricing factors by the minimum-bias method (Bailey, "Insurance Rates with Minimum Bias", 1963)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from payerlake.functions.numbers import sum_money, ratio
from payerlake.runtime import materialize


def fit_relativities(
    members: DataFrame,
    spend: Column,
    factors: Mapping[str, Column],
    iterations: int = 10,
) -> DataFrame:
    """Fit ``mean spend * one relativity per factor`` and return the relativity for each ``factor`` and ``level``.

    Each iteration updates the factors in turn, scaling every level so that its expected spend matches its actual
    spend. Members are aggregated once into one rating cell per combination of levels, and the fit runs on the cells.
    """
    cells = materialize(
        members.groupBy(
            *[level.cast("string").alias(name) for name, level in factors.items()]
        ).agg(count("*").alias("members"), sum_money(spend).alias("spend")),
        "rating-cells",
    )
    mean_spend = cells.agg(ratio(F.sum("spend"), F.sum("members"))).scalar()
    initial_relativities = {f"of_{name}": lit(1.0) for name in factors}
    fitted = cells.withColumns(
        {"base": col("members") * mean_spend, **initial_relativities}
    )
    expected = expr(" * ".join(["base", *[f"of_{name}" for name in factors]]))
    updates = {}
    for name in factors:
        level_window = Window.partitionBy(name)
        actual_to_expected = ratio(
            F.sum("spend").over(level_window), F.sum(expected).over(level_window)
        )
        updates[f"of_{name}"] = col(f"of_{name}") * coalesce(
            actual_to_expected, lit(1.0)
        )
    for _ in range(iterations):
        for column, update in updates.items():
            fitted = fitted.withColumn(column, update)
    stack_args = ", ".join(f"'{name}', {name}, of_{name}" for name in factors)
    return (
        fitted.selectExpr(
            "members",
            "spend",
            f"stack({len(factors)}, {stack_args}) AS (factor, level, relativity)",
        )
        .groupBy("factor", "level")
        .agg(
            F.sum("members").alias("members"),
            sum_money("spend").alias("total_spend"),
            F.max("relativity").alias("relativity"),
        )
    )
