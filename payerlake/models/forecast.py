"""Forecast a year's monthly cost per diagnosis group from the two preceding years."""

from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, expr, greatest, lit, when

from payerlake.functions.clinical import diagnosis_group
from payerlake.functions.dates import Calendar
from payerlake.functions.numbers import sum_money_or_zero, zero_if_null, ratio
from payerlake.runtime import materialize

# Claim count at which a group's own seasonality and the pooled seasonality are weighted equally.
SEASON_CREDIBILITY = 400


def forecast_condition_cost(claims: DataFrame, year: int) -> DataFrame:
    """Return 12 monthly rows of ``forecast_approved`` and ``actual_approved`` for each group with prior claims.

    The prior year's total is trended by the median monthly year-over-year growth, which is robust to a few partially
    loaded months, and allocated to groups by their share of cost. Each group's amount is then distributed across
    months by claim count, which is far more stable than cost.
    """
    claim_year = F.year("claim_date")
    approved = col("approved_amount")

    def sum_cost_for_year(target_year: int) -> Column:
        return sum_money_or_zero(when(claim_year == target_year, approved))

    monthly_costs = materialize(
        claims.filter(Calendar(year - 2, year).holds("claim_date"))
        .groupBy(
            diagnosis_group().alias("diagnosis_group"),
            F.month("claim_date").alias("month"),
        )
        .agg(
            count_if(claim_year < year).alias("claims"),
            greatest(sum_cost_for_year(year - 2), lit(0)).cast("double").alias("older"),
            greatest(sum_cost_for_year(year - 1), lit(0)).cast("double").alias("newer"),
            sum_cost_for_year(year).alias("actual"),
        ),
        "monthly-condition-cost",
    )
    pooled = (
        monthly_costs.groupBy("month")
        .agg(F.sum("older").alias("older"), F.sum("newer").alias("newer"))
        .collect()
    )
    older_total = sum(row.older for row in pooled)
    newer_total = sum(row.newer for row in pooled)
    growth = median(
        [row.newer / row.older for row in pooled if row.older and row.newer] or [1.0]
    )
    two_year_total = older_total + newer_total or 1.0
    share_by_month = {
        row.month: (row.older + row.newer) / two_year_total for row in pooled
    }
    pooled_share = element_at(
        lit([share_by_month.get(month, 0.0) for month in range(1, 13)]), col("month")
    )

    group_window = Window.partitionBy("diagnosis_group")
    seasonal_share = ratio(
        col("claims") + pooled_share * SEASON_CREDIBILITY,
        F.sum("claims").over(group_window) + SEASON_CREDIBILITY,
    )
    month_spine = (
        monthly_costs.select("diagnosis_group")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
    )
    return (
        monthly_costs.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("diagnosis_group", "month")
        .agg(
            zero_if_null(F.sum("claims")).alias("claims"),
            zero_if_null(expr("sum(older + newer)")).alias("cost"),
            sum_money_or_zero("actual").alias("actual_approved"),
        )
        .withColumn(
            "forecast_approved",
            F.sum("cost").over(group_window)
            * (newer_total * growth / two_year_total)
            * seasonal_share,
        )
        .withColumn("is_known", F.sum("claims").over(group_window) > 0)
        .filter("is_known")
        .selectExpr(
            "diagnosis_group",
            f"make_date({year}, month, 1) AS month",
            "actual_approved",
            "forecast_approved",
        )
    )
