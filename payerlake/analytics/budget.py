"""Actual cost vs. budget and premium. Inputs are aggregated to one row per plan and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, year

from payerlake.analytics.enrollment import NO_PLAN, compute_monthly_plan_cost
from payerlake.functions.dates import (
    REPORTING_CALENDAR,
    Calendar,
    month_index,
    month_start,
)
from payerlake.functions.numbers import MONEY_TOTAL_TYPE, sum_money, ratio


def compute_budget_variance(
    fact_claims: DataFrame,
    patients: DataFrame,
    budget: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Compare actuals with budget per month and plan, using a full outer join that leaves missing metrics null.

    Claims of unenrolled patients are assigned to `NO_PLAN` so that monthly totals reconcile with total cost.
    Budget lines are summed, including adjustments. ``ytd_variance`` resets each January.
    """
    actuals = compute_monthly_plan_cost(fact_claims, patients, calendar).select(
        struct(
            "month", expr(f"if(is_enrolled, plan_type, '{NO_PLAN}') AS plan_type")
        ).alias("cell"),
        "enrolled_members",
        "claiming_members",
        "total_approved",
    )
    monthly_budget = (
        budget.filter(calendar.holds("budget_date"))
        .groupBy(
            struct(month_start("budget_date").alias("month"), "plan_type").alias("cell")
        )
        .agg(
            F.sum("budget_members").alias("budget_members"),
            sum_money("budget_cost").alias("budget_cost"),
            sum_money("premium").alias("premium"),
        )
    )
    ratios = {
        "pmpm": ratio("total_approved", "enrolled_members"),
        "claimant_pmpm": ratio("total_approved", "claiming_members"),
        "budget_pmpm": ratio("budget_cost", "budget_members"),
        "premium_pmpm": ratio("premium", "enrolled_members"),
        "loss_ratio": ratio("total_approved", "premium"),
    }
    ytd_window = Window.partitionBy("plan_type", year("month")).orderBy("month")
    return (
        actuals.join(monthly_budget, "cell", "full")
        .select("cell.*", "*")
        .drop("cell")
        .withColumns(ratios)
        .withColumn(
            "cost_variance", expr("total_approved - budget_cost").cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("pmpm_variance", expr("pmpm - budget_pmpm"))
        .withColumn(
            "ytd_variance",
            F.sum("cost_variance").over(ytd_window).cast(MONEY_TOTAL_TYPE),
        )
    )


def compute_renewal_premium_gap(variance: DataFrame) -> DataFrame:
    """Compute trailing 12-month cost and premium PMPM and their year-over-year trends from `compute_budget_variance`.

    Only months with members and a premium are included, and a trend requires two complete windows. ``rate_gap`` is
    the premium change needed to restore the prior year's loss ratio.
    """
    plan_window = Window.partitionBy("plan_type").orderBy(month_index("month"))
    trailing_window = plan_window.rangeBetween(-11, 0)
    prior_year_window = plan_window.rangeBetween(-12, -12)

    def compute_yoy_trend(metric: str) -> Column:
        full_year_value = when(col("months_present") == 12, col(metric))
        return (
            ratio(full_year_value, F.max(full_year_value).over(prior_year_window)) - 1
        )

    member_months = F.sum("enrolled_members").over(trailing_window)
    return (
        variance.filter("enrolled_members > 0 AND premium IS NOT NULL")
        .select(
            "month",
            "plan_type",
            count("*").over(trailing_window).cast("int").alias("months_present"),
            member_months.alias("member_months"),
            ratio(F.sum("total_approved").over(trailing_window), member_months).alias(
                "cost_pmpm_12m"
            ),
            ratio(F.sum("premium").over(trailing_window), member_months).alias(
                "premium_pmpm_12m"
            ),
        )
        .withColumns(
            {
                "cost_trend": compute_yoy_trend("cost_pmpm_12m"),
                "premium_trend": compute_yoy_trend("premium_pmpm_12m"),
            }
        )
        .withColumn(
            "rate_gap", ratio(1 + col("cost_trend"), 1 + col("premium_trend")) - 1
        )
    )
