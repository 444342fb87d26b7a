"""Report measures: metrics aggregated from the rows of a view.

Filter the view to restrict a measure, and pass ``group_cols`` to break it down. Ratios are unrounded fractions
computed from summed numerators and denominators, never averages of the view's own ratios.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    inline,
    lit,
    struct,
    when,
)

from payerlake.functions.columns import ColumnOrName, as_column
from payerlake.functions.dates import month_index
from payerlake.functions.numbers import MONEY_TOTAL_TYPE, growth_rate, sum_money, ratio

FILTER_COLUMNS = ("filter_name", "filter_value")


def explode_filters(view: DataFrame, filters: Mapping[str, ColumnOrName]) -> DataFrame:
    """Explode each row into one row for ``all`` and one per named filter, for grouping by `FILTER_COLUMNS`."""
    all_filters = {"all": lit(None), **filters}
    filter_structs = [
        struct(
            lit(name).alias("filter_name"),
            as_column(value).cast("string").alias("filter_value"),
        )
        for name, value in all_filters.items()
    ]
    return view.select("*", inline(array(*filter_structs)))


def explode_periods(trend: DataFrame) -> DataFrame:
    """Explode each month into three ``period`` rows: ``all``, its year and its quarter."""
    periods = array(
        lit("all"), date_format("month", "yyyy"), date_format("month", "yyyy-'Q'Q")
    )
    return trend.withColumn("period", explode(periods))


def pmpm(trend: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute total and per member per month (PMPM) approved cost from the monthly trend, for members with claims."""
    totals = trend.groupBy(*group_cols).agg(
        sum_money("total_approved").alias("total_approved"),
        F.sum("members_with_claims").alias("member_months"),
    )
    return totals.withColumn("pmpm", ratio("total_approved", "member_months"))


def _month_range_window(start_months_ago: int, end_months_ago: int):
    """Build a range window over calendar months, so missing months count. Assumes one row per month."""
    return Window.orderBy(month_index("month")).rangeBetween(
        -start_months_ago, -end_months_ago
    )


def cost_growth(trend: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in approved cost."""
    prior_cost = F.max("total_approved")
    return trend.select(
        "month",
        "total_approved",
        growth_rate("total_approved", prior_cost.over(_month_range_window(1, 1))).alias(
            "mom_growth"
        ),
        growth_rate(
            "total_approved", prior_cost.over(_month_range_window(12, 12))
        ).alias("yoy_growth"),
    )


def trailing_pmpm(trend: DataFrame, months: int = 12) -> DataFrame:
    """Compute `pmpm` over a trailing window of ``months`` calendar months, including the current month."""
    trailing_window = _month_range_window(months - 1, 0)
    totals = trend.select(
        "month",
        count("*").over(trailing_window).cast("int").alias("months_present"),
        F.sum("total_approved")
        .over(trailing_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_approved"),
        F.sum("members_with_claims").over(trailing_window).alias("member_months"),
    )
    return totals.withColumn(
        f"pmpm_{months}m", ratio("total_approved", "member_months")
    )


def _pooled_rate(
    view: DataFrame,
    group_cols: tuple[ColumnOrName, ...],
    denominator: str,
    numerator: str,
    rate_col: str,
) -> DataFrame:
    totals = view.groupBy(*group_cols).agg(
        F.sum(denominator).alias(denominator), F.sum(numerator).alias(numerator)
    )
    return totals.withColumn(rate_col, ratio(numerator, denominator))


def readmission_rate(readmissions: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute the fraction of encounters that are readmissions, from a readmission view."""
    return _pooled_rate(
        readmissions, group_cols, "total_encounters", "readmissions", "readmission_rate"
    )


def denial_rate(denials: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute the fraction of claims that were denied, from the denial view."""
    return _pooled_rate(
        denials, group_cols, "total_claims", "denied_claims", "denial_rate"
    )


def top_cost_amount(
    ranking: DataFrame, *group_cols: ColumnOrName, cost_pct: int = 10
) -> DataFrame:
    """Return the count and spend of the highest-cost members within ``cost_pct`` percent of cumulative cost."""
    is_top = col("cumulative_cost_pct") <= cost_pct
    return ranking.groupBy(*group_cols).agg(
        count_if(is_top).alias("top_members"),
        sum_money(when(is_top, col("total_approved"))).alias("top_cost_amount"),
    )
