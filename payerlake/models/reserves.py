"""Reserves for incurred but not reported (IBNR) claims, estimated with the chain-ladder method."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    product,
    sequence,
)

from payerlake.functions.dates import (
    REPORTING_CALENDAR,
    Calendar,
    month_index,
    month_start,
    utc_date,
)
from payerlake.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money_or_zero,
    zero_if_null,
    ratio,
)


def estimate_ibnr_reserve(
    claims: DataFrame,
    valuation_date: date | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Return the reported approved cost, ultimate cost and reserve per service month, as of ``valuation_date``.

    ``valuation_date`` defaults to the latest load date. A silver claim is reported in the month of its ``updated_at``.
    At each lag, a month is assumed to develop like the older months combined. Growth is credibility-weighted by the
    underlying cost: 0.5 for one typical month's cost, and near zero for a few isolated claims.

    Claims are pre-aggregated by month and lag, so the window functions run on one row per lag.
    """
    service_date = col("claim_date")
    load_date = utc_date("updated_at")
    as_of_date = lit(valuation_date or claims.agg(F.max(load_date)).first()[0]).cast(
        "date"
    )
    lag = greatest(month_index(load_date) - month_index(service_date), lit(0))
    triangle = (
        claims.filter(
            calendar.holds(service_date)
            & (service_date <= as_of_date)
            & (load_date <= as_of_date)
        )
        .groupBy(
            month_start(service_date).alias("service_month"), lag.alias("first_lag")
        )
        .agg(sum_money_or_zero("approved_amount").alias("approved"))
        .withColumn(
            "age_months", month_index(as_of_date) - month_index("service_month")
        )
        .withColumn("lag", explode(sequence(lit(0), "age_months")))
    )
    # The month whose age equals the lag is on the latest diagonal; older months give the development to the next lag.
    lags = triangle.groupBy("lag").agg(
        expr("max(service_month) FILTER (WHERE age_months = lag) AS service_month"),
        expr("sum(approved) FILTER (WHERE age_months = lag)")
        .cast(MONEY_TOTAL_TYPE)
        .alias("reported_approved"),
        expr(
            "sum(approved) FILTER (WHERE age_months > lag AND first_lag <= lag)"
        ).alias("behind"),
        expr("sum(approved) FILTER (WHERE first_lag = lag + 1)").alias("added"),
    )
    # Use the cost-weighted mean monthly cost, which is robust to months with only a few claims.
    global_window = Window.partitionBy()
    monthly_cost = F.abs("reported_approved").cast("double")
    typical_cost = ratio(
        F.sum(monthly_cost * monthly_cost).over(global_window),
        F.sum(monthly_cost).over(global_window),
    )
    credibility = ratio(F.pow("behind", 2), F.pow("behind", 2) + F.pow(typical_cost, 2))
    lags = lags.withColumn(
        "growth", 1 + zero_if_null(credibility * ratio("added", "behind"))
    )
    age_to_ultimate = product("growth").over(Window.orderBy(desc("lag")))
    return (
        lags.withColumn("development_factor", age_to_ultimate)
        .filter("service_month IS NOT NULL")
        .selectExpr(
            "service_month",
            "lag AS age_months",
            "reported_approved",
            "development_factor",
            "reported_approved * development_factor AS ultimate_approved",
            "reported_approved * (development_factor - 1) AS reserve",
        )
    )
