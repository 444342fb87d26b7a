"""Point-in-time plan enrollment and cost, derived from the patient history.

A version is effective on a date if it covers 00:00 UTC of that date. On overlap, the highest surrogate key is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from payerlake.functions.clinical import age_band
from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.functions.dates import (
    REPORTING_CALENDAR,
    Calendar,
    completed_years,
    last_midnight_before,
    month_start,
)
from payerlake.functions.numbers import sum_money_or_zero, zero_if_null, ratio
from payerlake.operators.timeline import build_timeline

NO_PLAN = "(none)"
UNKNOWN_PLAN = "(unknown)"


def _build_plan_intervals(
    patients: DataFrame,
    date_to_tick: Callable[[Column], Column],
    num_ticks: int,
    value_col: str = "plan_type",
) -> DataFrame:
    """Build each patient's plan intervals as of the start of each tick (a day, month or quarter index)."""
    first_tick, end_tick = (
        date_to_tick(last_midnight_before(bound)) + 1
        for bound in ("effective_from", "effective_to")
    )
    return build_timeline(
        patients,
        "patient_id",
        value_col,
        "surrogate_key",
        first_tick,
        end_tick,
        num_ticks,
    )


def _aggregate_spend_with_plan(
    fact_claims: DataFrame, tick: Column, plan_intervals: DataFrame
) -> DataFrame:
    """Aggregate claims and join the effective plan. Each side of the join has at most one row per patient and tick."""
    spend = fact_claims.groupBy("patient_id", tick.alias("tick")).agg(
        count("*").alias("claims"), F.sum("approved_amount").alias("approved")
    )
    join_condition = expr(
        "patient_id = member_id AND first_tick <= tick AND tick < end_tick"
    )
    joined = spend.join(
        plan_intervals.withColumnRenamed("patient_id", "member_id"),
        join_condition,
        "left",
    )
    return joined.withColumn("has_version", isnotnull("member_id"))


def compute_cost_by_plan_as_of(
    fact_claims: DataFrame, patients: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compute monthly cost by each patient's plan as of the claim date."""
    plan_intervals = _build_plan_intervals(patients, calendar.day_number, calendar.days)
    month = month_start(date_add(lit(calendar.first_day), "tick"))
    return (
        _aggregate_spend_with_plan(
            fact_claims, calendar.day_number("claim_date"), plan_intervals
        )
        .groupBy(month.alias("month"), "has_version", "plan_type")
        .agg(
            F.sum("claims").alias("claim_count"),
            count_distinct("patient_id").alias("members"),
            sum_money_or_zero("approved").alias("total_approved"),
        )
    )


def compute_monthly_plan_cost(
    fact_claims: DataFrame, patients: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute membership and cost per plan for each month with claims, using enrollment as of the first of the month.

    Claims of unenrolled patients are grouped into one row per month with ``is_enrolled`` set to false.
    """
    plan_intervals = _build_plan_intervals(
        patients, calendar.month_number, calendar.months
    )
    enrollment_counts = (
        plan_intervals.groupBy("first_tick", "end_tick", "plan_type")
        .count()
        .selectExpr(
            "explode(sequence(first_tick, end_tick - 1)) AS tick",
            "plan_type",
            "true AS has_version",
            "count",
        )
    )
    monthly_spend = _aggregate_spend_with_plan(
        fact_claims, calendar.month_number("claim_date"), plan_intervals
    ).select("tick", "plan_type", "has_version", "claims", "approved")
    return (
        enrollment_counts.unionByName(monthly_spend, allowMissingColumns=True)
        .groupBy(
            calendar.month_at("tick").alias("month"),
            "plan_type",
            col("has_version").alias("is_enrolled"),
        )
        .agg(
            zero_if_null(F.sum("count")).alias("enrolled_members"),
            count("claims").alias("claiming_members"),
            sum_money_or_zero("approved").alias("total_approved"),
        )
        .withColumn(
            "has_claims",
            F.max("claiming_members").over(Window.partitionBy("month")) > 0,
        )
        .filter("has_claims")
        .drop("has_claims")
    )


def compute_enrolled_pmpm(
    fact_claims: DataFrame, patients: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compute per member per month (PMPM) cost by plan, for members enrolled on the first of each month with claims."""
    enrolled_cost = (
        compute_monthly_plan_cost(fact_claims, patients, calendar)
        .filter("is_enrolled")
        .drop("is_enrolled")
    )
    return enrolled_cost.withColumn("pmpm", ratio("total_approved", "enrolled_members"))


def count_plan_switches(
    patients: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Count members who stayed in, joined, left or switched each plan between consecutive quarter starts."""
    num_quarters = calendar.months // 3
    patient_window = Window.partitionBy("patient_id").orderBy("first_tick")
    plan = coalesce("plan_type", lit(UNKNOWN_PLAN))
    next_plan = when(
        lead("first_tick").over(patient_window) == col("end_tick"),
        lead(plan).over(patient_window),
    )
    is_new_enrollment = (
        ~lag("end_tick").over(patient_window).eqNullSafe(col("first_tick"))
    )
    # Pre-aggregate identical intervals so that only their counts are exploded into quarters.
    interval_counts = (
        _build_plan_intervals(
            patients,
            lambda day: floor(calendar.month_number(day) / 3),
            num_quarters + 1,
        )
        .withColumns(
            {
                "plan": plan,
                "next_plan": coalesce(next_plan, lit(NO_PLAN)),
                "joins": is_new_enrollment,
            }
        )
        .groupBy("first_tick", "end_tick", "plan", "next_plan", "joins")
        .count()
    )
    return (
        interval_counts.selectExpr(
            "*", "explode(sequence(first_tick - int(joins), end_tick - 1)) AS quarter"
        )
        .filter(col("quarter").between(0, num_quarters - 1))
        .groupBy(
            calendar.month_at(col("quarter") * 3).alias("quarter_start"),
            expr(f"if(quarter < first_tick, '{NO_PLAN}', plan) AS from_plan"),
            expr("if(quarter = end_tick - 1, next_plan, plan) AS to_plan"),
        )
        .agg(F.sum("count").alias("members"))
        .filter((col("from_plan") != NO_PLAN) | (col("to_plan") != NO_PLAN))
    )


def compute_age_band_shift(
    patients: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compute quarterly opening membership, inflows, outflows and closing membership by plan and age band.

    A member whose age band and plan both change is counted as aged rather than switched.
    """
    num_quarters = calendar.months // 3
    patient_window = Window.partitionBy("patient_id").orderBy("first_tick")
    member_history = patients.withColumn("member", struct("plan_type", "date_of_birth"))
    next_attributes = when(
        lead("first_tick").over(patient_window) == col("end_tick"),
        lead("member").over(patient_window),
    )
    is_new_enrollment = (
        ~lag("end_tick").over(patient_window).eqNullSafe(col("first_tick"))
    )
    member_quarters = (
        _build_plan_intervals(
            member_history,
            lambda day: floor(calendar.month_number(day) / 3),
            num_quarters + 1,
            "member",
        )
        .withColumns({"follower": next_attributes, "joins": is_new_enrollment})
        .selectExpr(
            "*", "explode(sequence(first_tick - int(joins), end_tick - 1)) AS quarter"
        )
        .filter(col("quarter").between(0, num_quarters - 1))
    )

    def build_segment(member_col: str, date_col: str) -> Column:
        band = age_band(
            completed_years(f"{member_col}.date_of_birth", col(date_col))
        ).alias("age_band")
        return when(
            isnotnull(member_col), struct(f"{member_col}.plan_type", band)
        ).alias(member_col)

    quarter_snapshots = select_with_pushdown_barrier(
        member_quarters,
        calendar.month_at(3 * col("quarter")).alias("quarter_start"),
        calendar.month_at(3 * col("quarter") + 3).alias("quarter_end"),
        expr("if(quarter < first_tick, NULL, member) AS opening"),
        expr("if(quarter = end_tick - 1, follower, member) AS closing"),
    )
    transitions = select_with_pushdown_barrier(
        quarter_snapshots,
        "quarter_start",
        "opening",
        build_segment("closing", "quarter_end"),
    )
    transitions = select_with_pushdown_barrier(
        transitions,
        "quarter_start",
        build_segment("opening", "quarter_start"),
        "closing",
    )
    change_type_sql = """
        CASE WHEN opening IS NULL OR closing IS NULL THEN 'absent'
             WHEN opening.age_band <> closing.age_band THEN 'aged'
             WHEN opening <> closing THEN 'switched'
        END AS change"""
    metric_conditions = {
        "opening_members": "opens",
        "joined": "NOT opens AND change = 'absent'",
        "departed": "opens AND change = 'absent'",
        "aged_in": "NOT opens AND change = 'aged'",
        "aged_out": "opens AND change = 'aged'",
        "switched_in": "NOT opens AND change = 'switched'",
        "switched_out": "opens AND change = 'switched'",
        "closing_members": "NOT opens",
    }
    total_closing_members = F.sum("closing_members").over(
        Window.partitionBy("quarter_start")
    )
    return (
        transitions.groupBy(*transitions.columns)
        .count()
        .selectExpr(
            "quarter_start",
            "count",
            change_type_sql,
            "stack(2, true, opening, false, closing) AS (opens, cell)",
        )
        .filter("cell IS NOT NULL")
        .groupBy("quarter_start", "cell.plan_type", "cell.age_band")
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ]
        )
        .withColumn("closing_share", ratio("closing_members", total_closing_members))
    )
