"""Payment integrity and claim lifecycle analytics: outliers, stop-loss, duplicate billing, lag and restatement."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    min_by,
    when,
    year,
)

from payerlake.functions.clinical import is_denied
from payerlake.functions.dates import (
    REPORTING_CALENDAR,
    Calendar,
    month_index,
    month_start,
)
from payerlake.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    sum_money_or_zero,
    zero_if_null,
    ratio,
)
from payerlake.operators.merge import anti_join, first_per_key, last_per_key
from payerlake.operators.sequence import Sequences
from payerlake.plans.entities import ARRIVAL_ORDER, CLAIMS

STOP_LOSS_THRESHOLD = Decimal(20_000)


def flag_denial_outlier_providers(
    fact_claims: DataFrame, min_claims: int = 30, max_z: float = 3.0
) -> DataFrame:
    """Flag providers with unusually many denials for their claim volume, using a z-test against the overall rate."""
    provider_counts = fact_claims.groupBy("provider_id").agg(
        count("*").alias("total_claims"), count_if(is_denied()).alias("denied_claims")
    )
    overall_denial_rate = provider_counts.agg(
        ratio(F.sum("denied_claims"), F.sum("total_claims"))
    ).scalar()
    z_score = expr(
        "try_divide(denied_claims - total_claims * p, sqrt(total_claims * p * (1 - p)))"
    )
    is_outlier = coalesce(
        (col("total_claims") >= min_claims) & (z_score > max_z), lit(False)
    )
    return (
        provider_counts.withColumn("p", overall_denial_rate)
        .filter("provider_id IS NOT NULL")
        .withColumn("denial_rate", ratio("denied_claims", "total_claims"))
        .withColumns({"z_score": z_score, "is_outlier": is_outlier})
        .drop("p")
    )


def find_stop_loss_breaches(
    fact_claims: DataFrame, threshold: Decimal = STOP_LOSS_THRESHOLD
) -> DataFrame:
    """Find the first date each patient's YTD spend exceeds ``threshold``. Window partitions have at most 366 rows."""
    year_window = Window.partitionBy("patient_id", "year")
    return (
        fact_claims.groupBy("patient_id", "claim_date")
        .agg(sum_money_or_zero("approved_amount").alias("approved"))
        .withColumn("year", year("claim_date"))
        .withColumn("so_far", F.sum("approved").over(year_window.orderBy("claim_date")))
        .withColumn("above_on", when(col("so_far") > threshold, col("claim_date")))
        .groupBy("patient_id", "year")
        .agg(
            F.min("above_on").alias("breach_date"),
            min_by("so_far", "above_on")
            .cast(MONEY_TOTAL_TYPE)
            .alias("approved_at_breach"),
            sum_money("approved").alias("total_approved"),
        )
        .filter("breach_date IS NOT NULL")
        .withColumn(
            "excess_amount",
            greatest(col("total_approved") - threshold, lit(0)).cast(MONEY_TOTAL_TYPE),
        )
    )


def find_suspected_duplicate_claims(
    claims: DataFrame, within_days: int = 3
) -> DataFrame:
    """Find claims with the same patient, provider, procedure and amount as a prior claim within ``within_days``."""
    match_keys = ["patient_id", "provider_id", "procedure_code", "claim_amount"]
    matchable_claims = claims.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in match_keys)
    )
    days_apart = datediff("claim_date", "previous.claim_date")
    return (
        Sequences.of(claims, match_keys, ["claim_date", "claim_id"])
        .with_previous(matchable_claims, "claim_id", "claim_date")
        .filter(days_apart <= within_days)
        .select(
            "claim_id",
            col("previous.claim_id").alias("previous_claim_id"),
            "patient_id",
            "provider_id",
            "claim_date",
            days_apart.alias("days_apart"),
            "approved_amount",
        )
    )


def summarise_status_transitions(raw_claims: DataFrame) -> DataFrame:
    """Summarise the count and duration in days of claim status transitions across valid feed records."""
    sequences = Sequences.of(raw_claims, ["claim_id"], ARRIVAL_ORDER)
    valid_claims = (
        CLAIMS.contract.validate(raw_claims)
        .accepted()
        .select("claim_id", *ARRIVAL_ORDER, "claim_status")
    )
    if sequences.cuts is not None:
        # Drop exact duplicates: they do not affect the result, and no range boundary can split them.
        valid_claims = valid_claims.distinct()
    with_previous_status = sequences.with_previous(
        sequences.prepared(valid_claims), "claim_status"
    )
    status_changes = with_previous_status.filter(
        "NOT (claim_status <=> previous.claim_status)"
    ).drop("previous")
    days_in_status = datediff("batch_date", "previous.batch_date")
    return (
        sequences.with_previous(
            sequences.prepared(status_changes), "claim_status", "batch_date"
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            col("previous.claim_status").alias("from_status"),
            col("claim_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("claim_id").alias("claims"),
            avg(days_in_status).alias("avg_days"),
            F.max(days_in_status).alias("max_days"),
        )
    )


def build_lag_triangle(
    accepted_claims: DataFrame,
    existing_claims: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Aggregate new claims by service month and the lag in months until they were first received."""
    first_seen = first_per_key(accepted_claims, ["claim_id"], ARRIVAL_ORDER)
    lag_months = month_index("batch_date") - month_index("claim_date")
    month_window = Window.partitionBy("service_month")
    cumulative_claimed = F.sum("total_claimed").over(month_window.orderBy("lag_months"))
    return (
        anti_join(
            first_seen.filter(calendar.holds("claim_date")),
            existing_claims,
            ["claim_id"],
        )
        .groupBy(
            month_start("claim_date").alias("service_month"),
            lag_months.alias("lag_months"),
        )
        .agg(
            count("*").alias("claim_count"),
            sum_money("claim_amount").alias("total_claimed"),
        )
        .withColumn("cumulative_claimed", cumulative_claimed.cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "completion",
            ratio("cumulative_claimed", F.sum("total_claimed").over(month_window)),
        )
    )


def compute_cost_restatement(
    accepted_claims: DataFrame,
    existing_claims: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Reconcile each month's approved cost before and after upserting the accepted claims."""

    def select_snapshot(claims: DataFrame, label: str) -> DataFrame:
        month = month_start("claim_date")
        amount = zero_if_null("approved_amount")
        return claims.select(
            "claim_id", month.alias(f"month_{label}"), amount.alias(label)
        )

    def sum_if(amount: str, condition: str, name: str) -> Column:
        return sum_money_or_zero(expr(f"if({condition}, {amount}, NULL)")).alias(name)

    latest_claims = last_per_key(accepted_claims, ["claim_id"], ARRIVAL_ORDER)
    return (
        select_snapshot(existing_claims, "before")
        .join(select_snapshot(latest_claims, "after"), "claim_id", "full")
        .groupBy(
            "month_before", coalesce("month_after", "month_before").alias("month_after")
        )
        .agg(
            F.sum("before").alias("before"),
            F.sum(coalesce("after", "before")).alias("after"),
        )
        .selectExpr(
            "*", "explode(array_distinct(array(month_before, month_after))) AS month"
        )
        .filter(calendar.holds("month"))
        .groupBy("month")
        .agg(
            sum_if("before", "month_before = month", "approved_before"),
            sum_if("after", "month_before IS NULL", "new_claims"),
            sum_if("after", "month_before <> month", "moved_in"),
            sum_if("before", "month_after <> month", "moved_out"),
            sum_if("after - before", "month_before = month_after", "repriced"),
            sum_if("after", "month_after = month", "approved_after"),
        )
    )
