"""Business views over the star schema. Claims of every status are included, even those not yet adjudicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from payerlake.functions.clinical import diagnosis_group, is_denied
from payerlake.functions.columns import ColumnOrName
from payerlake.functions.dates import month_start
from payerlake.functions.numbers import sum_money, percent, ratio, rounded_ratio
from payerlake.operators.ranking import with_rank


def monthly_cost_trend(fact_claims: DataFrame) -> DataFrame:
    """Aggregate claim volume and cost by month. ``pmpm_approved`` divides by members with claims, not enrollment."""
    monthly_totals = fact_claims.groupBy(month_start("claim_date").alias("month")).agg(
        count_distinct("patient_id").alias("members_with_claims"),
        count("*").alias("claim_count"),
        sum_money("claim_amount").alias("total_claimed"),
        sum_money("approved_amount").alias("total_approved"),
    )
    return monthly_totals.withColumn(
        "pmpm_approved", ratio("total_approved", "members_with_claims")
    )


def chronic_condition_cost(fact_claims: DataFrame) -> DataFrame:
    """Aggregate patients, claims and approved cost by diagnosis group, including non-chronic groups."""
    return fact_claims.groupBy(diagnosis_group().alias("diagnosis_group")).agg(
        count_distinct("patient_id").alias("patients_affected"),
        count("*").alias("claim_count"),
        sum_money("approved_amount").alias("total_approved"),
        rounded_ratio(F.sum("approved_amount"), count("approved_amount"), 12, 2).alias(
            "avg_claim_value"
        ),
    )


def readmission_rates(
    fact_encounters: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute readmission rates from the source's readmission flag, and the average length of completed stays."""
    readmission_count = count_if("is_readmission")
    length_of_stay_col = "length_of_stay_days"
    return fact_encounters.groupBy(*group_cols).agg(
        count("*").alias("total_encounters"),
        readmission_count.alias("readmissions"),
        percent(readmission_count, count("*")).alias("readmission_rate_pct"),
        rounded_ratio(
            F.sum(length_of_stay_col), count(length_of_stay_col), 20, 1
        ).alias("avg_length_of_stay"),
    )


def readmission_rate_by_facility(fact_encounters: DataFrame) -> DataFrame:
    """Compute `readmission_rates` per facility, across all encounter types."""
    return readmission_rates(fact_encounters, "facility_id")


def member_spend(
    fact_claims: DataFrame, dim_patient: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute ``total_approved`` per current member. Claims are aggregated before the join to avoid key skew."""
    spend = fact_claims.groupBy("patient_id", *group_cols).agg(
        sum_money("approved_amount").alias("total_approved")
    )
    return spend.join(dim_patient.filter("is_current"), "patient_id")


def rank_by_cost(spend: DataFrame) -> DataFrame:
    """Add ``cost_rank`` and ``cumulative_cost_pct`` to `member_spend` output. Tied members get the same values."""
    ranked = with_rank(spend, "total_approved", identity="patient_id")
    cumulative_pct = percent("running_total", "grand_total", precision=20)
    return ranked.select(
        *spend.columns,
        col("rank").alias("cost_rank"),
        cumulative_pct.alias("cumulative_cost_pct")
    )


def patient_cost_ranking(fact_claims: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Rank all members with claims by spend. Claims with no matching patient are excluded, even from totals."""
    output_cols = [
        "patient_id",
        "full_name",
        "age_band",
        "plan_type",
        "is_chronic",
        "total_approved",
    ]
    return rank_by_cost(member_spend(fact_claims, dim_patient).select(*output_cols))


def enrollment_mix(dim_patient: DataFrame) -> DataFrame:
    """Count current members (total and chronic) by plan, age band and gender, whether or not they have claims."""
    return (
        dim_patient.filter("is_current")
        .groupBy("plan_type", "age_band", "gender")
        .agg(
            count("*").alias("member_count"),
            count_if("is_chronic").alias("chronic_member_count"),
        )
    )


def denial_analysis(fact_claims: DataFrame) -> DataFrame:
    """Aggregate denials by month and provider. ``denied_amount`` is null, not 0, for groups with no denials."""
    denied_count = count_if(is_denied())
    return fact_claims.groupBy(
        month_start("claim_date").alias("month"), "provider_id"
    ).agg(
        denied_count.alias("denied_claims"),
        count("*").alias("total_claims"),
        percent(denied_count, count("*")).alias("denial_rate_pct"),
        sum_money(when(is_denied(), col("claim_amount"))).alias("denied_amount"),
    )
