"""Care utilization analytics: readmissions, episodes, seasonality, cost per encounter and provider referrals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)

from payerlake.functions.clinical import normalise_encounter_type
from payerlake.functions.numbers import sum_money_or_zero, zero_if_null, ratio
from payerlake.operators.graph import page_rank
from payerlake.operators.sequence import Sequences
from payerlake.operators.skew import skew_join_on_keys


def derive_readmissions(encounters: DataFrame, within_days: int = 30) -> DataFrame:
    """Flag admissions within ``within_days`` of the patient's previous discharge and compare with the source flag."""
    sequences = Sequences.of(encounters, ["patient_id"], ["admit_date", "encounter_id"])
    days_since_discharge = datediff("admit_date", "previous.discharge_date")
    is_readmission = coalesce(days_since_discharge.between(0, within_days), lit(False))
    return sequences.with_previous(encounters, "encounter_id", "discharge_date").select(
        "encounter_id",
        "patient_id",
        col("previous.encounter_id").alias("previous_encounter_id"),
        days_since_discharge.alias("days_since_discharge"),
        is_readmission.alias(f"is_readmission_{within_days}d"),
        (is_readmission == coalesce("is_readmission", lit(False))).alias(
            "agrees_with_flag"
        ),
    )


def compute_risk_adjusted_readmissions(
    fact_encounters: DataFrame, dim_patient: DataFrame
) -> DataFrame:
    """Compare each facility's flagged readmissions with the number expected from network rates for its case mix.

    Case groups are defined by encounter type, age band and chronic status; unknown patients form a separate band.
    An observed-to-expected ratio above 1 means more readmissions than the case mix predicts.
    """
    case_group = struct("kind", "age_band", "is_chronic").alias("case_group")
    sum_exprs = [F.sum(name).alias(name) for name in ("encounters", "readmissions")]
    case_mix = (
        fact_encounters.groupBy(
            "patient_id", "facility_id", normalise_encounter_type().alias("kind")
        )
        .agg(
            count("*").alias("encounters"),
            count_if("is_readmission").alias("readmissions"),
        )
        .join(dim_patient, "patient_id", "left")
        .groupBy("facility_id", case_group)
        .agg(*sum_exprs)
    )
    # Small enough to broadcast: four encounter types, five age bands and a chronic flag give fewer than 50 groups.
    network_rates = case_mix.groupBy("case_group").agg(
        ratio(F.sum("readmissions"), F.sum("encounters")).alias("usual_rate")
    )
    return (
        case_mix.join(broadcast(network_rates), "case_group")
        .groupBy("facility_id")
        .agg(*sum_exprs, expr("sum(encounters * usual_rate) AS expected_readmissions"))
        .withColumn(
            "observed_to_expected", ratio("readmissions", "expected_readmissions")
        )
    )


def build_care_episodes(encounters: DataFrame) -> DataFrame:
    """Merge each patient's overlapping and adjacent encounters into episodes.

    Boundaries are computed on one row per patient and admission date, so the date range bounds window partition size.
    """
    intervals = encounters.withColumn(
        "last_day", greatest("admit_date", "discharge_date")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("admit_date")
    max_previous_end = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_starts = (
        intervals.groupBy("patient_id", "admit_date")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn(
            "opens",
            when(datediff("admit_date", max_previous_end) <= 1, None).otherwise(
                col("admit_date")
            ),
        )
        .select(
            "patient_id",
            "admit_date",
            F.max("opens").over(patient_window).alias("episode_start"),
        )
    )
    return (
        skew_join_on_keys(
            intervals,
            episode_starts,
            ["patient_id", "admit_date"],
            spread_by="encounter_id",
        )
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("last_day").alias("episode_end"),
            count("*").alias("encounter_count"),
            count_distinct("facility_id").alias("facility_count"),
            count_if("is_readmission").alias("flagged_readmissions"),
        )
    )


def compute_encounter_seasonality(fact_encounters: DataFrame) -> DataFrame:
    """Compute each calendar month's admissions relative to the monthly average, using complete years only."""
    year_window = Window.partitionBy("kind", "year")
    return (
        fact_encounters.groupBy(
            normalise_encounter_type().alias("kind"),
            year("admit_date").alias("year"),
            month("admit_date").alias("month_of_year"),
        )
        .count()
        .withColumns(
            {
                "months": count("*").over(year_window),
                "year_count": F.sum("count").over(year_window),
            }
        )
        .filter("months = 12")
        .groupBy("kind", "month_of_year")
        .agg(
            count("*").cast("int").alias("years"),
            F.sum("count").alias("encounters"),
            avg(expr("12 * count / year_count")).alias("seasonal_index"),
        )
    )


def compute_encounter_cost_by_facility(
    fact_encounters: DataFrame, claims: DataFrame
) -> DataFrame:
    """Aggregate encounter cost by facility. Claims must match on both encounter id and patient id."""
    join_keys = ["encounter_id", "patient_id"]
    claim_totals = claims.groupBy(*join_keys).agg(
        count("*").alias("claims"), F.sum("approved_amount").alias("approved")
    )
    return (
        fact_encounters.join(claim_totals, join_keys, "left")
        .groupBy("facility_id")
        .agg(
            count("*").alias("encounters"),
            count_if(isnull("claims")).alias("unbilled_encounters"),
            zero_if_null(F.sum("claims")).alias("claim_count"),
            sum_money_or_zero("approved").alias("total_approved"),
            sum_money_or_zero(expr("if(is_readmission, approved, NULL)")).alias(
                "readmission_approved"
            ),
        )
        .withColumn("approved_per_encounter", ratio("total_approved", "encounters"))
    )


def rank_providers_by_referrals(
    fact_claims: DataFrame, within_days: int = 30, iterations: int = 20
) -> DataFrame:
    """Run PageRank on referrals, inferred when a patient's next claim is from another provider within ``within_days``."""
    claims = fact_claims.filter("provider_id IS NOT NULL")
    referral_edges = (
        Sequences.of(claims, ["patient_id"], ["claim_date", "claim_id"])
        .with_previous(claims, "provider_id", "claim_date")
        .filter("previous.provider_id <> provider_id")
        .filter(datediff("claim_date", "previous.claim_date") <= within_days)
        .groupBy(
            col("previous.provider_id").alias("source"),
            col("provider_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(
        claims.selectExpr("provider_id AS node"), referral_edges, iterations
    )
    return ranks.selectExpr(
        "node AS provider_id",
        "weight_in AS handoffs_in",
        "weight_out AS handoffs_out",
        "score",
    )
