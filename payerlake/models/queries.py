"""Model queries, run by name on a data directory. Each is fitted on an earlier period and applied to a later one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, substring

from payerlake.inputs import (
    dim_patient,
    read_existing_table,
    fact_claims,
    fact_encounters,
)
from payerlake.models import forecast, pricing, reserves, risk, segments
from payerlake.runtime import materialize, scratch_folder

HELD_OUT_YEAR = 2025
HELD_OUT_FROM = date(HELD_OUT_YEAR, 1, 1)


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the denial risk of each adjudicated claim from the held-out year onwards.

    High-risk claims can be reviewed before they are submitted.
    """
    examples = risk.build_denial_examples(
        read_existing_table(spark, data_dir, "claims")
    )
    is_training = col("claim_date") < HELD_OUT_FROM
    scored = risk.DENIAL_CLASSIFIER.train_and_score(
        examples.filter(is_training),
        examples.filter(~is_training),
        scratch_folder(spark, "denial-model"),
    )
    return scored.select("claim_id", "denied", "risk")


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readmission risk per discharge. December is excluded, as its outcome window extends into the next year.

    High-risk patients can be offered follow-up care.
    """
    discharge_date = col("discharge_date")
    examples = risk.build_readmission_examples(
        read_existing_table(spark, data_dir, "encounters"),
        read_existing_table(spark, data_dir, "patients"),
    )
    examples = materialize(examples, "readmission-examples")
    scored = risk.READMISSION_CLASSIFIER.train_and_score(
        examples.filter(discharge_date < date(HELD_OUT_YEAR - 1, 12, 1)),
        examples.filter(
            discharge_date.between(HELD_OUT_FROM, date(HELD_OUT_YEAR, 11, 30))
        ),
        scratch_folder(spark, "readmission-model"),
    )
    return scored.select("encounter_id", "readmitted", "risk")


def high_cost_member_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient's risk of being high-cost in the held-out year, as of the end of the prior year.

    Case management is most effective before costs are incurred.
    """
    years = (HELD_OUT_YEAR - 2, HELD_OUT_YEAR - 1)
    claims = read_existing_table(spark, data_dir, "claims")
    patients = read_existing_table(spark, data_dir, "patients")
    examples = risk.build_high_cost_examples(claims, patients, years)
    examples = materialize(examples, "high-cost-examples")
    train_df, scoring_df = (examples.filter(col("year") == year) for year in years)
    scored = risk.HIGH_COST_MEMBER_CLASSIFIER.train_and_score(
        train_df, scoring_df, scratch_folder(spark, "high-cost-model")
    )
    return scored.select("patient_id", "high_cost", "risk")


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's utilisation and segment, and write segment sizes and centroids to scratch space.

    Members of the same segment can be offered the same kind of support.
    """
    utilisation = segments.compute_member_utilisation(
        dim_patient(spark, data_dir),
        fact_claims(spark, data_dir),
        fact_encounters(spark, data_dir),
    )
    segmented = segments.with_segments(utilisation)
    segments.summarise_segments(segmented).write.parquet(
        scratch_folder(spark, "segment-profiles")
    )
    return segmented


def pricing_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit cost relativities for plan, age band and three-digit ZIP area.

    One-way averages would confound a plan's cost with the age of its members.
    """
    spend = (
        fact_claims(spark, data_dir)
        .groupBy("patient_id")
        .agg(F.sum("approved_amount").alias("approved"))
    )
    members = dim_patient(spark, data_dir).join(spend, "patient_id", "left")
    factors = {
        "plan": col("plan_type"),
        "age": col("age_band"),
        "area": substring("zip_code", 1, 3),
    }
    return pricing.fit_relativities(members, greatest("approved", lit(0)), factors)


def condition_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly cost per diagnosis group for the held-out year.

    A group that exceeds its forecast is growing faster than trend and seasonality explain.
    """
    return forecast.forecast_condition_cost(
        read_existing_table(spark, data_dir, "claims"), HELD_OUT_YEAR
    )


def unreported_claim_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve per service month, as of the latest load date.

    Care that has been delivered but not yet billed must be accrued.
    """
    return reserves.estimate_ibnr_reserve(
        read_existing_table(spark, data_dir, "claims")
    )
