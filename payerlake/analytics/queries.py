"""Named analytics queries that run against a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from payerlake.analytics import budget, care, claims, enrollment, members, sketches
from payerlake.inputs import (
    read_accepted_rows,
    dim_patient,
    read_existing_table,
    fact_claims,
    fact_encounters,
    read_raw_feed,
)
from payerlake.plans.entities import CLAIMS
from payerlake.sources.datasets import read_dataset


def readmission_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 30-day readmissions from encounter dates and compare them with the source flag.

    The views rely on the source flag; this query checks its reliability.
    """
    return care.derive_readmissions(read_existing_table(spark, data_dir, "encounters"))


def risk_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's observed readmissions with those expected for its case mix.

    An unadjusted rate would penalise facilities that treat older and sicker patients.
    """
    return care.compute_risk_adjusted_readmissions(
        fact_encounters(spark, data_dir), dim_patient(spark, data_dir)
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous episodes of care per patient, merging transfers into a single episode.

    Counting encounters would overstate admissions for transferred patients.
    """
    return care.build_care_episodes(read_existing_table(spark, data_dir, "encounters"))


def encounter_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of admissions by encounter type and calendar month.

    Divide by the index to avoid mistaking a winter peak for growth.
    """
    return care.compute_encounter_seasonality(fact_encounters(spark, data_dir))


def encounter_cost_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total encounter cost and readmission cost by facility.

    Quantifies the financial impact of readmissions and exposes unbilled encounters.
    """
    return care.compute_encounter_cost_by_facility(
        fact_encounters(spark, data_dir), read_existing_table(spark, data_dir, "claims")
    )


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by their centrality in the referral graph.

    Major referral destinations are the most important providers for a network to retain.
    """
    return care.rank_providers_by_referrals(fact_claims(spark, data_dir))


def cost_by_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost by the plan in effect on each claim date.

    Using the current plan would misattribute the historical cost of members who switched.
    """
    return enrollment.compute_cost_by_plan_as_of(
        fact_claims(spark, data_dir), read_existing_table(spark, data_dir, "patients")
    )


def enrolled_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost per enrolled member, by plan.

    All enrolled members pay premiums, so this is the metric to compare premiums against.
    """
    return enrollment.compute_enrolled_pmpm(
        fact_claims(spark, data_dir), read_existing_table(spark, data_dir, "patients")
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's monthly cost and PMPM with its budget and premium.

    The year-to-date variance shows whether the year is on track.
    """
    budget_lines = read_dataset(spark, data_dir, "plan_budget")
    return budget.compute_budget_variance(
        fact_claims(spark, data_dir),
        read_existing_table(spark, data_dir, "patients"),
        budget_lines,
    )


def renewal_premium_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's 12-month cost trend with its premium trend.

    The gap is the rate change to request at renewal.
    """
    return budget.compute_renewal_premium_gap(budget_variance(spark, data_dir))


def enrollment_age_band_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly membership by plan and age band, with changes from joining, leaving, ageing and switching.

    An ageing membership raises cost even when prices are unchanged.
    """
    return enrollment.compute_age_band_shift(
        read_existing_table(spark, data_dir, "patients")
    )


def enrollment_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members staying in, joining, leaving and switching plans each quarter.

    These transitions are not visible in a snapshot of the plan mix.
    """
    return enrollment.count_plan_switches(
        read_existing_table(spark, data_dir, "patients")
    )


def chronic_prevalence_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence and member cost for each chronic condition.

    The difference between total and condition-specific spend reflects the cost of comorbidities.
    """
    return members.compute_chronic_prevalence_cost(
        read_existing_table(spark, data_dir, "patients"), fact_claims(spark, data_dir)
    )


def chronic_onset_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each newly chronic patient's cost in the 180 days before and after onset.

    Provides a baseline for evaluating disease management.
    """
    return members.compute_chronic_onset_cost(
        read_existing_table(spark, data_dir, "patients"),
        read_existing_table(spark, data_dir, "claims"),
    )


def duplicate_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that probably belong to the same person.

    Duplicate enrollment splits a person's cost across ids, which can hide high-cost members.
    """
    return members.cluster_duplicate_members(
        read_existing_table(spark, data_dir, "patients")
    )


def denial_outlier_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers with a statistically significant excess of denials.

    The raw denial rate would over-flag low-volume providers, whose rates have the highest variance.
    """
    return claims.flag_denial_outlier_providers(fact_claims(spark, data_dir))


def stop_loss_breaches(
    spark: SparkSession, data_dir: str, threshold: Decimal = claims.STOP_LOSS_THRESHOLD
) -> DataFrame:
    """Find patients whose annual spend exceeded the stop-loss threshold, with the breach date and excess amount.

    The excess is recoverable from the reinsurer.
    """
    return claims.find_stop_loss_breaches(fact_claims(spark, data_dir), threshold)


def duplicate_claim_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that appear to have been rebilled under a new claim id.

    Upserts are keyed on claim id, so these duplicates are paid and counted twice.
    """
    return claims.find_suspected_duplicate_claims(
        read_existing_table(spark, data_dir, "claims")
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise status transitions in the claim feed and their durations.

    The silver layer keeps only the latest status, so adjudication time is not available elsewhere.
    """
    return claims.summarise_status_transitions(read_raw_feed(spark, data_dir, CLAIMS))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag triangle of new claims, with completion factors for each service month.

    Late-arriving claims cause the cost trend to understate recent months.
    """
    return claims.build_lag_triangle(
        read_accepted_rows(spark, data_dir, CLAIMS),
        read_existing_table(spark, data_dir, "claims"),
    )


def cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the feed's changes to each month's published cost into new, moved and repriced claims.

    Lets finance reconcile changes to previously reported months.
    """
    return claims.compute_cost_restatement(
        read_accepted_rows(spark, data_dir, CLAIMS),
        read_existing_table(spark, data_dir, "claims"),
    )


def approx_claimant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claimants per diagnosis group and period.

    Distinct counts are not additive across months, but their sketches can be merged.
    """
    return sketches.estimate_claimant_counts(fact_claims(spark, data_dir))


def approx_member_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of annual spend per patient.

    Provides thresholds for high-cost programmes without a global sort of patients.
    """
    return sketches.estimate_member_spend_percentiles(fact_claims(spark, data_dir))


def approx_claim_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim amount percentiles for each procedure.

    Provides a benchmark for identifying price outliers.
    """
    return sketches.estimate_claim_size_percentiles(fact_claims(spark, data_dir))


def approx_heavy_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers that each account for roughly 1% or more of all denials.

    Uses a small sketch to identify providers for follow-up in a single pass.
    """
    return sketches.find_heavy_hitter_providers(fact_claims(spark, data_dir))
