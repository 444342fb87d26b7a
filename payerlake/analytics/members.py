"""Member analytics: chronic condition prevalence and cost, and duplicate member detection."""

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    datediff,
    explode_outer,
    expr,
    inline,
    lit,
    lower,
    min_by,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
)

from payerlake.functions.clinical import diagnosis_group, is_chronic, split_conditions
from payerlake.functions.columns import ColumnOrName
from payerlake.functions.dates import utc_date
from payerlake.functions.numbers import sum_money_or_zero, zero_if_null, ratio
from payerlake.operators.graph import connected_components
from payerlake.operators.history import get_current_keys, get_current_versions
from payerlake.operators.skew import with_group_aggregate


def _condition_group(code: ColumnOrName) -> Column:
    return translate(
        diagnosis_group(trim(code)), string.ascii_lowercase, string.ascii_uppercase
    )


def compute_chronic_prevalence_cost(
    patients: DataFrame, fact_claims: DataFrame
) -> DataFrame:
    """Compute prevalence, total member spend and condition-specific spend for each chronic condition."""
    condition_groups = array_remove(
        array_distinct(transform(split_conditions(), _condition_group)), ""
    )
    chronic_members = (
        get_current_versions(patients, "patient_id")
        .filter(is_chronic())
        .select("patient_id", condition_groups.alias("groups"))
    )
    spend = fact_claims.groupBy(
        "patient_id", _condition_group("diagnosis_code").alias("claimed_for")
    ).agg(F.sum("approved_amount").alias("approved"))
    condition_totals = (
        spend.join(chronic_members, "patient_id")
        .unionByName(
            chronic_members.withColumn("is_member", lit(True)), allowMissingColumns=True
        )
        .withColumn("condition_group", explode_outer("groups"))
        .filter("condition_group IS NOT NULL")
        .groupBy("condition_group")
        .agg(
            count("is_member").alias("members"),
            sum_money_or_zero("approved").alias("total_approved"),
            sum_money_or_zero(
                expr("if(claimed_for = condition_group, approved, 0)")
            ).alias("condition_approved"),
        )
    )
    population = get_current_keys(patients, "patient_id").agg(count("*")).scalar()
    prevalence = ratio("members", population).alias("prevalence")
    return condition_totals.select(
        "condition_group", "members", prevalence, "total_approved", "condition_approved"
    )


def compute_chronic_onset_cost(
    patients: DataFrame, claims: DataFrame, days: int = 180
) -> DataFrame:
    """Compute claim counts and cost for the ``days`` before and after a patient was first recorded as chronic."""
    onsets = (
        patients.groupBy("patient_id")
        .agg(
            min_by(is_chronic(), struct("effective_from", "surrogate_key")).alias(
                "from_the_start"
            ),
            utc_date(F.min(when(is_chronic(), col("effective_from")))).alias(
                "onset_date"
            ),
        )
        .filter("onset_date IS NOT NULL AND NOT from_the_start")
    )
    daily_totals = claims.groupBy("patient_id", "claim_date").agg(
        count("*").alias("claims"), F.sum("approved_amount").alias("approved")
    )
    days_since_onset = datediff("claim_date", "onset_date")
    periods = {
        "before": days_since_onset.between(-days, -1),
        "after": days_since_onset.between(0, days - 1),
    }
    return (
        onsets.join(daily_totals, "patient_id", "left")
        .groupBy("patient_id", "onset_date")
        .agg(
            *[
                zero_if_null(F.sum(when(in_period, col("claims")))).alias(
                    f"claims_{name}"
                )
                for name, in_period in periods.items()
            ],
            *[
                sum_money_or_zero(when(in_period, col("approved"))).alias(
                    f"approved_{name}"
                )
                for name, in_period in periods.items()
            ],
        )
    )


def cluster_duplicate_members(patients: DataFrame) -> DataFrame:
    """Cluster members who match on date of birth and at least two of first name, last name and zip code.

    Members that share a blocking key are linked only to the smallest id in the block. This yields the same
    connected components as linking all pairs, with at most three edges per member.
    """
    match_fields = {
        "first": lower(trim("first_name")),
        "last": lower(trim("last_name")),
        "zip": substring("zip_code", 1, 5),
    }
    block_structs = [
        struct(
            lit(index).alias("pairing"),
            match_fields[field_a].alias("one"),
            match_fields[field_b].alias("two"),
        )
        for index, (field_a, field_b) in enumerate(combinations(match_fields, 2))
    ]
    member_blocks = (
        get_current_versions(patients, "patient_id")
        .select("patient_id", "date_of_birth", inline(array(*block_structs)))
        .filter("date_of_birth IS NOT NULL AND one <> '' AND two <> ''")
    )
    blocking_keys = ["date_of_birth", "pairing", "one", "two"]
    edges = with_group_aggregate(
        member_blocks,
        blocking_keys,
        "smallest",
        F.min,
        "patient_id",
        spread_by="patient_id",
    )
    components = connected_components(edges, "patient_id", "smallest")
    cluster_members = components.selectExpr(
        "explode(array(node, component)) AS patient_id", "component"
    ).distinct()
    with_cluster_size = with_group_aggregate(
        cluster_members, ["component"], "size", F.sum, lit(1), spread_by="patient_id"
    )
    return (
        get_current_keys(patients, "patient_id")
        .join(with_cluster_size, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(component, patient_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
