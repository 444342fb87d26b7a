"""Labelled examples for the denial, readmission and high-cost models. All features are point-in-time correct."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    log1p,
    struct,
    trim,
    unix_date,
    upper,
    when,
)

from payerlake.functions.clinical import condition_count, is_denied, length_of_stay
from payerlake.functions.columns import ColumnOrName, as_column
from payerlake.functions.dates import utc_date
from payerlake.functions.numbers import zero_if_null
from payerlake.models.classifier import RiskClassifier
from payerlake.operators.skew import skew_join_on_keys

DECIDED_STATUSES = ("APPROVED", "PAID", "DENIED")
HIGH_COST_THRESHOLD = Decimal(10_000)

_PATIENT_NUMERIC_FEATURES = ("age", "conditions")
_PATIENT_CATEGORICAL_FEATURES = ("has_age",)

DENIAL_CLASSIFIER = RiskClassifier(
    "denied", numbers=["size"], categories=["provider_id", "procedure_code"]
)
READMISSION_CLASSIFIER = RiskClassifier(
    "readmitted",
    numbers=[
        "stay",
        "visits_in_month",
        "visits_in_year",
        "readmissions_in_year",
        *_PATIENT_NUMERIC_FEATURES,
    ],
    categories=[
        "kind",
        "facility_id",
        "is_readmission",
        *_PATIENT_CATEGORICAL_FEATURES,
    ],
)
HIGH_COST_MEMBER_CLASSIFIER = RiskClassifier(
    "high_cost",
    numbers=["claimed", "claims", "active_months", *_PATIENT_NUMERIC_FEATURES],
    categories=_PATIENT_CATEGORICAL_FEATURES,
    penalty=1.0,
)


def _clipped_log1p(value: ColumnOrName) -> Column:
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))


def _patient_version_struct() -> Column:
    """Build a patient version struct, ordered so that ``max`` selects the latest ``effective_from``."""
    return struct(
        "effective_from",
        "surrogate_key",
        "date_of_birth",
        condition_count().alias("conditions"),
    )


def _patient_features(year: Column) -> list[Column]:
    """Derive features from the `_patient_version_struct` in column ``version``, which is null for unknown patients."""
    age = greatest(year - F.year("version.date_of_birth"), lit(0))
    return [
        (age / 25).alias("age"),
        _clipped_log1p(zero_if_null("version.conditions")).alias("conditions"),
        isnotnull("version.date_of_birth").alias("has_age"),
    ]


def build_denial_examples(claims: DataFrame) -> DataFrame:
    """Build one example per adjudicated claim, using only features known at submission."""
    return claims.filter(col("claim_status").isin(*DECIDED_STATUSES)).select(
        "claim_id",
        "claim_date",
        is_denied().alias("denied"),
        _clipped_log1p("claim_amount").alias("size"),
        "provider_id",
        "procedure_code",
    )


def build_readmission_examples(
    encounters: DataFrame, patients: DataFrame, within_days: int = 30
) -> DataFrame:
    """Build one example per discharge from prior utilisation, labelled by whether a flagged readmission followed.

    Lookback and lookahead windows run on one row per patient and day, which avoids a self-join on encounters.
    """
    readmission_flag = zero_if_null(col("is_readmission").cast("int"))
    admissions = encounters.select(
        "patient_id", col("admit_date").alias("day"), readmission_flag.alias("flagged")
    )
    discharges = encounters.selectExpr("patient_id", "discharge_date AS day").filter(
        "day IS NOT NULL"
    )
    versions = patients.select(
        "patient_id",
        date_add(utc_date("effective_from"), 1).alias("day"),
        _patient_version_struct().alias("version"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day_number")
    daily_activity = (
        admissions.unionByName(discharges, allowMissingColumns=True)
        .unionByName(versions, allowMissingColumns=True)
        .groupBy("patient_id", "day")
        .agg(
            count("flagged").alias("visits"),
            F.sum("flagged").alias("flagged"),
            F.max("version").alias("version"),
        )
        .withColumn("day_number", unix_date("day"))
    )
    admission_features = daily_activity.select(
        "patient_id",
        col("day").alias("admit_date"),
        _clipped_log1p(
            F.sum("visits").over(patient_window.rangeBetween(-30, -1))
        ).alias("visits_in_month"),
        _clipped_log1p(
            F.sum("visits").over(patient_window.rangeBetween(-365, -1))
        ).alias("visits_in_year"),
        _clipped_log1p(
            F.sum("flagged").over(patient_window.rangeBetween(-365, -1))
        ).alias("readmissions_in_year"),
    )
    discharge_lookup = daily_activity.select(
        "patient_id",
        col("day").alias("discharge_date"),
        zero_if_null(
            F.sum("flagged").over(patient_window.rangeBetween(0, within_days))
        ).alias("flagged_ahead"),
        last("version", ignorenulls=True).over(patient_window).alias("version"),
    )
    own_flag_in_window = when(
        datediff("admit_date", "discharge_date").between(0, within_days),
        readmission_flag,
    ).otherwise(0)
    enriched = skew_join_on_keys(
        encounters,
        admission_features,
        ["patient_id", "admit_date"],
        spread_by="encounter_id",
    )
    return skew_join_on_keys(
        enriched,
        discharge_lookup,
        ["patient_id", "discharge_date"],
        spread_by="encounter_id",
        like=encounters,
    ).select(
        "encounter_id",
        "discharge_date",
        (col("flagged_ahead") > own_flag_in_window).alias("readmitted"),
        upper(trim("encounter_type")).alias("kind"),
        "facility_id",
        "is_readmission",
        _clipped_log1p(length_of_stay()).alias("stay"),
        "visits_in_month",
        "visits_in_year",
        "readmissions_in_year",
        *_patient_features(F.year("discharge_date")),
    )


def build_high_cost_examples(
    claims: DataFrame,
    patients: DataFrame,
    years: Sequence[int],
    threshold: Decimal = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Label each patient-year with claims in ``years`` by whether the next year's cost is at least ``threshold``."""
    year = F.year("claim_date")
    next_year_window = (
        Window.partitionBy("patient_id").orderBy("year").rangeBetween(1, 1)
    )
    utilisation = (
        claims.filter(
            col("claim_date").between(
                f"{min(years):04d}-01-01", f"{max(years) + 1:04d}-12-31"
            )
        )
        .groupBy("patient_id", year.alias("year"))
        .agg(
            F.sum("approved_amount").alias("approved"),
            _clipped_log1p(F.sum("claim_amount")).alias("claimed"),
            _clipped_log1p(count("*")).alias("claims"),
            _clipped_log1p(
                expr("bit_count(bit_or(shiftleft(1, month(claim_date))))")
            ).alias("active_months"),
        )
        .withColumn(
            "high_cost",
            zero_if_null(F.sum("approved").over(next_year_window)) >= threshold,
        )
        .filter(col("year").isin(*years))
    )
    year_end_versions = (
        patients.withColumn("year", explode(lit(list(years))))
        .filter(F.year(utc_date("effective_from")) <= col("year"))
        .groupBy("patient_id", "year")
        .agg(F.max(_patient_version_struct()).alias("version"))
    )
    return utilisation.join(year_end_versions, ["patient_id", "year"], "left").select(
        "patient_id",
        "year",
        "high_cost",
        "claimed",
        "claims",
        "active_months",
        *_patient_features(col("year")),
    )
