"""Transformations from silver to the star schema, shared by the gold jobs and by reports that bypass them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    rpad,
    weekday,
    weekofyear,
    year,
)

from payerlake.functions import clinical
from payerlake.functions.columns import ColumnOrName
from payerlake.functions.dates import REPORTING_CALENDAR, Calendar, completed_years
from payerlake.operators.history import get_current_versions


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Return one row per calendar day, with ISO week numbers and month names right-padded to the longest name."""
    days_df = spark.range(calendar.days, numPartitions=1)
    return days_df.select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("date_key")
    ).select(
        "date_key",
        year("date_key").alias("year"),
        quarter("date_key").alias("quarter"),
        month("date_key").alias("month"),
        rpad(date_format("date_key", "MMMM"), len("September"), " ").alias(
            "month_name"
        ),
        dayofmonth("date_key").alias("day"),
        weekofyear("date_key").alias("week_of_year"),
        (weekday("date_key") >= 5).alias("is_weekend"),
    )


def build_member_dimension(patients_df: DataFrame, as_of: date) -> DataFrame:
    """Return one dimension row for each patient who has a current version."""
    return get_current_versions(patients_df, "patient_id").select(
        *member_columns(as_of)
    )


def member_columns(as_of: date) -> tuple[ColumnOrName, ...]:
    """Return the member dimension columns derived from a patient version."""
    age = completed_years("date_of_birth", as_of)
    return (
        "patient_id",
        clinical.full_name().alias("full_name"),
        age.alias("age"),
        clinical.age_band(age).alias("age_band"),
        "gender",
        "plan_type",
        "zip_code",
        clinical.condition_count().alias("chronic_condition_count"),
        clinical.is_chronic().alias("is_chronic"),
        lit(True).alias("is_current"),
    )


def build_claim_facts(claims_df: DataFrame) -> DataFrame:
    """Convert silver claims to fact rows, without filtering by date."""
    return claims_df.withColumn("denied_amount", clinical.denied_amount()).drop(
        "encounter_id", "updated_at"
    )


def build_encounter_facts(encounters_df: DataFrame) -> DataFrame:
    """Convert silver encounters to fact rows, without filtering by date."""
    return encounters_df.withColumn(
        "length_of_stay_days", clinical.length_of_stay()
    ).drop("updated_at")
