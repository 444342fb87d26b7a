"""Business definitions of member, claim and encounter attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    lit,
    size,
    split,
    substring,
    trim,
    upper,
    when,
)

from payerlake.functions.columns import ColumnOrName, as_column
from payerlake.functions.numbers import MONEY_TYPE

# Age bands and their exclusive upper bounds. All other ages, including nulls, fall into the last band.
AGE_BANDS = {"0-17": 18, "18-34": 35, "35-49": 50, "50-64": 65}
LAST_AGE_BAND = "65+"

ENCOUNTER_TYPES = ("INPATIENT", "OUTPATIENT", "ER")


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def age_band(age: ColumnOrName) -> Column:
    age_col = as_column(age)
    return coalesce(
        *[when(age_col < upper_bound, band) for band, upper_bound in AGE_BANDS.items()],
        lit(LAST_AGE_BAND)
    )


def diagnosis_group(code: ColumnOrName = "diagnosis_code") -> Column:
    """Return the category of an ICD-10 code (its first three characters)."""
    return substring(code, 1, 3)


def split_conditions(conditions: ColumnOrName = "chronic_conditions") -> Column:
    """Split a pipe-delimited condition list into an array, keeping blanks and duplicates."""
    return split(conditions, r"\|")


def is_chronic(conditions: ColumnOrName = "chronic_conditions") -> Column:
    return coalesce(conditions, lit("")) != ""


def condition_count(conditions: ColumnOrName = "chronic_conditions") -> Column:
    return when(is_chronic(conditions), size(split_conditions(conditions))).otherwise(0)


def normalise_encounter_type(encounter_type: ColumnOrName = "encounter_type") -> Column:
    """Trim and uppercase the encounter type, mapping anything outside `ENCOUNTER_TYPES` to ``OTHER``."""
    normalised = upper(trim(encounter_type))
    return when(normalised.isin(*ENCOUNTER_TYPES), normalised).otherwise("OTHER")


def length_of_stay(
    admit_date: ColumnOrName = "admit_date",
    discharge_date: ColumnOrName = "discharge_date",
) -> Column:
    """Return the length of stay in days: 0 for a same-day visit, null if not yet discharged."""
    return datediff(discharge_date, admit_date)


def is_denied(status: ColumnOrName = "claim_status") -> Column:
    return as_column(status) == "DENIED"


def denied_amount(
    status: ColumnOrName = "claim_status", claim_amount: ColumnOrName = "claim_amount"
) -> Column:
    """Return the full claim amount for denied claims and 0 for all others, including partial approvals."""
    return (
        when(is_denied(status), as_column(claim_amount)).otherwise(0).cast(MONEY_TYPE)
    )
