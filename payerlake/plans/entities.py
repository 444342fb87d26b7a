"""Source entities (patients, claims and encounters) and their data contracts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payerlake.operators import rules
from payerlake.operators.rules import AMOUNT, DATE, FLAG, UPPER_TEXT
from payerlake.operators.validation import Contract, Field, Rule

# Allowed values for enum fields.
GENDERS = ("M", "F", "O")
PLAN_TYPES = ("HMO", "PPO", "EPO", "POS")
CLAIM_STATUSES = ("SUBMITTED", "APPROVED", "DENIED", "PAID", "PENDING")

EARLIEST_BIRTH = date(1900, 1, 1)

# Columns present on every raw row. They identify the row and define its arrival order.
ARRIVAL_ORDER = ("batch_date", "file_id", "record_no")


@dataclass(frozen=True)
class Entity:
    """A source entity. ``name`` is plural (used in load logs); the contract name is singular (used in quarantine)."""

    name: str
    key: str
    contract: Contract
    fact_date: str | None = None

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.contract.field_names if name != self.key]

    def with_null_tokens(self, tokens: Sequence[str]) -> "Entity":
        if tokens == self.contract.null_tokens:
            return self
        return replace(self, contract=replace(self.contract, null_tokens=tokens))


def _id_field(name: str) -> Field:
    return Field(name, rules=[rules.min_length(1)])


def _enum_field(name: str, allowed_values: Sequence[str]) -> Field:
    return Field(name, UPPER_TEXT, [rules.one_of(name, allowed_values)])


_BIRTH_DATE_RULES = [
    Rule(
        "range",
        lambda dob: dob.value > col("batch_date"),
        "Value error, date_of_birth is in the future",
    ),
    Rule(
        "range",
        lambda dob: dob.value < EARLIEST_BIRTH,
        "Value error, date_of_birth implausibly old",
    ),
]

PATIENTS = Entity(
    name="patients",
    key="patient_id",
    contract=Contract(
        "patient",
        [
            _id_field("patient_id"),
            Field("first_name"),
            Field("last_name"),
            Field("date_of_birth", DATE, _BIRTH_DATE_RULES),
            _enum_field("gender", GENDERS),
            _enum_field("plan_type", PLAN_TYPES),
            Field("plan_start_date", DATE),
            Field("zip_code", rules=[rules.min_length(5), rules.max_length(10)]),
            Field("chronic_conditions", required=False),
        ],
    ),
)

CLAIMS = Entity(
    name="claims",
    key="claim_id",
    fact_date="claim_date",
    contract=Contract(
        "claim",
        [
            _id_field("claim_id"),
            _id_field("patient_id"),
            Field("encounter_id"),
            Field("claim_date", DATE),
            Field("diagnosis_code"),
            Field("procedure_code", required=False),
            Field("claim_amount", AMOUNT),
            Field(
                "approved_amount",
                AMOUNT,
                [rules.amount_at_most("approved_amount", "claim_amount")],
            ),
            _enum_field("claim_status", CLAIM_STATUSES),
            Field("provider_id"),
        ],
    ),
)

ENCOUNTERS = Entity(
    name="encounters",
    key="encounter_id",
    fact_date="admit_date",
    contract=Contract(
        "encounter",
        [
            _id_field("encounter_id"),
            _id_field("patient_id"),
            Field("admit_date", DATE),
            Field(
                "discharge_date",
                DATE,
                [rules.not_before("discharge_date", "admit_date")],
                required=False,
            ),
            Field("encounter_type"),
            Field("facility_id"),
            Field("is_readmission", FLAG, required=False),
        ],
    ),
)

ENTITIES = (PATIENTS, CLAIMS, ENCOUNTERS)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)


def with_arrival_columns(feed_df: DataFrame) -> DataFrame:
    """Derive the `ARRIVAL_ORDER` columns for a feed, treating it as a single file numbered by ``row_id``."""
    return feed_df.withColumnRenamed("row_id", "record_no").selectExpr(
        "*", "0L AS file_id"
    )


def batch_dates(df: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )
