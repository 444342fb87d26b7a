"""Valid raw records that tests can override field by field. All people and claims are synthetic."""

import csv
import io
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payerlake.plans.entities import Entity
from payerlake.runtime import create_literal_df

BATCH_DATE = date(2026, 3, 1)

VALID_RECORDS = {
    "patients": {
        "patient_id": "P1",
        "first_name": "Ida",
        "last_name": "Voss",
        "date_of_birth": "1980-05-17",
        "gender": "F",
        "plan_type": "HMO",
        "plan_start_date": "2024-07-01",
        "zip_code": "02134",
        "chronic_conditions": None,
    },
    "claims": {
        "claim_id": "C1",
        "patient_id": "P1",
        "encounter_id": "E1",
        "claim_date": "2026-02-10",
        "diagnosis_code": "I10",
        "procedure_code": "X1",
        "claim_amount": "80.00",
        "approved_amount": "0",
        "claim_status": "PAID",
        "provider_id": "D1",
    },
    "encounters": {
        "encounter_id": "E1",
        "patient_id": "P1",
        "admit_date": "2026-02-10",
        "discharge_date": "2026-02-12",
        "encounter_type": "ER",
        "facility_id": "F1",
        "is_readmission": "false",
    },
}


def create_raw_df(spark: SparkSession, entity: Entity, *overrides: dict) -> DataFrame:
    """Create a raw DataFrame with one sequentially numbered row per override of the entity's valid record."""
    columns = ", ".join(
        f"{name} string" for name in ["source_file", *entity.contract.field_names]
    )
    base_record = {
        "batch_date": BATCH_DATE,
        "file_id": 0,
        "source_file": "sample.csv",
        **VALID_RECORDS[entity.name],
    }
    rows = [
        base_record | {"record_no": record_no} | override
        for record_no, override in enumerate(overrides)
    ]
    return create_literal_df(
        spark, rows, f"batch_date date, file_id bigint, record_no bigint, {columns}"
    )


def csv_text(entity: Entity, *overrides: dict) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, entity.contract.field_names)
    writer.writeheader()
    writer.writerows(VALID_RECORDS[entity.name] | override for override in overrides)
    return buffer.getvalue()
