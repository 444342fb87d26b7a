"""Schemas of the fourteen core warehouse tables, grouped by layer."""

from payerlake.plans.entities import ARRIVAL_ORDER
from payerlake.sources.table import LogSpec, TableSpec

# Lineage columns; null for rows migrated from a legacy system. Fact tables keep only the batch date.
_LINEAGE = "batch_date date, file_id bigint, record_no bigint"

PATIENT_FIELDS = """
    patient_id string, first_name string, last_name string, date_of_birth date, gender string,
    plan_type string, plan_start_date date, zip_code string, chronic_conditions string"""

VERSION_COLUMNS = "effective_from timestamp, effective_to timestamp, is_current boolean"

_ENCOUNTER_FACT = """
    encounter_id string, patient_id string, admit_date date, discharge_date date, encounter_type string,
    facility_id string, is_readmission boolean, length_of_stay_days int"""

# The bronze tables are partitions of one directory, so all entities can be loaded in a single write.
BRONZE = LogSpec(
    """
    entity string, source_file string, file_id bigint, record_no bigint, row_hash string,
    payload map<string,string>, run_id string, ingested_at timestamp, raw_table string, batch_date date""",
    key=("batch_date", "entity", "row_hash"),
    daily=True,
    split_by=("raw_table",),
)

LAYERS = {
    "bronze": {"patients_raw": BRONZE, "claims_raw": BRONZE, "encounters_raw": BRONZE},
    "silver": {
        "patients": TableSpec(
            f"""
            surrogate_key bigint, {PATIENT_FIELDS}, {VERSION_COLUMNS}, attribute_hash string, last_seen timestamp,
            {_LINEAGE}""",
            key=("patient_id",),
            bucketed=True,
            optional=("last_seen", *ARRIVAL_ORDER),
            varied=("surrogate_key", "patient_id", "attribute_hash"),
        ),
        "claims": TableSpec(
            f"""
            claim_id string, patient_id string, encounter_id string, claim_date date, diagnosis_code string,
            procedure_code string, claim_amount decimal(12,2), approved_amount decimal(12,2),
            claim_status string, provider_id string, updated_at timestamp, {_LINEAGE}""",
            key=("claim_id",),
            bucketed=True,
            optional=ARRIVAL_ORDER,
            varied=(
                "claim_id",
                "patient_id",
                "encounter_id",
                "claim_amount",
                "approved_amount",
                "updated_at",
            ),
        ),
        "encounters": TableSpec(
            f"{_ENCOUNTER_FACT}, updated_at timestamp, {_LINEAGE}",
            key=("encounter_id",),
            bucketed=True,
            optional=ARRIVAL_ORDER,
            varied=("encounter_id", "patient_id", "updated_at"),
        ),
    },
    "gold": {
        "dim_patient": TableSpec(
            """
            patient_key bigint, patient_id string, full_name string, age int, age_band string, gender string,
            plan_type string, zip_code string, chronic_condition_count int, is_chronic boolean,
            is_current boolean""",
            key=("patient_id",),
            bucketed=True,
            varied=("patient_key", "patient_id", "full_name"),
        ),
        "dim_date": TableSpec(
            """
            date_key date, year int, quarter int, month int, month_name string, day int, week_of_year int,
            is_weekend boolean""",
            key=("date_key",),
        ),
        "fact_claims": TableSpec(
            """
            claim_id string, patient_id string, claim_date date, diagnosis_code string, procedure_code string,
            claim_amount decimal(12,2), approved_amount decimal(12,2), denied_amount decimal(12,2),
            claim_status string, provider_id string, batch_date date""",
            key=("claim_id",),
            bucketed=True,
            optional=ARRIVAL_ORDER,
            varied=(
                "claim_id",
                "patient_id",
                "claim_amount",
                "approved_amount",
                "denied_amount",
            ),
        ),
        "fact_encounters": TableSpec(
            f"{_ENCOUNTER_FACT}, batch_date date",
            key=("encounter_id",),
            bucketed=True,
            optional=ARRIVAL_ORDER,
            varied=("encounter_id", "patient_id"),
        ),
    },
    "audit": {
        "runs": TableSpec(
            """
            run_id string, job_name string, batch_date date, status string, started_at timestamp,
            finished_at timestamp, error_message string""",
            key=("run_id",),
        ),
        "run_steps": LogSpec(
            """
            step_id bigint, run_id string, step_name string, status string, rows_in bigint, rows_out bigint,
            rows_rejected bigint, duration_ms bigint, finished_at timestamp, error_message string, batch_date date""",
            optional=ARRIVAL_ORDER,
        ),
        "file_ingestion_log": LogSpec(
            """
            log_id bigint, run_id string, source_file string, entity string, status string,
            file_size_bytes bigint, rows_read bigint, rows_inserted bigint, chunks_processed bigint,
            error_message string, started_at timestamp, finished_at timestamp, batch_date date, file_id bigint""",
            key=("run_id", "file_id"),
            optional=ARRIVAL_ORDER,
        ),
        "quarantine": LogSpec(
            f"""
            quarantine_id bigint, run_id string, entity string, raw_record string, rejection_reason string,
            quarantined_at timestamp, record_key string, {_LINEAGE}""",
            key=("entity", "batch_date", "record_key"),
            optional=("record_key", *ARRIVAL_ORDER),
        ),
    },
}
