"""Read the Parquet extracts in a data folder, which are the inputs to the named queries.

Schemas are declared explicitly, so reading does not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

_FEED_METADATA_COLUMNS = "row_id bigint, batch_date date, source_file string"

DATASETS = {
    "landing_files": "file_id bigint, batch_date date, entity string, source_file string, file_text string",
    "patient_feed": f"""
        {_FEED_METADATA_COLUMNS}, patient_id string, first_name string, last_name string, date_of_birth string,
        gender string, plan_type string, plan_start_date string, zip_code string, chronic_conditions string""",
    "claim_feed": f"""
        {_FEED_METADATA_COLUMNS}, claim_id string, patient_id string, encounter_id string, claim_date string,
        diagnosis_code string, procedure_code string, claim_amount string, approved_amount string,
        claim_status string, provider_id string""",
    "encounter_feed": f"""
        {_FEED_METADATA_COLUMNS}, encounter_id string, patient_id string, admit_date string, discharge_date string,
        encounter_type string, facility_id string, is_readmission string""",
    "stored_patients": """
        surrogate_key bigint, patient_id string, first_name string, last_name string, date_of_birth date,
        gender string, plan_type string, plan_start_date date, zip_code string, chronic_conditions string,
        effective_from timestamp, effective_to timestamp, is_current boolean""",
    "stored_claims": """
        claim_id string, patient_id string, encounter_id string, claim_date date, diagnosis_code string,
        procedure_code string, claim_amount decimal(12,2), approved_amount decimal(12,2), claim_status string,
        provider_id string, updated_at timestamp""",
    "stored_encounters": """
        encounter_id string, patient_id string, admit_date date, discharge_date date, encounter_type string,
        facility_id string, is_readmission boolean, updated_at timestamp""",
    "audit_runs": """
        run_id string, job_name string, batch_date date, status string, started_at timestamp,
        finished_at timestamp, error_message string""",
    "audit_steps": """
        step_id bigint, run_id string, step_name string, status string, rows_in int, rows_out int,
        rows_rejected int, duration_ms int, finished_at timestamp, error_message string""",
    "audit_files": """
        log_id bigint, run_id string, source_file string, entity string, status string, file_size_bytes bigint,
        rows_read int, rows_inserted int, chunks_processed int, error_message string, started_at timestamp,
        finished_at timestamp""",
    "audit_quarantine": """
        quarantine_id bigint, run_id string, entity string, raw_record string, rejection_reason string,
        quarantined_at timestamp""",
    "plan_budget": """
        budget_id bigint, market string, budget_date date, plan_type string, budget_members int,
        budget_cost decimal(12,2), premium decimal(12,2)""",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")
