"""Streaming ingestion of landed files, claim rows and patient rows into bronze and silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from payerlake.functions.numbers import zero_if_null
from payerlake.operators.history import build_scd2_versions
from payerlake.operators.merge import last_per_key
from payerlake.plans import bronze
from payerlake.plans.audit import Run
from payerlake.plans.entities import (
    ARRIVAL_ORDER,
    ENTITIES,
    ENTITY_NAMES,
    PATIENTS,
    Entity,
    batch_dates,
)
from payerlake.plans.quarantine import (
    get_all_rejects,
    append_to_quarantine,
    get_rejects,
)
from payerlake.plans.schemas import PATIENT_FIELDS, VERSION_COLUMNS
from payerlake.plans.silver import latest_rows, get_patient_snapshots
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import run_concurrently
from payerlake.sources.landing import LandingZone
from payerlake.sources.table import Table, TableSpec
from payerlake.streaming.increments import for_each_micro_batch

PATIENT_HISTORY = TableSpec(
    f"{PATIENT_FIELDS}, {VERSION_COLUMNS}", key=("patient_id",), bucketed=True
)
PATIENT_SNAPSHOTS = TableSpec(
    f"""{PATIENT_FIELDS}, batch_date date, file_id bigint, record_no bigint, attribute_hash string,
    effective_from timestamp""",
    key=("patient_id",),
    bucketed=True,
)


def ingest_landed_files(warehouse: Warehouse, zone: LandingZone) -> DataStreamWriter:
    """Load each newly landed file into bronze, log it, and quarantine any new records that fail validation."""

    def load_batch(files_df: DataFrame, run: Run) -> None:
        days = batch_dates(bronze.load_files(warehouse, files_df, run))
        append_to_quarantine(
            warehouse,
            get_all_rejects(
                bronze.expand_all_payloads(bronze.read_run_rows(warehouse, run, days))
            ),
            run,
            days,
        )

    return for_each_micro_batch(
        zone.arrivals().filter(col("entity").isin(*ENTITY_NAMES)),
        warehouse,
        "landing",
        load_batch,
    )


def ingest_totals(warehouse: Warehouse) -> DataFrame:
    """Return file and record counts per batch date and entity, from the file ingestion log and quarantine."""
    file_totals = (
        warehouse.read("file_ingestion_log")
        .filter("status <> 'MISSING'")
        .groupBy("batch_date", "entity")
        .agg(
            expr("count_if(status = 'SUCCESS') AS files_loaded"),
            expr("count_if(status = 'FAILED') AS files_failed"),
            F.sum("rows_read").alias("rows_read"),
            F.sum("rows_inserted").alias("rows_inserted"),
        )
    )
    entity_name = coalesce(
        *[
            when(col("entity") == entity.contract.name, entity.name)
            for entity in ENTITIES
        ]
    )
    reject_counts = (
        warehouse.read("quarantine")
        .groupBy("batch_date", entity_name.alias("entity"))
        .count()
    )
    totals = file_totals.join(reject_counts, ["batch_date", "entity"], "left")
    return totals.withColumn("rows_rejected", zero_if_null("count")).drop("count")


def upsert_latest(
    warehouse: Warehouse, entity: Entity, raw: DataFrame
) -> DataStreamWriter:
    """Upsert the latest claims or encounters into silver. Rows older than the stored version are ignored."""
    table = warehouse[entity.name]

    def upsert_batch(valid_df: DataFrame) -> None:
        table.upsert(latest_rows(entity, valid_df), order=ARRIVAL_ORDER)

    return _for_each_validated_batch(
        raw, warehouse, entity, f"silver-{entity.name}", upsert_batch
    )


def patient_history_table(warehouse: Warehouse) -> Table:
    return warehouse.job_table("silver", "streamed_patients", PATIENT_HISTORY)


def maintain_patient_history(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain an SCD Type 2 history in `patient_history_table`.

    A late row can split a version or turn an unchanged resend into a change. One snapshot per patient and batch
    date is therefore retained, and the versions are rebuilt from those snapshots, bucket by bucket.
    """
    snapshots = warehouse.job_table("silver", "patient_sightings", PATIENT_SNAPSHOTS)
    history = patient_history_table(warehouse)

    def update_history(valid_df: DataFrame) -> None:
        incoming = snapshots.aligned(
            PATIENT_SNAPSHOTS.typed(get_patient_snapshots(valid_df))
        )
        snapshots.replace(
            last_per_key(
                snapshots.read().union(incoming),
                [PATIENTS.key, "batch_date"],
                ARRIVAL_ORDER,
            )
        )
        history.replace(build_scd2_versions(snapshots.read(), PATIENTS.key))

    return _for_each_validated_batch(
        raw, warehouse, PATIENTS, "patient-history", update_history
    )


def _for_each_validated_batch(
    raw: DataFrame,
    warehouse: Warehouse,
    entity: Entity,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a stream writer that quarantines invalid rows and passes valid rows to ``process_batch``."""

    def validate_and_process(batch_df: DataFrame, run: Run) -> None:
        actions = [
            lambda: append_to_quarantine(warehouse, get_rejects(entity, batch_df), run),
            lambda: process_batch(entity.contract.validate(batch_df).accepted()),
        ]
        run_concurrently(warehouse.spark, actions)

    return for_each_micro_batch(raw, warehouse, job_name, validate_and_process)
