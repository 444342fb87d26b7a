"""Named streaming job entry points. Each replays the data in a directory and returns the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payerlake.inputs import (
    read_existing_table,
    feed,
    read_raw_feed,
    create_seeded_warehouse,
)
from payerlake.plans.entities import ARRIVAL_ORDER, CLAIMS, ENCOUNTERS, PATIENTS
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import scratch_folder
from payerlake.sources.datasets import read_dataset
from payerlake.sources.landing import LandingZone
from payerlake.streaming import ingest, monitors, reports
from payerlake.streaming.replay import replay, replay_deliveries


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files and return loaded and rejected counts per day and entity.

    Each file is ingested once on arrival, so errors surface hours before the daily load.
    """
    warehouse = Warehouse.in_scratch(spark)
    zone = LandingZone(spark, scratch_folder(spark, "landing"))
    replay_deliveries(
        ingest.ingest_landed_files(warehouse, zone),
        zone,
        read_dataset(spark, data_dir, "landing_files"),
    )
    return ingest.ingest_totals(warehouse)


def stream_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed claim feed and return the silver claims table.

    A late-arriving older version never overwrites a newer one.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, "claims")
    replay(
        partial(ingest.upsert_latest, warehouse, CLAIMS),
        read_raw_feed(spark, data_dir, CLAIMS),
    )
    return warehouse.read("claims").drop(*ARRIVAL_ORDER)


def stream_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the patient feed and return its SCD Type 2 history.

    Late-arriving rows are inserted in chronological order, splitting an existing version if necessary.
    """
    warehouse = Warehouse.in_scratch(spark)
    replay(
        partial(ingest.maintain_patient_history, warehouse),
        read_raw_feed(spark, data_dir, PATIENTS),
    )
    return ingest.patient_history_table(warehouse).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed and return validation failures per batch date and field.

    Alerts warn that a batch is going to fail the quality gate while its rows are still arriving.
    """
    warehouse = Warehouse.in_scratch(spark)
    replay(
        partial(monitors.monitor_quality, warehouse, CLAIMS),
        read_raw_feed(spark, data_dir, CLAIMS),
    )
    return monitors.field_failures_table(warehouse, CLAIMS).read()


def stream_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the step log and return hourly totals.

    These feed the on-call dashboard.
    """
    warehouse = Warehouse.in_scratch(spark)
    replay(
        partial(monitors.monitor_steps, warehouse),
        read_existing_table(spark, data_dir, "run_steps"),
    )
    return monitors.step_health_table(warehouse).read()


def stream_denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed, including corrections, and return the denial report.

    A correction retracts the claim from the totals for its previous month, provider or status.
    """
    warehouse = Warehouse.in_scratch(spark)
    replay(
        partial(reports.maintain_denial_report, warehouse),
        read_raw_feed(spark, data_dir, CLAIMS),
    )
    return reports.read_denial_report(warehouse)


def stream_claim_encounter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim and encounter feeds and return the encounter matches for each claim row.

    Either side may arrive first. A claim that remains unmatched bills for care with no recorded encounter.
    """
    warehouse = Warehouse.in_scratch(spark)
    feeds = feed(spark, data_dir, CLAIMS), feed(spark, data_dir, ENCOUNTERS)
    replay(partial(reports.match_claims_to_encounters, warehouse), *feeds)
    return reports.claim_matches_table(warehouse).read()
