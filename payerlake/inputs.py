"""Read and prepare the datasets in a data folder as inputs for the named queries of every package."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payerlake.functions.dates import REPORTING_CALENDAR
from payerlake.plans import star
from payerlake.plans.entities import ENTITIES, Entity, with_arrival_columns
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import scratch_folder
from payerlake.sources.datasets import read_dataset
from payerlake.sources.landing import LandingZone

# The as-of date that the named queries use to calculate member ages.
AS_OF = date(2026, 2, 28)

# Maps each warehouse table to the source dataset that holds its existing rows.
EXISTING_TABLE_SOURCES = {
    "patients": "stored_patients",
    "claims": "stored_claims",
    "encounters": "stored_encounters",
    "runs": "audit_runs",
    "run_steps": "audit_steps",
    "file_ingestion_log": "audit_files",
    "quarantine": "audit_quarantine",
}


def read_existing_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the legacy system's rows for a warehouse table."""
    return read_dataset(spark, data_dir, EXISTING_TABLE_SOURCES[table])


def read_existing_silver(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        entity.name: read_existing_table(spark, data_dir, entity.name)
        for entity in ENTITIES
    }


def feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_dataset(spark, data_dir, f"{entity.contract.name}_feed")


def read_raw_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's feed and add the arrival-order columns."""
    return with_arrival_columns(feed(spark, data_dir, entity))


def read_all_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {entity.name: read_raw_feed(spark, data_dir, entity) for entity in ENTITIES}


def read_accepted_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return entity.contract.validate(read_raw_feed(spark, data_dir, entity)).accepted()


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold claims fact table without writing it."""
    return star.build_claim_facts(
        read_existing_table(spark, data_dir, "claims").filter(
            REPORTING_CALENDAR.holds("claim_date")
        )
    )


def fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_encounter_facts(
        read_existing_table(spark, data_dir, "encounters").filter(
            REPORTING_CALENDAR.holds("admit_date")
        )
    )


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_member_dimension(
        read_existing_table(spark, data_dir, "patients"), AS_OF
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse in scratch space, seeded with the existing rows of the given tables."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.take_over(
        {table: read_existing_table(spark, data_dir, table) for table in tables}
    )
    return warehouse


def landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone in scratch space and unpack the archived source files into it."""
    zone = LandingZone(spark, scratch_folder(spark, "landing"))
    zone.deliver(read_dataset(spark, data_dir, "landing_files"))
    return zone
