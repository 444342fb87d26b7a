"""Merge repaired quarantine records into silver without overwriting newer data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from payerlake.functions.dates import utc_date
from payerlake.operators.skew import find_hot_keys, skew_join
from payerlake.plans.entities import ARRIVAL_ORDER, ENTITIES, PATIENTS, Entity
from payerlake.plans.quarantine import repair_outcomes
from payerlake.plans.schemas import LAYERS
from payerlake.plans.silver import merge_valid_rows
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import materialize, run_concurrently
from payerlake.sources.table import Table, TableSpec

# Sentinel ``file_id`` for silver rows released from quarantine. Their ``record_no`` holds the ``quarantine_id``.
QUARANTINE_FILE_ID = -1

QUARANTINE_STATUS = TableSpec(f"{LAYERS['audit']['quarantine'].columns}, status string")


def quarantine_status(warehouse: Warehouse) -> Table:
    """Return the table of quarantine rows with their ``status`` as of the last release: released, outdated or held."""
    return warehouse.job_table("audit", "quarantine_status", QUARANTINE_STATUS)


def release_to_silver(warehouse: Warehouse, validation_date: date) -> DataFrame:
    """Idempotently merge the records that are valid after repair, each as part of its original batch.

    A record is outdated if its key changed in silver on or after its batch date, and held if it is still invalid or its
    batch is unknown. Returns the number of ``records`` per ``entity`` and ``status``.
    """
    outcomes_df = repair_outcomes(warehouse.read("quarantine"), validation_date)
    status_table = quarantine_status(warehouse)
    valid_df = outcomes_df.filter("outcome = 'released'").select(
        "*", "held.quarantine_id", "held.run_id"
    )
    candidates_df = _join_lookup(
        valid_df, warehouse.read("runs").select("run_id", "batch_date"), "run_id"
    ).withColumns(
        {
            "batch_date": coalesce("held.batch_date", "batch_date"),
            "file_id": lit(QUARANTINE_FILE_ID).cast("long"),
            "record_no": col("quarantine_id"),
        }
    )
    prior_releases_df = (
        status_table.read()
        .filter("status = 'released'")
        .selectExpr("quarantine_id", "status AS earlier_status")
    )
    candidates_df = materialize(
        candidates_df.join(prior_releases_df.distinct(), "quarantine_id", "left"),
        "repaired",
    )

    def release_entity(entity: Entity) -> DataFrame:
        status_sql = "CASE WHEN batch_date IS NULL THEN 'held' WHEN changed_on >= batch_date THEN 'outdated' END"
        entity_df = _join_lookup(
            candidates_df.filter(col("entity") == entity.contract.name),
            _last_change_dates(warehouse, entity),
            entity.key,
        )
        status_df = materialize(
            entity_df.withColumn("status", expr(f"coalesce({status_sql}, 'released')")),
            "released",
        )
        merge_valid_rows(warehouse, entity, status_df.filter("status = 'released'"))
        return status_df.selectExpr(
            "held.*", "coalesce(earlier_status, status) AS status"
        )

    status_dfs = run_concurrently(
        warehouse.spark, [partial(release_entity, entity) for entity in ENTITIES]
    )
    invalid_df = outcomes_df.filter("outcome <> 'released'").selectExpr(
        "held.*", "'held' AS status"
    )
    status_table.replace(reduce(DataFrame.unionByName, status_dfs, invalid_df))
    return (
        status_table.read().groupBy("entity", "status").agg(count("*").alias("records"))
    )


def silver_with_releases(warehouse: Warehouse) -> DataFrame:
    """Union the three silver tables, adding each row's ``entity`` and, for released rows, its ``quarantine_id``."""
    entity_dfs = [
        warehouse.read(entity.name).selectExpr(
            f"'{entity.contract.name}' AS entity",
            f"if(file_id = {QUARANTINE_FILE_ID}, record_no, NULL) AS quarantine_id",
            "*",
        )
        for entity in ENTITIES
    ]
    silver_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entity_dfs
    )
    output_cols = silver_df.drop(
        "surrogate_key", "attribute_hash", "last_seen", "updated_at", *ARRIVAL_ORDER
    ).columns
    return silver_df.select(*output_cols, "updated_at")


def _join_lookup(
    records_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    return skew_join(
        records_df,
        lookup_df,
        join_key,
        "quarantine_id",
        find_hot_keys(records_df, join_key),
    )


def _last_change_dates(warehouse: Warehouse, entity: Entity) -> DataFrame:
    changed_at = (
        greatest("effective_from", "effective_to")
        if entity is PATIENTS
        else col("updated_at")
    )
    return (
        warehouse.read(entity.name)
        .groupBy(entity.key)
        .agg(utc_date(F.max(changed_at)).alias("changed_on"))
    )
