"""Silver layer: validated, typed rows. Patients keep SCD Type 2 history; claims and encounters are upserted.

Raw rows may span any number of batch dates. They are merged in one pass, with the same result as merging them
day by day. A row never overwrites one from a later batch, so an earlier batch can be rerun or loaded late.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from payerlake.functions.clinical import length_of_stay
from payerlake.functions.dates import batch_load_timestamp
from payerlake.operators.history import (
    apply_changes,
    attribute_hash,
    compute_history_changes,
)
from payerlake.operators.merge import last_per_key
from payerlake.operators.validation import rejection_metrics
from payerlake.plans.audit import Run, StepCounts
from payerlake.plans.entities import ARRIVAL_ORDER, ENCOUNTERS, PATIENTS, Entity
from payerlake.plans.quarantine import append_to_quarantine, get_rejects
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import materialize, run_concurrently

log = logging.getLogger(__name__)


def load_silver(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    run: Run,
    is_rerun: bool = False,
) -> StepCounts:
    """Validate raw rows, quarantine the invalid ones and merge the rest. The input is scanned only once.

    ``rows_out`` counts the new patient versions, or the distinct valid claims or encounters. For ``is_rerun``,
    see `merge_valid_rows`.
    """
    observation = Observation()
    raw_struct = struct(*entity.contract.field_names)
    outcomes_df = entity.contract.validate(
        raw_df.withColumn("sent", raw_struct)
    ).outcomes()
    rejected_dates = expr("collect_set(if(is_valid, NULL, batch_date)) AS days")
    outcomes_df = outcomes_df.withColumn("sent", expr("if(is_valid, NULL, sent)"))
    validated_df = materialize(
        outcomes_df.observe(observation, *rejection_metrics(), rejected_dates),
        "checked",
    )
    metrics = observation.get

    def quarantine_invalid() -> None:
        if metrics["rows_rejected"]:
            metadata_cols = [
                name
                for name in raw_df.columns
                if name not in entity.contract.field_names
            ]
            invalid_df = validated_df.filter("NOT is_valid").select(
                *metadata_cols, "sent.*"
            )
            append_to_quarantine(
                warehouse, get_rejects(entity, invalid_df), run, metrics["days"]
            )

    def merge_valid() -> int:
        valid_count = metrics["rows_in"] - metrics["rows_rejected"]
        return (
            merge_valid_rows(
                warehouse,
                entity,
                validated_df.filter("is_valid"),
                is_rerun,
                valid_count,
            )
            if valid_count
            else 0
        )

    rows_out, _ = run_concurrently(warehouse.spark, [merge_valid, quarantine_invalid])
    counts = StepCounts(metrics["rows_in"], rows_out, metrics["rows_rejected"])
    log.info(
        "silver %s: %s, %.1f%% rejected",
        entity.name,
        counts,
        100 * counts.rejection_rate,
    )
    return counts


def merge_valid_rows(
    warehouse: Warehouse,
    entity: Entity,
    valid_df: DataFrame,
    is_rerun: bool = False,
    at_most: int | None = None,
) -> int:
    """Merge typed rows into silver, and return the number of new patient versions or distinct claims or encounters.

    A row replaces an existing one with the same batch date, so that corrected files take effect. ``is_rerun`` does not
    affect the result: it compares claims and encounters with the existing rows first, and skips the write if nothing
    would change. ``at_most`` is an upper bound on the input row count; a small bound avoids sorting the existing rows.
    """
    if entity.name == PATIENTS.name:
        return _merge_history(warehouse, valid_df, at_most)
    table = warehouse[entity.name]
    latest_df = latest_rows(entity, valid_df)
    if is_rerun:
        incoming_count, changed_count = _count_changes(
            table.read(), table.spec.typed(latest_df), entity.key
        )
        if not changed_count:
            return incoming_count
    return table.upsert(latest_df, order=["batch_date"], at_most=at_most).incoming


def latest_rows(entity: Entity, valid_df: DataFrame) -> DataFrame:
    """Return the latest row per claim or encounter by arrival order, with the columns of its silver table."""
    latest_df = last_per_key(
        valid_df.select(*entity.contract.field_names, *ARRIVAL_ORDER),
        [entity.key],
        ARRIVAL_ORDER,
    )
    if entity.name == ENCOUNTERS.name:
        latest_df = latest_df.withColumn("length_of_stay_days", length_of_stay())
    return latest_df.withColumn("updated_at", batch_load_timestamp("batch_date"))


def get_patient_snapshots(valid_df: DataFrame) -> DataFrame:
    """Return the latest row per patient and batch, with its attribute hash and ``effective_from`` timestamp."""
    patients_df = valid_df.select(*PATIENTS.contract.field_names, *ARRIVAL_ORDER)
    return last_per_key(
        patients_df, [PATIENTS.key, "batch_date"], ARRIVAL_ORDER
    ).select(
        "*",
        attribute_hash(PATIENTS.attributes),
        batch_load_timestamp("batch_date").alias("effective_from"),
    )


def _count_changes(existing_df: DataFrame, incoming_df: DataFrame, key: str) -> Row:
    """Count the incoming rows and those that a merge would insert or update.

    Existing rows older than the earliest incoming batch can never equal an incoming row, so they are filtered out.
    """
    recent_df = existing_df.filter(
        col("batch_date") >= incoming_df.agg(F.min("batch_date")).scalar()
    )
    old_df, new_df = (
        df.select(key, struct("*").alias(side))
        for side, df in (("old", recent_df), ("new", incoming_df))
    )
    change_condition = (
        "old IS NULL OR (old.batch_date <= new.batch_date AND NOT (old <=> new))"
    )
    return (
        new_df.join(old_df, key, "left")
        .selectExpr("count(*)", f"count_if({change_condition})")
        .first()
    )


def _merge_history(
    warehouse: Warehouse, valid_df: DataFrame, at_most: int | None
) -> int:
    """Open and close versions in a single write, so readers never see a patient without a current version."""
    table = warehouse[PATIENTS.name]
    observation = Observation()
    history_df = table.read()
    snapshots_df = table.aligned(get_patient_snapshots(valid_df))
    changes_df = compute_history_changes(
        history_df, snapshots_df, PATIENTS.key
    ).observe(observation, count_if("opens").alias("opened"))
    align_for_lookup = partial(table.aligned, at_most=at_most)
    merged_df = apply_changes(
        history_df,
        materialize(changes_df, "versions"),
        PATIENTS.key,
        table.aligned,
        align_for_lookup,
    )
    table.replace(merged_df, is_aligned=True)
    return observation.get["opened"]
