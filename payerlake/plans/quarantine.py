"""Quarantine: store rejected records with their rejection reasons, and replay those that can be repaired."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
)

from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.functions.text import parse_json_string_map, hash_log_id, null_if_token
from payerlake.operators.rules import AMOUNT, DATE
from payerlake.operators.validation import Field
from payerlake.plans.audit import Run
from payerlake.plans.entities import ARRIVAL_ORDER, ENTITIES, Entity, batch_dates
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import cached, materialize, run_concurrently
from payerlake.sources.table import Table, TableSpec


def get_rejects(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return an entity's invalid raw rows, formatted for the quarantine table.

    Landed records are keyed by row hash, which is stable across corrected files. Feed rows are keyed by file ID and
    record number.
    """
    record_key = (
        col("row_hash")
        if "row_hash" in raw_df.columns
        else concat_ws(":", "file_id", "record_no")
    )
    key_cols = lit(entity.contract.name).alias("entity"), record_key.alias("record_key")
    return (
        entity.contract.validate(raw_df)
        .rejected()
        .select(*key_cols, *ARRIVAL_ORDER, "rejection_reason", "raw_record")
    )


def get_all_rejects(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of `get_rejects` for all entities."""
    return reduce(
        DataFrame.unionByName,
        [get_rejects(entity, raw_dfs[entity.name]) for entity in ENTITIES],
    )


def append_to_quarantine(
    warehouse: Warehouse,
    rejects_df: DataFrame,
    run: Run,
    dates: Collection[date] | None = None,
) -> None:
    """Append rejects that are not already quarantined. Passing their batch dates as ``dates`` avoids an extra scan."""
    table = warehouse["quarantine"]
    if dates is None:
        with cached(rejects_df):
            return append_to_quarantine(
                warehouse, rejects_df, run, batch_dates(rejects_df)
            )
    audit_cols = {
        "quarantine_id": hash_log_id(*table.spec.key),
        "run_id": lit(run.run_id),
        "quarantined_at": lit(run.started_at),
    }
    if dates:
        table.append_new(rejects_df.withColumns(audit_cols), dates)


def replay_quarantine(warehouse: Warehouse, batch_date: date) -> DataFrame:
    """Repair every quarantined record and revalidate it as if delivered on ``batch_date``.

    Records that now pass are cast and written to their entity's `released_table`. No rows are deleted from quarantine,
    so rerunning a batch date does not quarantine a record again. Returns each record's ``outcome`` (released, rejected
    or unreadable), ``natural_key`` and remaining ``failed_fields``.
    """
    outcomes_df = repair_outcomes(warehouse.read("quarantine"), batch_date)

    def write_released(entity: Entity) -> None:
        released_df = outcomes_df.filter(
            f"outcome = 'released' AND entity = '{entity.contract.name}'"
        )
        released_table(warehouse, entity).replace(
            released_df.select("held.quarantine_id", *entity.contract.field_names)
        )

    run_concurrently(
        warehouse.spark, [partial(write_released, entity) for entity in ENTITIES]
    )
    return outcomes_df.select(
        "held.quarantine_id", "entity", "outcome", "natural_key", "failed_fields"
    )


def repair_outcomes(quarantine_df: DataFrame, batch_date: date) -> DataFrame:
    """Return each quarantine row as a ``held`` struct, with its repair ``outcome`` and typed fields if released."""
    parsed_df = quarantine_df.select(
        struct("*").alias("held"),
        "entity",
        parse_json_string_map("raw_record").alias("record"),
    )
    revalidated_dfs = [
        _revalidate(parsed_df, entity, batch_date) for entity in ENTITIES
    ]
    unknown_entity_df = parsed_df.filter(
        ~col("entity").isin([entity.contract.name for entity in ENTITIES])
    )
    outcome_dfs = [
        *revalidated_dfs,
        unknown_entity_df.selectExpr("held", "entity", "'unreadable' AS outcome"),
    ]
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs),
        "replay",
    )


def released_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table of an entity's repaired records, which uses the column types of its silver table."""
    silver_schema = warehouse[entity.name].spec.schema
    fields_ddl = ", ".join(
        f"{name} {silver_schema[name].dataType.simpleString()}"
        for name in entity.contract.field_names
    )
    spec = TableSpec(
        f"quarantine_id bigint, {fields_ddl}", key=("quarantine_id", entity.key)
    )
    return warehouse.job_table("silver", f"released_{entity.name}", spec)


def _repair_field(field: Field) -> Column:
    """Fix common formatting errors: surrounding spaces, US dates, and currency symbols and separators in amounts."""
    trimmed = trim(col("record")[field.name])
    if field.type is DATE:
        return regexp_replace(trimmed, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    if field.type is AMOUNT:
        return translate(trimmed, "$,", "")
    return trimmed


def _revalidate(parsed_df: DataFrame, entity: Entity, batch_date: date) -> DataFrame:
    repaired_df = select_with_pushdown_barrier(
        parsed_df.filter(col("entity") == entity.contract.name),
        "held",
        "entity",
        isnotnull("record").alias("readable"),
        lit(batch_date).alias("batch_date"),
        *[_repair_field(field).alias(field.name) for field in entity.contract.fields],
    )
    keyed_df = repaired_df.withColumn(
        "natural_key", null_if_token(entity.key, entity.contract.null_tokens)
    )
    outcome_sql = "CASE WHEN NOT readable THEN 'unreadable' WHEN is_valid THEN 'released' ELSE 'rejected' END"
    outcome_cols = {
        "outcome": expr(outcome_sql),
        "failed_fields": expr("if(readable, failed_fields, NULL)"),
    }
    return (
        entity.contract.validate(keyed_df)
        .outcomes()
        .withColumns(outcome_cols)
        .drop("readable", "is_valid", "batch_date")
    )
