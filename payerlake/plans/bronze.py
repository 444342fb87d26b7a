"""Bronze layer: deduplicated raw records, stored as strings with source and ingestion metadata.

Records are duplicates if they have the same batch date, entity, source file, column names and values. The batch
date is part of the key so that a value reverting on a later day is not treated as a duplicate.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    expr,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    struct,
    when,
)

from payerlake.functions.numbers import zero_if_null
from payerlake.functions.text import (
    NULL_TOKENS,
    content_hash,
    hash_log_id,
    null_if_token,
)
from payerlake.operators.merge import anti_join, first_per_key
from payerlake.plans.audit import Run
from payerlake.plans.entities import (
    ARRIVAL_ORDER,
    ENTITIES,
    ENTITY_NAMES,
    Entity,
    batch_dates,
)
from payerlake.plans.schemas import BRONZE
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import materialize
from payerlake.sources.csv_files import read_csv_files
from payerlake.sources.files import FileList

# The file log reports progress in chunks of this many records.
CHUNK_ROWS = 50_000

_DELIVERY_KEY = ["batch_date", "entity", "source_file"]


def append_rows(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, run: Run
) -> int:
    """Append already parsed raw rows to bronze and return the number of new rows."""
    field_names = sorted(entity.contract.field_names)
    values = array(
        *[null_if_token(name, entity.contract.null_tokens) for name in field_names]
    )
    payload = map_from_arrays(lit(field_names), values)
    records_df = raw_df.withColumns({"entity": lit(entity.name), "payload": payload})
    return _append_new(warehouse, records_df, batch_dates(raw_df), run)


def load_files(
    warehouse: Warehouse,
    expected_files_df: DataFrame,
    run: Run,
    null_tokens: Sequence[str] = NULL_TOKENS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Load the expected files and return their ingestion log entries.

    Each file is logged as SUCCESS, FAILED or MISSING. A failed file writes no records and does not block other
    files. Reloading a file inserts nothing.
    """
    files = FileList.of(expected_files_df)
    dates = _get_batch_dates(files)
    scan = read_csv_files(files, null_tokens)
    _append_new(warehouse, scan.records, dates, run)
    # Count the rows actually written so that the log always matches the table.
    insert_counts_df = (
        read_run_rows(warehouse, run, dates)
        .groupBy("file_id")
        .agg(count("*").alias("inserted"))
    )
    entries_df = _build_file_log_entries(
        scan.files.join(insert_counts_df, "file_id", "left"), run, chunk_rows
    )
    file_log = warehouse["file_ingestion_log"]
    file_log.append(
        anti_join(entries_df, file_log.read_days(dates), file_log.spec.key), dates
    )
    return file_log.read_days(dates).filter(col("run_id") == run.run_id)


def read_run_rows(warehouse: Warehouse, run: Run, dates: Collection[date]) -> DataFrame:
    """Read the bronze rows that a run inserted for the given batch dates."""
    return warehouse.bronze.read_days(dates).filter(col("run_id") == run.run_id)


def replace_corrected(
    warehouse: Warehouse,
    expected_files_df: DataFrame,
    run: Run,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace a file's earlier same-day deliveries with its latest successful one. Call after `load_files`.

    Only redelivered files are reread, and only their batch dates are rewritten. A delivery that is no longer
    readable replaces nothing. Returns one row per file and batch date, with the number of records kept, added and
    removed by the latest delivery.
    """
    dates = batch_dates(expected_files_df)
    latest_deliveries_df = (
        warehouse["file_ingestion_log"]
        .read_days(dates)
        .filter("status = 'SUCCESS'")
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.max("file_id").alias("file_id"),
            count_distinct("file_id").alias("deliveries"),
        )
        .join(expected_files_df.select("file_id", "path"), "file_id")
    )
    existing_counts_df = (
        warehouse.bronze.read_days(dates)
        .groupBy(*_DELIVERY_KEY, "file_id")
        .count()
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.sum("count").alias("stored"),
            F.max(struct("file_id", "count")).alias("newest"),
        )
    )
    corrected_files = FileList.of(latest_deliveries_df.filter("deliveries > 1"))
    scan = read_csv_files(corrected_files, null_tokens)
    readable_files_df = scan.files.filter("rows_read IS NOT NULL")
    records_df = _deduplicate_records(scan.records)
    corrected_counts_df = readable_files_df.join(
        records_df.groupBy("file_id").count(), "file_id", "left"
    ).select("file_id", zero_if_null("count").alias("corrected"))
    changes_df = (
        latest_deliveries_df.join(existing_counts_df, _DELIVERY_KEY, "left")
        .join(corrected_counts_df, "file_id", "left")
        .fillna(0, ["stored"])
        .withColumn("rows_kept", coalesce("corrected", "stored"))
        .withColumn("rows_added", expr("if(newest.file_id = file_id, newest.count, 0)"))
        .withColumn("rows_removed", col("stored") - col("rows_kept"))
        .select(
            *_DELIVERY_KEY,
            "file_id",
            "deliveries",
            "rows_kept",
            "rows_added",
            "rows_removed",
        )
    )
    # Materialize first, because the summary reads the rows that are about to be overwritten.
    changes_df = materialize(changes_df, "corrections")
    if corrected_dates := _get_batch_dates(corrected_files):
        unchanged_df = anti_join(
            warehouse.bronze.read_days(corrected_dates),
            readable_files_df,
            _DELIVERY_KEY,
        )
        warehouse.bronze.replace_days(
            unchanged_df.unionByName(_with_bronze_metadata(records_df, run)),
            corrected_dates,
        )
    return changes_df


def read_batch(warehouse: Warehouse, entity: Entity, batch_date: date) -> DataFrame:
    """Read an entity's records for one batch date, across all files and runs."""
    return expand_payload(warehouse.bronze.read_days([batch_date]), entity)


def expand_payload(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Expand an entity's bronze payloads into string columns. Fields missing from the payload are null."""
    field_names = sorted(entity.contract.field_names)
    payload = col("payload")
    # Each map lookup scans the keys. Most records match the contract's columns exactly and can skip the lookups.
    lookup_values = array(*[payload[name] for name in field_names])
    values = when(map_keys(payload) == lit(field_names), map_values(payload)).otherwise(
        lookup_values
    )
    field_exprs = [
        f"get(cells, {field_names.index(name)}) AS {name}"
        for name in entity.contract.field_names
    ]
    entity_df = bronze_df.filter(col("raw_table") == f"{entity.name}_raw")
    return entity_df.withColumn("cells", values).selectExpr(
        *ARRIVAL_ORDER, "source_file", "row_hash", *field_exprs
    )


def expand_all_payloads(bronze_df: DataFrame) -> dict[str, DataFrame]:
    """Apply `expand_payload` for every entity and return the results keyed by entity name."""
    return {entity.name: expand_payload(bronze_df, entity) for entity in ENTITIES}


def _get_batch_dates(files: FileList) -> set[date]:
    return {entry["batch_date"] for entry in files.entries}


def _deduplicate_records(
    records_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Keep the first occurrence of each record, excluding those already in ``existing_df``.

    Existing hashes go through the same shuffle and sort ahead of incoming records.
    """
    row_hash = content_hash("source_file", "payload").alias("row_hash")
    hashed_df = records_df.select(
        *ARRIVAL_ORDER, "entity", "source_file", "payload", row_hash
    )
    if existing_df is not None:
        hashed_df = hashed_df.unionByName(
            existing_df.select(*BRONZE.key), allowMissingColumns=True
        )
    return first_per_key(hashed_df, BRONZE.key, ["file_id", "record_no"]).filter(
        "file_id IS NOT NULL"
    )


def _with_bronze_metadata(records_df: DataFrame, run: Run) -> DataFrame:
    raw_table = when(
        col("entity").isin(*ENTITY_NAMES), concat("entity", lit("_raw"))
    ).otherwise("other_raw")
    metadata_cols = {
        "raw_table": raw_table,
        "run_id": lit(run.run_id),
        "ingested_at": lit(run.started_at),
    }
    return records_df.withColumns(metadata_cols)


def _append_new(
    warehouse: Warehouse, records_df: DataFrame, dates: Collection[date], run: Run
) -> int:
    return warehouse.bronze.append(
        _with_bronze_metadata(
            _deduplicate_records(records_df, warehouse.bronze.read_days(dates)), run
        ),
        dates,
    )


def _build_file_log_entries(
    files_df: DataFrame, run: Run, chunk_rows: int
) -> DataFrame:
    error_message = (
        "if(rows_read IS NULL, coalesce(error, 'the file has not landed'), NULL)"
    )
    status = "CASE WHEN error IS NOT NULL THEN 'FAILED' WHEN rows_read IS NULL THEN 'MISSING' ELSE 'SUCCESS' END"
    return files_df.withColumns(
        {
            # Within a run, log IDs increase with file ID.
            "log_id": hash_log_id(lit(run.run_id)) + col("file_id"),
            "run_id": lit(run.run_id),
            "status": expr(status),
            "error_message": expr(error_message),
            "file_size_bytes": zero_if_null("file_size_bytes"),
            "rows_read": zero_if_null("rows_read"),
            "rows_inserted": zero_if_null("inserted"),
            "chunks_processed": expr(
                f"(coalesce(rows_read, 0) + {chunk_rows - 1}) div {chunk_rows}"
            ),
            "started_at": lit(run.started_at),
            "finished_at": current_timestamp(),
        }
    )
