"""Warehouse job entry points, run by name against a data directory.

Jobs that write data create a new warehouse in shared scratch space and read their result back from it.
"""

import logging
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit

from payerlake import inputs
from payerlake.functions.clinical import ENCOUNTER_TYPES
from payerlake.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from payerlake.operators import rules
from payerlake.operators.history import (
    attribute_hash,
    classify_changes,
    find_history_issues,
)
from payerlake.operators.merge import last_per_key
from payerlake.operators.validation import Contract, Field, rejection_metrics
from payerlake.plans import bronze, quality
from payerlake.plans.audit import Run
from payerlake.plans.backfill import backfill_claims
from payerlake.plans.entities import (
    ARRIVAL_ORDER,
    CLAIMS,
    ENCOUNTERS,
    ENTITIES,
    ENTITY_NAMES,
    PATIENTS,
    Entity,
)
from payerlake.plans.export import export_gold, report_database
from payerlake.plans.gate import MAX_REJECTION_RATE, evaluate_quality_gate
from payerlake.plans.load_series import (
    load_day,
    load_every_day,
    load_with_restarts,
    run_summaries,
    step_log,
)
from payerlake.plans.quarantine import (
    get_all_rejects,
    append_to_quarantine,
    replay_quarantine,
)
from payerlake.plans.release import release_to_silver, silver_with_releases
from payerlake.plans.schemas import LAYERS
from payerlake.plans.silver import load_silver
from payerlake.plans.warehouse import Warehouse
from payerlake.reports.views import VIEWS, headline_metrics
from payerlake.runtime import create_literal_df, run_concurrently
from payerlake.sources.csv_files import read_csv_files
from payerlake.sources.datasets import read_dataset
from payerlake.sources.files import FileList, probe_files
from payerlake.sources.landing import LandingZone

log = logging.getLogger(__name__)

# The batch date used when revalidating quarantined records.
REPLAY_DATE = date(2026, 1, 1)

STRICT_ENCOUNTER = Contract(
    "strict_encounter",
    [
        Field("encounter_id", rules=[rules.matches("ENC-[0-9A-F]{10}")]),
        Field("admit_date", rules.STRICT_DATE),
        Field(
            "encounter_type",
            rules.UPPER_TEXT,
            [rules.one_of("encounter_type", ENCOUNTER_TYPES)],
        ),
        Field(
            "discharge_date",
            rules.STRICT_DATE,
            [rules.days_after("admit_date", 0, 30)],
            required=False,
        ),
        Field(
            "is_readmission",
            rules.LOWER_TEXT,
            [rules.one_of("is_readmission", ["true", "false", "1", "0"])],
            default="false",
        ),
    ],
)


def _prepare_load_inputs(
    spark: SparkSession, data_dir: str
) -> list[Warehouse | LandingZone]:
    return run_concurrently(
        spark,
        [
            lambda: inputs.create_seeded_warehouse(spark, data_dir, *ENTITY_NAMES),
            lambda: inputs.landing_zone(spark, data_dir),
        ],
    )


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every landed batch date, and summarize each run's status and output.

    Silver is seeded from the existing tables. A batch that fails ingestion or the quality gate does not block the next.
    """
    warehouse, landing_zone = _prepare_load_inputs(spark, data_dir)
    summaries_df = run_summaries(warehouse, load_every_day(warehouse, landing_zone))
    return summaries_df.drop(
        "run_number", "failed_files", "open_stays", "chronic_conditions_total"
    )


def daily_load_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every landed batch date, and return the row counts logged by each step.

    The log shows where rows were dropped and which step failed a run.
    """
    warehouse, landing_zone = _prepare_load_inputs(spark, data_dir)
    load_every_day(warehouse, landing_zone)
    return step_log(warehouse)


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim facts after a series of daily loads in which one is killed and restarted and one is rerun.

    This checks failure recovery: the facts must match those of uninterrupted runs.
    """
    warehouse, landing_zone = _prepare_load_inputs(spark, data_dir)
    load_with_restarts(warehouse, landing_zone)
    return warehouse.read("fact_claims").drop("batch_date")


def live_reports_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one metric per table and view after each daily load, queried from a separate reporting session.

    That session is opened before the first load and queries only by name, so no manual refresh is needed.
    """
    report_session = spark.newSession()
    warehouse, landing_zone = _prepare_load_inputs(spark, data_dir)
    layer_by_name = {name: layer for layer, tables in LAYERS.items() for name in tables}
    layer_by_name |= {name: view.layer for name, view in VIEWS.items()}
    metrics = []
    for batch_date in landing_zone.batch_dates():
        load_day(warehouse, landing_zone, batch_date)
        metrics += [
            {"batch_date": batch_date, **row.asDict()}
            for row in headline_metrics(report_session, layer_by_name).collect()
        ]
    return create_literal_df(
        spark,
        metrics,
        f"batch_date date, layer string, object_name string, figure {MONEY_TOTAL_TYPE}",
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, migrate the existing tables, rerun setup, and return each table's row count.

    Setup runs before every load, so it must be idempotent and neither drop nor duplicate rows.
    """
    warehouse = Warehouse.in_scratch(spark)
    warehouse.set_up()
    warehouse.take_over(
        {
            table: inputs.read_existing_table(spark, data_dir, table)
            for table in inputs.EXISTING_TABLE_SOURCES
        }
    )
    warehouse.set_up()
    return warehouse.row_counts()


def landing_file_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected files have landed and their sizes, without opening them.

    Use this as a readiness check before a load.
    """
    files_df = probe_files(inputs.landing_zone(spark, data_dir).expected_files())
    return files_df.drop("path").withColumn("has_landed", isnotnull("file_size_bytes"))


def landing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of every readable landed file, with the column name from that file's header.

    Senders reorder and add columns, so columns must not be resolved by position.
    """
    expected_files_df = inputs.landing_zone(spark, data_dir).expected_files()
    records_df = read_csv_files(
        FileList.of(expected_files_df.select("file_id", "path"))
    ).records
    return records_df.select(
        "file_id", "record_no", explode("payload").alias("column_name", "cell")
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files whose header differs from their entity's expected schema.

    A renamed column invalidates every row in a file; checking the header exposes the root cause directly.
    """
    return quality.detect_header_drift(read_dataset(spark, data_dir, "landing_files"))


def _load_bronze(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.in_scratch(spark)
    expected_files_df = inputs.landing_zone(spark, data_dir).expected_files()
    bronze.load_files(warehouse, expected_files_df, Run())
    return warehouse, expected_files_df


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into bronze, and return each file's ingestion log entry.

    A missing or malformed file writes no records and does not affect other files.
    """
    warehouse, _ = _load_bronze(spark, data_dir)
    metric_cols = ["file_size_bytes", "rows_read", "rows_inserted", "chunks_processed"]
    file_log_df = warehouse.read("file_ingestion_log")
    return file_log_df.select(
        "file_id", "batch_date", "entity", "source_file", "status", *metric_cols
    )


def bronze_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, and return the latest claims batch from bronze with its payload expanded into columns.

    This is the input to silver: raw strings, with nulls for columns missing from a file.
    """
    warehouse, expected_files_df = _load_bronze(spark, data_dir)
    (latest_date,) = (
        expected_files_df.filter(col("entity") == CLAIMS.name)
        .agg(F.max("batch_date"))
        .first()
    )
    batch_df = bronze.read_batch(warehouse, CLAIMS, latest_date)
    return batch_df.select(
        "file_id",
        "record_no",
        "batch_date",
        "source_file",
        *CLAIMS.contract.field_names,
    )


def bronze_replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, replace earlier deliveries with their same-day corrections, and report the changes.

    Without this replacement, records that a sender withdrew would still be validated and merged.
    """
    warehouse, expected_files_df = _load_bronze(spark, data_dir)
    return bronze.replace_corrected(warehouse, expected_files_df, Run())


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the claims feed to bronze twice and return the table. The second append inserts no rows.

    Identical rows from the same batch date and file are deduplicated, so a retried load cannot inflate a batch.
    """
    warehouse = Warehouse.in_scratch(spark)
    raw_df = inputs.read_raw_feed(spark, data_dir, CLAIMS)
    for attempt in (1, 2):
        log.info(
            "append %d inserted %d rows",
            attempt,
            bronze.append_rows(warehouse, CLAIMS, raw_df, Run()),
        )
    return warehouse.read("claims_raw").selectExpr(
        "record_no AS row_id",
        "batch_date",
        "source_file",
        "payload['claim_id'] AS claim_id",
        "to_json(payload) AS payload",
        "row_hash",
    )


def null_normalize_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, null tokens and populated values in every column of the three feeds.

    Shows which columns senders leave empty, and how often they use a placeholder string for null.
    """
    return quality.profile_columns(inputs.read_all_raw_feeds(spark, data_dir))


def _validate_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Validate an entity's feed. Actions on the result report the rejection rate to the session's query listeners."""
    outcomes_df = entity.contract.validate(
        inputs.feed(spark, data_dir, entity).drop("source_file")
    ).outcomes()
    return outcomes_df.observe(
        f"validate_{entity.name}_{uuid.uuid4().hex}", *rejection_metrics()
    )


def validate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw patient rows, returning typed values for valid rows and the failed fields for invalid ones.

    Checks required fields, dates, date of birth plausibility, gender, plan type and zip code length.
    """
    return _validate_feed(spark, data_dir, PATIENTS)


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw claim rows, returning typed values for valid rows and the failed fields for invalid ones.

    Checks required fields, the date, both amounts, the status, and that the approved amount does not exceed the
    claimed amount.
    """
    return _validate_feed(spark, data_dir, CLAIMS)


def validate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw encounter rows, returning typed values for valid rows and the failed fields for invalid ones.

    Checks required fields, dates, and that discharge does not precede admission. Open stays are allowed.
    """
    return _validate_feed(spark, data_dir, ENCOUNTERS)


def rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's rejection rate across all batches.

    This is the baseline for comparing individual batches.
    """
    rate_dfs = [
        entity.contract.validate(inputs.feed(spark, data_dir, entity))
        .rejection_rates()
        .select(lit(entity.name).alias("entity"), "*")
        for entity in ENTITIES
    ]
    return reduce(DataFrame.unionByName, rate_dfs)


def custom_contract(
    spark: SparkSession, data_dir: str, contract: Contract = STRICT_ENCOUNTER
) -> DataFrame:
    """Validate the encounter feed against a caller-supplied contract, and return the field errors.

    The default is stricter than the warehouse's contract: fixed ID format, known types and stays of up to 30 days.
    """
    errors_df = contract.validate(
        inputs.feed(spark, data_dir, ENCOUNTERS)
    ).field_errors()
    return errors_df.select(
        "row_id", "field_name", "error_code", "raw_value"
    ).distinct()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows of all three feeds, and return them with their rejection reasons.

    Each record is stored once in its raw form, so it can be reported to its sender or repaired.
    """
    warehouse = Warehouse.in_scratch(spark)
    append_to_quarantine(
        warehouse, get_all_rejects(inputs.read_all_raw_feeds(spark, data_dir)), Run()
    )
    quarantine_df = warehouse.read("quarantine")
    return quarantine_df.selectExpr(
        "entity", "record_no AS row_id", "batch_date", "rejection_reason", "raw_record"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined records, release those that now pass validation, and return each record's outcome.

    Many rejects only have formatting errors and do not need to be resent.
    """
    return replay_quarantine(
        inputs.create_seeded_warehouse(spark, data_dir, "quarantine"), REPLAY_DATE
    )


def quarantine_release_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the repairable quarantined records into silver, and return all silver rows.

    Each record is merged as part of its original batch, so it never overwrites a later delivery.
    """
    warehouse = inputs.create_seeded_warehouse(
        spark, data_dir, *ENTITY_NAMES, "runs", "quarantine"
    )
    counts_df = release_to_silver(warehouse, REPLAY_DATE)
    for row in counts_df.filter(
        col("entity").isin([entity.contract.name for entity in ENTITIES])
    ).collect():
        log.info("quarantined %s records, %s: %d", *row)
    return silver_with_releases(warehouse)


def quality_gate(
    spark: SparkSession, data_dir: str, threshold: float = MAX_REJECTION_RATE
) -> DataFrame:
    """Return each batch's rejection rates and whether it can be promoted to gold.

    A batch fails if any entity's rejection rate exceeds ``threshold``.
    """
    return evaluate_quality_gate(inputs.read_all_raw_feeds(spark, data_dir), threshold)


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, and report which senders deliver invalid rows, how often and in which fields.

    The quality gate fails a batch as a whole; this identifies the senders responsible.
    """
    warehouse, _ = _load_bronze(spark, data_dir)
    return quality.sender_scorecard(bronze.expand_all_payloads(warehouse.bronze.read()))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and encounters per year, including years excluded from gold.

    Facts outside the reporting calendar are silently dropped, so their count should be monitored.
    """
    return quality.calendar_coverage(inputs.read_existing_silver(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all feed rows by processing outcome.

    The category counts sum to the input row count, which confirms that no rows were lost.
    """
    return quality.reconcile(inputs.read_all_raw_feeds(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that violate a uniqueness, not-null or foreign-key constraint.

    Parquet does not enforce constraints, so they are checked after the write.
    """
    silver_dfs = [
        inputs.read_existing_table(spark, data_dir, table) for table in ENTITY_NAMES
    ]
    return quality.find_constraint_violations(
        *silver_dfs, inputs.feed(spark, data_dir, CLAIMS)
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity issues in the existing patient history.

    Gaps, overlaps and incorrect flags would cause merges and point-in-time reports to use the wrong version.
    """
    return find_history_issues(
        inputs.read_existing_table(spark, data_dir, "patients"),
        PATIENTS.key,
        PATIENTS.attributes,
    )


def patient_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming patient as new, changed or unchanged, and list the changed attributes.

    This is a dry run of the history merge; nothing is written.
    """
    latest_df = last_per_key(
        inputs.read_accepted_rows(spark, data_dir, PATIENTS),
        [PATIENTS.key],
        ARRIVAL_ORDER,
    )
    changes_df = classify_changes(
        inputs.read_existing_table(spark, data_dir, "patients"),
        latest_df,
        PATIENTS.key,
        PATIENTS.attributes,
    )
    output_cols = ["patient_id", "batch_date", "change_type", "changed_fields"]
    return changes_df.select(*output_cols, attribute_hash(PATIENTS.attributes))


def _merged_silver(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, entity.name)
    load_silver(warehouse, entity, inputs.read_raw_feed(spark, data_dir, entity), Run())
    return warehouse.read(entity.name).drop(
        "attribute_hash", "last_seen", *ARRIVAL_ORDER
    )


def silver_patients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 patient history after merging all feed batches.

    A new version is opened only when an attribute changes, and the previous version is closed at the same timestamp.
    """
    return _merged_silver(spark, data_dir, PATIENTS)


def silver_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver claims after upserting all feed batches.

    Claims are resent when their status changes; the latest valid row fully replaces the existing one.
    """
    return _merged_silver(spark, data_dir, CLAIMS)


def silver_encounters_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver encounters after upserting all feed batches.

    Stays are sent while open and again after discharge; the latest valid row is kept and its length of stay derived.
    """
    return _merged_silver(spark, data_dir, ENCOUNTERS)


def feed_backfill_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feed batches, applying the quality gate to each, and return the claim facts.

    Produces the same facts as one run per day, in only a few passes.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, "claims")
    backfill_claims(warehouse, inputs.read_all_raw_feeds(spark, data_dir), Run())
    return warehouse.read("fact_claims").withColumnRenamed("batch_date", "source_batch")
