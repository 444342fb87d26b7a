"""Streaming metrics for on-call dashboards, updated incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, expr, lit, split
from pyspark.sql.streaming import DataStreamWriter

from payerlake.functions.dates import utc_hour
from payerlake.functions.numbers import zero_if_null, ratio
from payerlake.plans.audit import Run
from payerlake.plans.entities import ARRIVAL_ORDER, Entity, batch_dates
from payerlake.plans.gate import MAX_REJECTION_RATE
from payerlake.plans.warehouse import Warehouse
from payerlake.sources.table import LogSpec, Table, TableSpec
from payerlake.streaming.increments import for_each_micro_batch

ANY_FIELD = "(any)"

FIELD_FAILURES = TableSpec(
    "batch_date date, field_name string, rows_seen bigint, rows_failed bigint, failure_rate double, alert boolean",
    key=("batch_date", "field_name"),
)
ROWS_SEEN = LogSpec(
    "batch_date date, file_id bigint, record_no bigint, failed_fields string",
    key=ARRIVAL_ORDER,
)
STEP_HEALTH = TableSpec(
    """
    hour_start timestamp, step_name string, step_count bigint, failed_count bigint, rows_in bigint,
    rows_rejected bigint, max_duration_ms int""",
    key=("hour_start", "step_name"),
)


def field_failures_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.job_table(
        "audit", f"{entity.contract.name}_field_failures", FIELD_FAILURES
    )


def monitor_quality(
    warehouse: Warehouse,
    entity: Entity,
    raw: DataFrame,
    threshold: float = MAX_REJECTION_RATE,
) -> DataStreamWriter:
    """Track validation failures per batch date and field in `field_failures_table`, flagging rates above the threshold.

    Redelivered rows are deduplicated against a persisted log rather than in-memory state. Only the batch dates
    present in a micro-batch are read from the log and recomputed.
    """
    table = field_failures_table(warehouse, entity)
    seen_log = warehouse.job_log(
        "audit", f"{entity.contract.name}_rows_seen", ROWS_SEEN
    )

    def process_batch(batch_df: DataFrame, _: Run) -> None:
        dates = batch_dates(batch_df)
        seen_log.append_new(
            entity.contract.validate(batch_df)
            .outcomes()
            .select(*ROWS_SEEN.schema.names),
            dates,
        )
        table.upsert(
            _failure_rates(seen_log.read_days(dates)).withColumn(
                "alert", col("failure_rate") > threshold
            )
        )

    return for_each_micro_batch(raw, warehouse, f"quality-{entity.name}", process_batch)


def _failure_rates(outcomes: DataFrame) -> DataFrame:
    """Compute failure counts and rates per batch date, for each failed field and overall (`ANY_FIELD`)."""
    field_names = split(concat_ws(",", lit(ANY_FIELD), "failed_fields"), ",")
    return (
        outcomes.withColumn("field_name", explode(field_names))
        .groupBy("batch_date", "field_name")
        .agg(count("*").alias("rows_seen"), count("failed_fields").alias("rows_failed"))
        .withColumn(
            "rows_seen", F.max("rows_seen").over(Window.partitionBy("batch_date"))
        )
        .withColumn("failure_rate", ratio("rows_failed", "rows_seen"))
    )


def step_health_table(warehouse: Warehouse) -> Table:
    return warehouse.job_table("audit", "hourly_step_health", STEP_HEALTH)


def monitor_steps(warehouse: Warehouse, steps: DataFrame) -> DataStreamWriter:
    """Aggregate finished steps by UTC hour and name into `step_health_table`. Only the totals are kept in state."""
    table = step_health_table(warehouse)
    totals = (
        steps.filter("finished_at IS NOT NULL")
        .groupBy(utc_hour("finished_at").alias("hour_start"), "step_name")
        .agg(
            count("*").alias("step_count"),
            expr("count_if(status = 'FAILED') AS failed_count"),
            zero_if_null(F.sum("rows_in")).alias("rows_in"),
            zero_if_null(F.sum("rows_rejected")).alias("rows_rejected"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )
    return for_each_micro_batch(
        totals, warehouse, "step-health", lambda batch_df, _: table.upsert(batch_df)
    )
