"""Backfill many daily batches at once, producing the same claim facts as sequential quality-gated daily runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from payerlake.functions.dates import REPORTING_CALENDAR, Calendar
from payerlake.operators.merge import last_per_key, upsert
from payerlake.plans import star
from payerlake.plans.audit import Run
from payerlake.plans.entities import ARRIVAL_ORDER, CLAIMS, batch_dates
from payerlake.plans.gate import MAX_REJECTION_RATE, evaluate_quality_gate
from payerlake.plans.quarantine import get_all_rejects, append_to_quarantine
from payerlake.plans.silver import merge_valid_rows
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import materialize
from payerlake.sources.table import Table, TableSpec

GATE_LOG = TableSpec(
    """
    batch_date date, entity string, rows_in bigint, rows_rejected bigint, rejection_rate double, passed boolean,
    first_failed_entity string, run_id string""",
    key=("batch_date", "entity"),
)


def gate_log_table(warehouse: Warehouse) -> Table:
    """Return the table of quality gate results for backfilled batches."""
    return warehouse.job_table("audit", "gate_log", GATE_LOG)


def backfill_claims(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    run: Run,
    threshold: float = MAX_REJECTION_RATE,
    calendar: Calendar = REPORTING_CALENDAR,
) -> None:
    """Merge all batches of raw claims into silver and gold. Each batch's quality gate checks all three entities.

    The number of passes is independent of the number of days. Silver is written last because gold is derived
    from its pre-backfill state, which makes an interrupted backfill safe to rerun.
    """
    gate_df = materialize(evaluate_quality_gate(raw_dfs, threshold), "gate")
    append_to_quarantine(warehouse, get_all_rejects(raw_dfs), run, batch_dates(gate_df))
    gate_log_table(warehouse).upsert(gate_df.withColumn("run_id", lit(run.run_id)))
    valid_df = CLAIMS.contract.validate(raw_dfs[CLAIMS.name]).accepted()
    publish_dates_df = _publish_dates(gate_df)
    (first_publish_date,) = publish_dates_df.agg(F.min("publish_date")).first()
    if first_publish_date:
        candidates_df = valid_df.select(
            *CLAIMS.contract.field_names, *ARRIVAL_ORDER
        ).join(broadcast(publish_dates_df), "batch_date")
        latest_df = last_per_key(
            candidates_df, ["claim_id", "publish_date"], ARRIVAL_ORDER
        )
        # Rows outside the calendar are never published. On the first publish date they still supersede the
        # existing silver row, so that row is not published either.
        should_upsert = calendar.holds("claim_date") | (
            col("publish_date") == first_publish_date
        )
        existing_df = warehouse.read("claims").select(
            *CLAIMS.contract.field_names, "batch_date"
        )
        claims_df = upsert(
            existing_df,
            last_per_key(latest_df.filter(should_upsert), ["claim_id"], ARRIVAL_ORDER),
            ["claim_id"],
        )
        warehouse["fact_claims"].upsert(
            star.build_claim_facts(claims_df.filter(calendar.holds("claim_date")))
        )
    merge_valid_rows(warehouse, CLAIMS, valid_df)


def _publish_dates(gate_df: DataFrame) -> DataFrame:
    """Map each batch date to the first passing batch on or after it. Returns one row per day."""
    passing_date = expr("if(first_failed_entity IS NULL, batch_date, NULL)")
    return (
        gate_df.filter(col("entity") == CLAIMS.name)
        .select(
            "batch_date",
            F.min(passing_date)
            .over(Window.orderBy(desc("batch_date")))
            .alias("publish_date"),
        )
        .filter("publish_date IS NOT NULL")
    )
