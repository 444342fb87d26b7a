"""Incrementally maintained reports over streams in which later rows can retract earlier results."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from payerlake.functions.clinical import is_denied
from payerlake.functions.dates import REPORTING_CALENDAR, Calendar, month_start
from payerlake.functions.numbers import percent
from payerlake.functions.text import null_if_token
from payerlake.operators.merge import last_per_key
from payerlake.operators.skew import skew_join_on_keys
from payerlake.plans.audit import Run
from payerlake.plans.entities import ARRIVAL_ORDER, CLAIMS, batch_dates
from payerlake.plans.warehouse import Warehouse
from payerlake.sources.table import LogSpec, Table, TableSpec
from payerlake.streaming.increments import for_each_micro_batch

DENIAL_REPORT = TableSpec(
    """
    month date, provider_id string, denied_claims bigint, total_claims bigint, denial_rate_pct decimal(4,1),
    denied_amount decimal(22,2), run_id string""",
    key=("month", "provider_id"),
)
_COUNTED_FIELDS = "claim_date date, provider_id string, claim_status string, claim_amount decimal(12,2)"
COUNTED_CLAIMS = TableSpec(
    f"""
    claim_id string, {_COUNTED_FIELDS}, replaced struct<{_COUNTED_FIELDS}>,
    batch_date date, file_id bigint, record_no bigint, run_id string""",
    key=("claim_id",),
    bucketed=True,
)
CLAIM_MATCHES = TableSpec(
    "row_id bigint, claim_id string, encounter_id string, matches bigint, wait_days int",
    key=("row_id",),
    bucketed=True,
)
ENCOUNTER_MENTIONS = LogSpec(
    "is_claim boolean, row_id bigint, batch_date date, encounter_id string, claim_id string",
    key=("is_claim", "row_id"),
)


def _denial_totals(warehouse: Warehouse) -> Table:
    return warehouse.job_table("gold", "live_denial_analysis", DENIAL_REPORT)


def read_denial_report(warehouse: Warehouse) -> DataFrame:
    """Read the denial report, excluding provider-months that have no claims left after corrections."""
    return _denial_totals(warehouse).read().filter("total_claims > 0").drop("run_id")


def maintain_denial_report(
    warehouse: Warehouse, raw_claims: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataStreamWriter:
    """Update the totals behind `read_denial_report` by retracting each claim's old version and adding its new one.

    Each claim is stored with the version it replaces, and rows in both tables are tagged with their run ID. This makes
    retries idempotent: a job that stops between the two writes recovers the same changes and applies them once.
    """
    report = _denial_totals(warehouse)
    state = warehouse.job_table("gold", "live_denial_claims", COUNTED_CLAIMS)
    tracked_cols = COUNTED_CLAIMS.schema["replaced"].dataType.names
    sum_cols = ["denied_claims", "total_claims", "denied_amount"]

    def compute_deltas(claims: DataFrame, sign: int) -> DataFrame:
        return claims.filter(calendar.holds("claim_date")).select(
            month_start("claim_date").alias("month"),
            "provider_id",
            when(is_denied(), sign).otherwise(0).alias("denied_claims"),
            lit(sign).alias("total_claims"),
            when(is_denied(), col("claim_amount") * sign).alias("denied_amount"),
        )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        accepted = (
            CLAIMS.contract.validate(batch_df)
            .accepted()
            .select("claim_id", *tracked_cols, *ARRIVAL_ORDER)
        )
        existing = state.read().select(
            "claim_id",
            struct(*tracked_cols).alias("replaced"),
            struct(*ARRIVAL_ORDER).alias("arrival"),
        )
        incoming = state.aligned(
            last_per_key(accepted, ["claim_id"], ARRIVAL_ORDER)
        ).join(existing, "claim_id", "left")
        updates = incoming.filter(
            isnull("arrival") | (struct(*ARRIVAL_ORDER) > col("arrival"))
        )
        state.upsert(updates.withColumn("run_id", lit(run.run_id)))
        is_current_run = col("run_id").eqNullSafe(run.run_id)
        changes = state.read().filter(is_current_run)
        deltas = compute_deltas(changes, 1).unionByName(
            compute_deltas(changes.select("replaced.*"), -1)
        )
        totals = (
            deltas.unionByName(report.read(), allowMissingColumns=True)
            .groupBy(*DENIAL_REPORT.key)
            .agg(
                bool_or(is_current_run).alias("is_done"),
                *[F.sum(name).alias(name) for name in sum_cols],
            )
            .filter("NOT is_done")
            .withColumn("denial_rate_pct", percent("denied_claims", "total_claims"))
            .withColumn(
                "denied_amount", expr("if(denied_claims > 0, denied_amount, NULL)")
            )
        )
        report.upsert(totals.withColumn("run_id", lit(run.run_id)))

    return for_each_micro_batch(raw_claims, warehouse, "denial-report", process_batch)


def claim_matches_table(warehouse: Warehouse) -> Table:
    return warehouse.job_table("silver", "claim_encounter_matches", CLAIM_MATCHES)


def match_claims_to_encounters(
    warehouse: Warehouse,
    claim_feed: DataFrame,
    encounter_feed: DataFrame,
    within_days: int = 60,
) -> DataStreamWriter:
    """Maintain each claim row's count of matching encounter rows within ``within_days`` in `claim_matches_table`.

    A stream-stream join would emit unmatched claims only after the watermark passes, and would produce every pair
    for a hot encounter key. Instead, rows are logged and matches are recomputed for each micro-batch's encounters.
    Only rows dated near the micro-batch's batch dates are read.
    """
    matches = claim_matches_table(warehouse)
    event_log = warehouse.job_log("silver", "encounter_mentions", ENCOUNTER_MENTIONS)
    common_cols = [
        "row_id",
        "batch_date",
        null_if_token("encounter_id").alias("encounter_id"),
    ]
    claims = claim_feed.select(
        lit(True).alias("is_claim"),
        *common_cols,
        null_if_token("claim_id").alias("claim_id"),
    )
    encounters = encounter_feed.select(lit(False).alias("is_claim"), *common_cols)

    def process_batch(batch_df: DataFrame, _: Run) -> None:
        dates = batch_dates(batch_df)

        def read_window(radius: int) -> DataFrame:
            return event_log.read_days(
                {
                    day + timedelta(n)
                    for day in dates
                    for n in range(-radius, radius + 1)
                }
            )

        event_log.append_new(batch_df, dates)
        per_day = _matches_per_day(
            read_window(2 * within_days),
            batch_df.select("encounter_id").distinct(),
            within_days,
        )
        candidate_claims = read_window(within_days).filter("is_claim")
        matches.upsert(
            skew_join_on_keys(
                candidate_claims,
                per_day,
                ["encounter_id", "batch_date"],
                spread_by="row_id",
            )
        )

    events = claims.unionByName(encounters, allowMissingColumns=True).filter(
        "encounter_id IS NOT NULL"
    )
    return for_each_micro_batch(
        events, warehouse, "claim-encounter-match", process_batch
    )


def _matches_per_day(
    events: DataFrame, affected_encounters: DataFrame, within_days: int
) -> DataFrame:
    """Compute match metrics per affected encounter and batch date, pre-aggregating so windows hold one row per date."""
    window = (
        Window.partitionBy("encounter_id")
        .orderBy("day")
        .rangeBetween(-within_days, within_days)
    )
    return (
        events.groupBy("encounter_id", "batch_date")
        .agg(expr("count_if(NOT is_claim) AS sightings"))
        .join(affected_encounters, "encounter_id", "left_semi")
        .withColumn("day", unix_date("batch_date"))
        .select(
            "encounter_id",
            "batch_date",
            F.sum("sightings").over(window).alias("matches"),
            (
                F.min(expr("if(sightings > 0, day, NULL)")).over(window) - col("day")
            ).alias("wait_days"),
        )
    )
