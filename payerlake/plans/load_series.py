"""Run the daily load over multiple dates: catch-up loads, run summaries and crash recovery simulation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from payerlake.functions.numbers import sum_money, zero_if_null
from payerlake.plans.daily_load import LoadFailed, LoadSettings, run_daily_load
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import create_literal_df
from payerlake.sources.landing import LandingZone

# Per-table metrics included in each run summary.
TABLE_METRICS = {
    "patients": ["count(*) AS silver_patients"],
    "claims": ["count(*) AS silver_claims"],
    "encounters": [
        "count(*) AS silver_encounters",
        "count_if(discharge_date IS NULL) AS open_stays",
    ],
    "dim_patient": [
        "count(*) AS dim_patient",
        "sum(chronic_condition_count) AS chronic_conditions_total",
    ],
    "fact_claims": ["count(*) AS fact_claims", "sum(approved_amount) AS approved"],
    "fact_encounters": ["count(*) AS fact_encounters"],
}


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run, with post-run snapshots of the silver and gold tables."""

    run_id: str
    batch_date: date
    failed_stage: str | None
    tables: Mapping[str, DataFrame]


class _SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that no error handler logs it."""


def load_day(
    warehouse: Warehouse,
    landing: LandingZone,
    batch_date: date,
    settings: LoadSettings = LoadSettings(),
) -> RunResult:
    """Run the daily load, reporting `LoadFailed` in the result instead of raising it."""
    try:
        run_id, failed_stage = (
            run_daily_load(warehouse, landing, batch_date, settings),
            None,
        )
    except LoadFailed as error:
        run_id, failed_stage = error.run_id, error.stage
    return RunResult(
        run_id,
        batch_date,
        failed_stage,
        {name: warehouse.read(name) for name in TABLE_METRICS},
    )


def load_every_day(
    warehouse: Warehouse, landing: LandingZone, settings: LoadSettings = LoadSettings()
) -> list[RunResult]:
    """Load each batch date in the landing zone, oldest first. A failed date does not block later ones."""
    settings = replace(settings, offer_views=False)
    runs = [
        load_day(warehouse, landing, batch_date, settings)
        for batch_date in landing.batch_dates()
    ]
    warehouse.set_up()
    return runs


def load_with_restarts(
    warehouse: Warehouse,
    landing: LandingZone,
    kill_before: str = "silver_claims",
    settings: LoadSettings = LoadSettings(),
) -> None:
    """Simulate crash recovery: like `load_every_day`, but crash and restart one run, and rerun the last date.

    The first run to reach the step ``kill_before`` crashes there. The final tables must match an uninterrupted load.
    """

    def inject_crash(step_name: str) -> None:
        if step_name == kill_before:
            raise _SimulatedCrash

    settings = replace(settings, offer_views=False)
    next_settings = replace(settings, steps_at_once=1, before_step=inject_crash)
    dates = landing.batch_dates()
    for batch_date in [*dates, *dates[-1:]]:
        try:
            load_day(warehouse, landing, batch_date, next_settings)
        except _SimulatedCrash:
            # Use a new Warehouse so that the restart sees only persisted state, as a new process would.
            warehouse, next_settings = (
                Warehouse(warehouse.spark, warehouse.path),
                settings,
            )
            load_day(warehouse, landing, batch_date, settings)
    warehouse.set_up()


def run_summaries(warehouse: Warehouse, runs: Sequence[RunResult]) -> DataFrame:
    """Return one numbered row per run with its status, ingested and rejected counts, and post-run `TABLE_METRICS`."""
    metric_dfs = [
        warehouse.read("file_ingestion_log").selectExpr(
            "run_id",
            "int(status <> 'SUCCESS') AS failed_files",
            "rows_inserted AS bronze_rows",
        ),
        warehouse.read("run_steps").selectExpr(
            "run_id", "rows_rejected AS rejected_rows"
        ),
    ]
    for name, metric_exprs in TABLE_METRICS.items():
        # Runs that did not modify a table share the same DataFrame, so its metrics are computed only once.
        for snapshot_df in {run.tables[name] for run in runs} or [warehouse.read(name)]:
            run_ids = lit(
                [run.run_id for run in runs if run.tables[name] is snapshot_df]
            ).cast("array<string>")
            metric_dfs.append(
                snapshot_df.selectExpr(*metric_exprs).withColumn(
                    "run_id", explode(run_ids)
                )
            )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    count_cols = [
        zero_if_null(F.sum(name)).alias(name)
        for name in combined_df.drop("run_id", "approved").columns
    ]
    totals_df = combined_df.groupBy("run_id").agg(
        *count_cols, sum_money("approved").alias("total_approved")
    )
    run_statuses = [
        {
            **vars(run),
            "run_number": run_number,
            "status": "FAILED" if run.failed_stage else "SUCCESS",
        }
        for run_number, run in enumerate(runs, start=1)
    ]
    schema = "run_id string, run_number int, batch_date date, status string, failed_stage string"
    return (
        create_literal_df(warehouse.spark, run_statuses, schema)
        .join(totals_df, "run_id")
        .drop("run_id")
    )


def step_log(warehouse: Warehouse) -> DataFrame:
    """Return the batch date, status and row counts of every logged step."""
    count_cols = ["rows_in", "rows_out", "rows_rejected"]
    return warehouse.read("run_steps").select(
        "batch_date", "step_name", "status", *count_cols
    )
