"""Pipeline health views over the audit tables, for on-call engineers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from payerlake.functions.dates import seconds_between
from payerlake.functions.numbers import (
    zero_if_null,
    percent_of_count,
    ratio,
    rounded_ratio,
)
from payerlake.operators.merge import last_per_key
from payerlake.operators.ranking import rank_values
from payerlake.operators.skew import find_hot_keys, skew_join

BYTES_PER_MB = 1024 * 1024

_RUN_COLUMNS = (
    "run_id",
    "job_name",
    "batch_date",
    "status",
    "started_at",
    "finished_at",
)


def _join_runs(log: DataFrame, runs: DataFrame, id_col: str) -> DataFrame:
    """Inner join log rows to their run's batch date and job. One large run, such as a backfill, can skew the log."""
    run_metadata = runs.select("run_id", "batch_date", "job_name")
    return skew_join(
        log.drop("batch_date"),
        run_metadata,
        "run_id",
        id_col,
        find_hot_keys(log, "run_id"),
        "inner",
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Return every run with its duration, which is null for unfinished runs."""
    duration = seconds_between("started_at", "finished_at").alias("duration_seconds")
    return runs.select(*_RUN_COLUMNS, duration, "error_message")


def recent_runs(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently started runs, regardless of status."""
    return runs.orderBy(desc("started_at"), "run_id").limit(limit)


def file_health(file_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each file load attempt with its run's batch date and job name."""
    return _join_runs(file_log, runs, "log_id").select(
        "source_file",
        "entity",
        "status",
        "file_size_bytes",
        rounded_ratio("file_size_bytes", lit(BYTES_PER_MB), 20, 1).alias(
            "file_size_mb"
        ),
        "rows_read",
        "rows_inserted",
        "chunks_processed",
        "error_message",
        "started_at",
        "finished_at",
        "batch_date",
        "job_name",
    )


def latest_file_status(file_log: DataFrame) -> DataFrame:
    """Return the latest load attempt per file. A null start time sorts as latest so that it gets investigated."""
    output_cols = [
        "source_file",
        "entity",
        "status",
        "rows_inserted",
        "error_message",
        "started_at",
    ]
    attempts = file_log.select(
        *output_cols, "log_id", isnull("started_at").alias("undated")
    )
    return last_per_key(
        attempts, ["source_file"], ["undated", "started_at", "log_id"]
    ).select(*output_cols)


def step_failures(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return failed steps. A run stopped by the quality gate has no failed step and appears only in `run_health`."""
    failed_steps = _join_runs(steps.filter("status = 'FAILED'"), runs, "step_id")
    metrics = ["rows_in", "rows_out", "rows_rejected", "duration_ms"]
    return failed_steps.select(
        "run_id",
        "batch_date",
        "step_name",
        "status",
        *metrics,
        "error_message",
        "finished_at",
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Return the count and latest occurrence of each full rejection reason string, per entity."""
    return quarantine.groupBy("entity", "rejection_reason").agg(
        count("*").alias("occurrence_count"),
        F.max("quarantined_at").alias("most_recent"),
    )


def batch_recovery(runs: DataFrame) -> DataFrame:
    """Summarize attempts, outcome, time to success and preceding skipped days for each job and batch date."""
    attempt = struct("started_at", "run_id", "finished_at")
    batches = runs.groupBy("job_name", "batch_date").agg(
        count("*").alias("attempts"),
        F.min(attempt).alias("first"),
        F.min(when(col("status") == "SUCCESS", attempt)).alias("success"),
    )
    outcome_sql = """
        CASE WHEN success IS NULL THEN 'unresolved'
             WHEN success.run_id = first.run_id THEN 'first_try'
             ELSE 'recovered' END AS outcome"""
    previous_batch_date = lag("batch_date").over(
        Window.partitionBy("job_name").orderBy("batch_date")
    )
    return batches.select(
        "job_name",
        "batch_date",
        "attempts",
        expr(outcome_sql),
        seconds_between("first.started_at", "success.finished_at").alias(
            "seconds_to_success"
        ),
        zero_if_null(datediff("batch_date", previous_batch_date) - 1).alias(
            "days_skipped_before"
        ),
    )


def step_duration_profile(steps: DataFrame) -> DataFrame:
    """Compute failures per step, plus exact median and p95 duration and throughput for successes with a duration."""
    is_timed_success = expr("status = 'SUCCESS' AND duration_ms IS NOT NULL")
    duration = when(is_timed_success, col("duration_ms"))
    totals = steps.groupBy("step_name").agg(
        count("*").alias("step_count"),
        expr("count_if(status = 'FAILED') AS failed_count"),
        F.max(duration).alias("max_ms"),
        ratio(
            1_000 * zero_if_null(F.sum(when(is_timed_success, col("rows_out")))),
            F.sum(duration),
        ).alias("rows_per_second"),
    )

    def percentile(pct: int) -> Column:
        return F.max(
            when(col("rank") <= percent_of_count("population", pct), col("duration_ms"))
        )

    ranked = rank_values(
        steps.filter(is_timed_success),
        "duration_ms",
        within=["step_name"],
        descending=False,
    )
    percentiles = ranked.groupBy("step_name").agg(
        percentile(50).alias("median_ms"), percentile(95).alias("p95_ms")
    )
    return totals.join(percentiles, "step_name", "left").select(
        "step_name",
        "step_count",
        "failed_count",
        "median_ms",
        "p95_ms",
        "max_ms",
        "rows_per_second",
    )
