"""Daily load: process one batch date from the landing zone through bronze, silver and the quality gate into gold.

Every stage reads persisted tables and every write is idempotent. To recover from a crash or ingest a
late-arriving file, rerun the same date, even if later dates have already been loaded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from payerlake.functions.dates import REPORTING_CALENDAR, Calendar
from payerlake.functions.text import NULL_TOKENS
from payerlake.plans import bronze, gold
from payerlake.plans.audit import RunLog, StepCounts
from payerlake.plans.entities import ENTITIES, ENTITY_NAMES, Entity
from payerlake.plans.gate import MAX_REJECTION_RATE
from payerlake.plans.silver import load_silver
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import run_concurrently
from payerlake.sources.landing import Landing


@dataclass(frozen=True)
class LoadSettings:
    job_name: str = "daily_load"
    max_rejection_rate: float = MAX_REJECTION_RATE
    calendar: Calendar = REPORTING_CALENDAR
    null_tokens: Sequence[str] = NULL_TOKENS
    chunk_rows: int = bronze.CHUNK_ROWS

    replace_corrected_files: bool = False
    """Whether a file redelivered for the same batch date replaces its earlier deliveries instead of appending."""

    offer_views: bool = True
    """Whether to call `Warehouse.set_up` first. For a series of unattended runs, one call at the end is faster."""

    steps_at_once: int = 3
    """Maximum number of independent steps to run concurrently within a stage."""

    before_step: Callable[[str], None] = lambda step_name: None
    """Hook called with the step name before each silver and gold step."""


class LoadFailed(Exception):
    """Raised when a data error stops a run. ``stage`` is either ``bronze`` or ``gate``."""

    def __init__(self, run_id: str, stage: str, message: str):
        super().__init__(message)
        self.run_id = run_id
        self.stage = stage


def run_daily_load(
    warehouse: Warehouse,
    landing: Landing,
    batch_date: date,
    settings: LoadSettings = LoadSettings(),
) -> str:
    """Load one batch date and return the run ID, or raise `LoadFailed`.

    Any failed or missing file stops the run before silver. A quality gate failure stops it before gold; the
    valid rows stay in silver and are published to gold by the next passing run.
    """
    if settings.offer_views:
        warehouse.set_up()
    with RunLog(warehouse, settings.job_name, batch_date) as run_log:
        load = _DailyLoad(warehouse, batch_date, settings, run_log)
        bronze_counts = load.to_bronze(landing.expected_files(batch_date))
        load.check_gate(load.to_silver(bronze_counts))
        load.to_gold()
    return run_log.run.run_id


@dataclass(frozen=True)
class _DailyLoad:
    warehouse: Warehouse
    batch_date: date
    settings: LoadSettings
    trail: RunLog

    def to_bronze(self, expected_files_df: DataFrame) -> Mapping[str, StepCounts]:
        outcomes = {
            name: self._failure("bronze", f"{name}: no file is expected")
            for name in ENTITY_NAMES
        }

        def extract() -> list[StepCounts | LoadFailed]:
            run = self.trail.run
            null_tokens = self.settings.null_tokens
            file_log_df = bronze.load_files(
                self.warehouse,
                expected_files_df,
                run,
                null_tokens,
                self.settings.chunk_rows,
            )
            if self.settings.replace_corrected_files:
                bronze.replace_corrected(
                    self.warehouse, expected_files_df, run, null_tokens
                )
            outcomes.update(self._outcomes_by_entity(file_log_df))
            return [outcomes[name] for name in ENTITY_NAMES]

        self.trail.steps([f"extract_bronze_{name}" for name in ENTITY_NAMES], extract)
        self.trail.write_steps()
        errors = [
            str(outcome)
            for outcome in outcomes.values()
            if isinstance(outcome, LoadFailed)
        ]
        if errors:
            raise self._failure("bronze", "; ".join(errors))
        return outcomes

    def to_silver(self, bronze_counts: Mapping[str, StepCounts]) -> list[StepCounts]:
        def merge(entity: Entity) -> StepCounts:
            raw_df = bronze.read_batch(self.warehouse, entity, self.batch_date)
            entity, is_rerun = (
                entity.with_null_tokens(self.settings.null_tokens),
                not bronze_counts[entity.name].rows_out,
            )
            return load_silver(self.warehouse, entity, raw_df, self.trail.run, is_rerun)

        return self._run_steps(
            {f"silver_{entity.name}": partial(merge, entity) for entity in ENTITIES}
        )

    def check_gate(self, silver_counts: Sequence[StepCounts]) -> None:
        threshold = self.settings.max_rejection_rate
        for name, counts in zip(ENTITY_NAMES, silver_counts, strict=True):
            if counts.rejection_rate > threshold:
                rejected = f"{counts.rows_rejected} of {counts.rows_in} rows"
                raise self._failure(
                    "gate",
                    f"{name}: {rejected} are invalid, more than the {threshold:.1%} allowed",
                )

    def to_gold(self) -> None:
        warehouse = self.warehouse

        def load_dim_date() -> StepCounts:
            return StepCounts(
                rows_out=gold.build_dim_date(warehouse, self.settings.calendar)
            )

        def load_dim_patient() -> StepCounts:
            return StepCounts(
                rows_out=gold.build_dim_patient(
                    warehouse, warehouse.read("patients"), self.batch_date
                )
            )

        def load_facts(entity: Entity) -> StepCounts:
            return StepCounts(
                rows_out=gold.refresh_stale_facts(warehouse, entity).published
            )

        fact_steps = {
            f"gold_fact_{entity.name}": partial(load_facts, entity)
            for entity in ENTITIES
            if entity.fact_date
        }
        self._run_step("gold_dim_date", load_dim_date)
        self._run_steps({"gold_dim_patient": load_dim_patient, **fact_steps})

    def _run_step(self, name: str, action: Callable[[], StepCounts]) -> StepCounts:
        self.settings.before_step(name)
        return self.trail.step(name, action)

    def _run_steps(
        self, steps: Mapping[str, Callable[[], StepCounts]]
    ) -> list[StepCounts]:
        """Run steps in concurrent groups, flushing the step log after each group."""
        counts = []
        for group in batched(steps.items(), self.settings.steps_at_once):
            counts += run_concurrently(
                self.warehouse.spark,
                [partial(self._run_step, *step) for step in group],
                len(group),
            )
            self.trail.write_steps()
        return counts

    def _outcomes_by_entity(
        self, file_log_df: DataFrame
    ) -> dict[str, StepCounts | LoadFailed]:
        """Aggregate the file log, collecting at most four rows: one per entity and one for all other files."""
        entity = col("entity")
        is_failed = col("status") != "SUCCESS"
        totals_df = file_log_df.groupBy(
            when(entity.isin(*ENTITY_NAMES), entity).otherwise("other").alias("entity")
        ).agg(
            F.sum("rows_read").alias("read"),
            F.sum("rows_inserted").alias("inserted"),
            count_if(is_failed).alias("bad"),
            F.min(
                when(is_failed, concat_ws(": ", "source_file", "error_message"))
            ).alias("example"),
        )
        return {
            row.entity: (
                self._failure(
                    "bronze",
                    f"{row.entity}: {row.bad} file(s) did not load ({row.example})",
                )
                if row.bad
                else StepCounts(row.read, row.inserted)
            )
            for row in totals_df.collect()
        }

    def _failure(self, stage: str, message: str) -> LoadFailed:
        return LoadFailed(self.trail.run.run_id, stage, message)
