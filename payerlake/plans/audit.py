"""Audit logging: one row per run, and one row per step with its row counts, duration and error."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from payerlake.functions.text import hash_log_id
from payerlake.plans.warehouse import Warehouse
from payerlake.runtime import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single job attempt. Its output is tagged with the run ID and start time."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class StepCounts:
    rows_in: int = 0
    rows_out: int = 0
    rows_rejected: int = 0

    @property
    def rejection_rate(self) -> float:
        return self.rows_rejected / self.rows_in if self.rows_in else 0.0


class RunLog:
    """Logs a run as RUNNING on entry, and as SUCCESS or FAILED on exit. A run that is killed stays RUNNING."""

    def __init__(self, warehouse: Warehouse, job_name: str, batch_date: date):
        self.run = Run()
        self._warehouse = warehouse
        self._identity = {
            **asdict(self.run),
            "job_name": job_name,
            "batch_date": batch_date,
        }
        self._unwritten: list[dict] = []

    def __enter__(self) -> "RunLog":
        self._set_status("RUNNING")
        return self

    def __exit__(self, kind, error: BaseException | None, traceback) -> None:
        if error is None or isinstance(error, Exception):
            self.write_steps()
        if error is None:
            self._set_status("SUCCESS", finished_at=datetime.now(UTC))
        elif isinstance(error, Exception):
            self._set_status(
                "FAILED", finished_at=datetime.now(UTC), error_message=str(error)
            )

    def step(self, name: str, action: Callable[[], StepCounts]) -> StepCounts:
        """Run and log one step. Exceptions are logged with zero counts and re-raised."""
        (outcome,) = self.steps([name], lambda: [action()])
        return outcome

    def steps(
        self,
        names: Sequence[str],
        action: Callable[[], Sequence[StepCounts | Exception]],
    ) -> Sequence[StepCounts | Exception]:
        """Run an action that covers several steps, and log the counts or error it returns for each."""
        start_time = time.monotonic()
        try:
            outcomes = action()
        except Exception as error:
            self._log_steps(names, [error] * len(names), start_time)
            raise
        self._log_steps(names, outcomes, start_time)
        return outcomes

    def write_steps(self) -> None:
        """Flush buffered step logs as a single file. Call only when no step is running."""
        if self._unwritten:
            table = self._warehouse["run_steps"]
            steps_df = create_literal_df(
                table.spark, self._unwritten, table.spec.schema
            )
            table.append(
                steps_df.withColumn(
                    "step_id", hash_log_id("run_id", "step_name")
                ).coalesce(1)
            )
            self._unwritten = []

    def _log_steps(
        self,
        names: Sequence[str],
        outcomes: Sequence[StepCounts | Exception],
        start_time: float,
    ) -> None:
        timing = {
            "duration_ms": round(1_000 * (time.monotonic() - start_time)),
            "finished_at": datetime.now(UTC),
        }
        for name, outcome in zip(names, outcomes, strict=True):
            log.info("run %s, step %s: %r", self.run.run_id, name, outcome)
            if isinstance(outcome, StepCounts):
                result = {"status": "SUCCESS", **asdict(outcome)}
            else:
                result = {
                    "status": "FAILED",
                    **asdict(StepCounts()),
                    "error_message": str(outcome),
                }
            self._unwritten.append(
                {**self._identity, "step_name": name, **result, **timing}
            )

    def _set_status(self, status: str, **details) -> None:
        log.info(
            "run %s of %s: %s", self.run.run_id, self._identity["batch_date"], status
        )
        table = self._warehouse["runs"]
        run_df = create_literal_df(
            table.spark,
            [{**self._identity, "status": status, **details}],
            table.spec.schema,
        )
        table.replace(
            table.read().filter(col("run_id") != self.run.run_id).union(run_df)
        )
