"""The eleven views used by reporting tools, available as live SQL views and as materialized tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from payerlake.functions.numbers import MONEY_TOTAL_TYPE
from payerlake.reports import business, health
from payerlake.runtime import run_concurrently
from payerlake.sources.table import Table, TableSpec

HEADLINE_COLUMNS = (
    "total_approved",
    "readmissions",
    "member_count",
    "denied_claims",
    "occurrence_count",
)


@dataclass(frozen=True)
class View:
    """A report view, built by calling ``define`` with the warehouse tables named in ``tables``.

    Rows are sorted by ``descending``, nulls first, and then by ``ascending``. The secondary sort key also lets
    Spark spread tied rows across partitions.
    """

    layer: str
    define: Callable[..., DataFrame]
    tables: tuple[str, ...]
    descending: str | None = None
    ascending: str | None = None

    @property
    def name(self) -> str:
        return self.define.__name__

    def of(self, *tables: DataFrame) -> DataFrame:
        """Build the view from ``tables`` and apply its sort order, if any."""
        df = self.define(*tables)
        if self.descending:
            return df.orderBy(desc_nulls_first(self.descending), self.ascending)
        return df.orderBy(self.ascending) if self.ascending else df


VIEWS = {
    view.name: view
    for view in (
        View("gold", business.monthly_cost_trend, ("fact_claims",), ascending="month"),
        View(
            "gold",
            business.chronic_condition_cost,
            ("fact_claims",),
            "total_approved",
            "diagnosis_group",
        ),
        View(
            "gold",
            business.readmission_rate_by_facility,
            ("fact_encounters",),
            "readmission_rate_pct",
            "facility_id",
        ),
        View(
            "gold",
            business.patient_cost_ranking,
            ("fact_claims", "dim_patient"),
            "total_approved",
            "patient_id",
        ),
        View("gold", business.enrollment_mix, ("dim_patient",)),
        View("gold", business.denial_analysis, ("fact_claims",)),
        View("audit", health.run_health, ("runs",), "started_at", "run_id"),
        View(
            "audit",
            health.file_health,
            ("file_ingestion_log", "runs"),
            "started_at",
            "source_file",
        ),
        View("audit", health.latest_file_status, ("file_ingestion_log",)),
        View(
            "audit",
            health.step_failures,
            ("run_steps", "runs"),
            "finished_at",
            "run_id",
        ),
        View(
            "audit",
            health.quarantine_summary,
            ("quarantine",),
            "occurrence_count",
            "rejection_reason",
        ),
    )
}


def global_view_name(name: str) -> str:
    """Return the qualified global temp view name, which any session in the application can query."""
    return f"global_temp.{name}"


def register_global_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Create or replace global temp views for ``tables`` and their dependent views. Triggers no computation."""
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)

    def register_view(view: View) -> None:
        view.of(
            *[spark.table(global_view_name(name)) for name in view.tables]
        ).createOrReplaceGlobalTempView(view.name)

    run_concurrently(
        spark,
        [
            partial(register_view, view)
            for view in VIEWS.values()
            if tables.keys() & view.tables
        ],
    )


def register_session_aliases(spark: SparkSession, names: Iterable[str]) -> None:
    """Create unqualified, session-scoped aliases for global temp views. Aliases are re-resolved on every query."""
    for name in names:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {global_view_name(name)}"
        )


def publish_views(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    """Materialize each registered view as a table under ``output_dir``, replacing any previous version."""
    view_dfs = {name: spark.table(global_view_name(name)) for name in VIEWS}
    tables = {
        name: Table(
            spark, f"{output_dir}/{name}", TableSpec(df.schema.toNullable().toDDL())
        )
        for name, df in view_dfs.items()
    }
    run_concurrently(
        spark, [partial(tables[name].replace, df) for name, df in view_dfs.items()]
    )
    return tables


def headline_metrics(spark: SparkSession, layers: Mapping[str, str]) -> DataFrame:
    """Return ``layer``, ``object_name`` and ``figure`` per global view: its `HEADLINE_COLUMNS` sum or row count."""

    def build_query(name: str) -> str:
        metric_cols = [
            column
            for column in spark.table(global_view_name(name)).columns
            if column in HEADLINE_COLUMNS
        ]
        metric_sql = (
            f"coalesce(sum({metric_cols[0]}), 0)" if metric_cols else "count(*)"
        )
        labels = f"'{layers[name]}' AS layer, '{name}' AS object_name"
        return f"SELECT {labels}, CAST({metric_sql} AS {MONEY_TOTAL_TYPE}) AS figure FROM {global_view_name(name)}"

    return spark.sql(" UNION ALL ".join(map(build_query, layers)))
