"""The warehouse: a root directory containing the bronze, silver, gold and audit layers."""

import threading
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payerlake.functions.clinical import length_of_stay
from payerlake.operators.history import attribute_hash
from payerlake.plans.entities import PATIENTS
from payerlake.plans.schemas import BRONZE, LAYERS
from payerlake.reports.views import (
    VIEWS,
    register_session_aliases,
    register_global_views,
)
from payerlake.runtime import run_concurrently, scratch_folder
from payerlake.sources.table import Log, LogSpec, Table, TableSpec

TABLE_NAMES = [name for specs in LAYERS.values() for name in specs]

# Maps each Spark application ID to the bronze URI of the warehouse that backs its SQL views.
_registered_tables: dict[str, str] = {}
_registration_lock = threading.Lock()


class Warehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.bronze = Log(
            spark, f"{path}/bronze", BRONZE, partial(self._repoint, LAYERS["bronze"])
        )
        self._application = spark.sparkContext.applicationId
        self._tables = {
            name: (Log if isinstance(spec, LogSpec) else Table)(
                spark, f"{path}/{layer}/{name}", spec, partial(self._repoint, [name])
            )
            for layer, specs in LAYERS.items()
            if layer != "bronze"
            for name, spec in specs.items()
        }

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table | Log:
        """Return a silver, gold or audit table by name."""
        return self._tables[name]

    def job_table(self, layer: str, name: str, spec: TableSpec) -> Table:
        """Return a job-specific table stored alongside the core tables."""
        return Table(self.spark, f"{self.path}/{layer}/{name}", spec)

    def job_log(self, layer: str, name: str, spec: LogSpec) -> Log:
        return Log(self.spark, f"{self.path}/{layer}/{name}", spec)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of any core table."""
        if name in LAYERS["bronze"]:
            return self.bronze.read().filter(col("raw_table") == name).drop("raw_table")
        return self[name].read()

    def set_up(self) -> None:
        """Create any missing tables, and register the tables and views in Spark SQL. This is idempotent.

        Every session in the application can then query ``global_temp.<name>``; this session can also use the
        unqualified name. Later writes refresh the affected views, which point to the most recently set up warehouse.
        """
        self.create_tables()
        if _registered_tables.get(self._application) != self.bronze.folder.uri:
            _registered_tables[self._application] = self.bronze.folder.uri
            self._repoint(TABLE_NAMES)
        register_session_aliases(self.spark, [*TABLE_NAMES, *VIEWS])

    def create_tables(self) -> None:
        for table in (self.bronze, *self._tables.values()):
            table.folder.create()

    def take_over(self, source_dfs: Mapping[str, DataFrame]) -> None:
        """Migrate tables from a legacy system, adding any missing derived columns.

        Tables that have already been written are skipped, so rerunning does not duplicate rows.
        """
        derived_cols = {
            "patients": {"attribute_hash": attribute_hash(PATIENTS.attributes)},
            "encounters": {"length_of_stay_days": length_of_stay()},
        }

        def migrate_table(name: str, df: DataFrame) -> None:
            missing_cols = {
                column: expr
                for column, expr in derived_cols.get(name, {}).items()
                if column not in df.columns
            }
            table = self[name]
            if isinstance(table, Log):
                if not table.is_written:
                    table.append(df)
            elif not table.current.number:
                table.replace(df.withColumns(missing_cols))

        run_concurrently(
            self.spark,
            [partial(migrate_table, name, df) for name, df in source_dfs.items()],
        )

    def row_counts(self) -> DataFrame:
        """Return the ``layer``, ``table_name`` and ``row_count`` of each core table."""
        count_dfs = [
            self.read(name).selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS table_name",
                "count(*) AS row_count",
            )
            for layer, specs in LAYERS.items()
            for name in specs
        ]
        return reduce(DataFrame.unionByName, count_dfs)

    def _repoint(self, table_names: Collection[str]) -> None:
        with _registration_lock:
            if _registered_tables.get(self._application) == self.bronze.folder.uri:
                register_global_views(
                    self.spark, {name: self.read(name) for name in table_names}
                )
