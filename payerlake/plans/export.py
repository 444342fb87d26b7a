"""Export the gold star schema to the SQL database used by reporting tools."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from hashlib import sha256
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from payerlake.plans.schemas import LAYERS
from payerlake.plans.warehouse import Warehouse
from payerlake.reports.views import VIEWS
from payerlake.runtime import run_concurrently, scratch_folder
from payerlake.sources.database import Database

DATABASE_URL_SETTING = "spark.payerlake.database.url"


def report_database(spark: SparkSession) -> Database:
    """Return the session's configured database. In local mode, default to an embedded one in scratch space."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Database(spark, url)
    if spark.conf.get("spark.master").split("[")[0] != "local":
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a JDBC URL that all executors can reach"
        )
    return Database.embedded(spark, urlsplit(scratch_folder(spark, "database")).path)


def export_gold(warehouse: Warehouse, database: Database) -> DataFrame:
    """Upsert gold rows changed since the last export to this database, or all rows if the target table is missing.

    Returns ``rows_written`` and the resulting ``row_count`` for each of the four tables.
    """

    def upsert_changes(name: str) -> int:
        spec = warehouse[name].spec
        gold_df = warehouse.read(name)
        snapshot_table = warehouse.job_table(
            "exports", f"{sha256(database.url.encode()).hexdigest()[:16]}/{name}", spec
        )
        previous_df = (
            snapshot_table.read() if database.has(name) else spec.empty(warehouse.spark)
        )
        joined_df = gold_df.join(
            previous_df.select(*spec.key, struct("*").alias("sent")),
            list(spec.key),
            "left",
        )
        changed_df = joined_df.filter(
            ~struct(*gold_df.columns).eqNullSafe(col("sent"))
        ).select(*gold_df.columns)
        rows_written = database.upsert(changed_df, name, spec.key)
        snapshot_table.replace(gold_df)
        return rows_written

    return _export(database, LAYERS["gold"], upsert_changes)


def export_views(warehouse: Warehouse, database: Database) -> DataFrame:
    """Fully refresh one table per business and health view, so reporting tools need not query the fact tables."""

    def refresh_table(name: str) -> int:
        view = VIEWS[name]
        return database.replace(view.define(*map(warehouse.read, view.tables)), name)

    return _export(database, VIEWS, refresh_table)


def _export(
    database: Database, table_names: Iterable[str], write_table: Callable[[str], int]
) -> DataFrame:
    def export_table(name: str) -> DataFrame:
        rows_written = write_table(name)
        return database.query(f'SELECT COUNT(*) AS "total" FROM {name}').selectExpr(
            f"'{name}' AS table_name",
            f"{rows_written}L AS rows_written",
            "bigint(total) AS row_count",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            database.spark, [partial(export_table, name) for name in table_names]
        ),
    )
