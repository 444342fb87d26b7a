"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from payerlake import inputs
from payerlake.catalog import QUERIES
from payerlake.functions.dates import REPORTING_CALENDAR, Calendar
from payerlake.plans.daily_load import LoadFailed, LoadSettings, run_daily_load
from payerlake.plans.entities import ENTITY_NAMES
from payerlake.plans.export import DATABASE_URL_SETTING, export_gold, export_views
from payerlake.plans.quarantine import replay_quarantine
from payerlake.plans.release import release_to_silver
from payerlake.plans.schemas import LAYERS
from payerlake.plans.warehouse import Warehouse
from payerlake.reports.views import publish_views
from payerlake.session import build_session
from payerlake.sources.database import Database
from payerlake.sources.landing import DropFolder, LandingZone
from payerlake.streaming.ingest import ingest_landed_files

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Returns the exit code: 1 if a load was stopped by its data."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("payerlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadFailed as failure:
        log.error(
            "run %s stopped at the %s stage: %s", failure.run_id, failure.stage, failure
        )
        return 1
    return 0


def _set_up(options: argparse.Namespace) -> None:
    """Create the tables that are absent."""
    warehouse = _warehouse(options)
    warehouse.create_tables()
    if options.take_over:
        existing = {
            name: inputs.read_existing_table(warehouse.spark, options.take_over, name)
            for name in inputs.EXISTING_TABLE_SOURCES
        }
        warehouse.take_over(existing)


def _load(options: argparse.Namespace) -> None:
    """Load one batch date from landed files into gold."""
    warehouse = _warehouse(options)
    if options.landing_zone:
        landing = LandingZone(warehouse.spark, options.landing_zone)
    else:
        landing = DropFolder(warehouse.spark, options.drop_folder, ENTITY_NAMES)
    settings = LoadSettings(
        job_name=options.job_name,
        max_rejection_rate=options.max_rejection_rate,
        calendar=Calendar(*options.years),
        replace_corrected_files=options.replace_corrected,
        offer_views=False,
    )
    warehouse.create_tables()
    run_daily_load(warehouse, landing, options.batch_date, settings)


def _watch(options: argparse.Namespace) -> None:
    """Keep loading newly landed files into bronze."""
    warehouse = _warehouse(options)
    job = ingest_landed_files(
        warehouse, LandingZone(warehouse.spark, options.landing_zone)
    )
    job.trigger(processingTime=options.every).start().awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and views."""
    warehouse = _warehouse(options)
    warehouse.set_up()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _publish(options: argparse.Namespace) -> None:
    """Write a copy of every view for report tools."""
    warehouse = _warehouse(options)
    warehouse.set_up()
    publish_views(warehouse.spark, f"{warehouse.path}/published")


def _export(options: argparse.Namespace) -> None:
    """Upsert the gold tables into the report database."""
    warehouse = _warehouse(options)
    database = Database(warehouse.spark, warehouse.spark.conf.get(DATABASE_URL_SETTING))
    (export_views if options.views else export_gold)(warehouse, database).show(
        truncate=False
    )


def _replay_quarantine(options: argparse.Namespace) -> None:
    """Repair quarantined records and release those that then pass."""
    replay_quarantine(_warehouse(options), options.batch_date).groupBy(
        "entity", "outcome"
    ).count().show()


def _release_quarantine(options: argparse.Namespace) -> None:
    """Merge the quarantined records that pass after repair into silver."""
    release_to_silver(_warehouse(options), options.batch_date).show()


def _old_versions(options: argparse.Namespace) -> None:
    """List the folders of table versions that are no longer current."""
    warehouse = _warehouse(options)
    for name in (*LAYERS["silver"], *LAYERS["gold"], "runs"):
        for folder in warehouse[name].superseded_folders():
            print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:33}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in QUERIES.items()
        )
    )


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    in_warehouse, on_date, with_result = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    in_warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    today = datetime.now(UTC).date()
    on_date.add_argument(
        "--batch-date", type=date.fromisoformat, default=today, help="default: today"
    )
    with_result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    with_result.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        return own

    add(_set_up, in_warehouse).add_argument(
        "--take-over", metavar="DATA", help="copy in a data folder's tables"
    )

    load = add(_load, in_warehouse, on_date)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--drop-folder",
        help="a folder with patients.csv, claims.csv and encounters.csv",
    )
    source.add_argument(
        "--landing-zone",
        help="a folder with any number of files, announced by manifests",
    )
    load.add_argument("--job-name", default=LoadSettings.job_name)
    load.add_argument(
        "--max-rejection-rate", type=float, default=LoadSettings.max_rejection_rate
    )
    years = REPORTING_CALENDAR.first_year, REPORTING_CALENDAR.last_year
    load.add_argument(
        "--years",
        type=int,
        nargs=2,
        default=years,
        metavar=("FIRST", "LAST"),
        help="the calendar",
    )
    load.add_argument(
        "--replace-corrected",
        action="store_true",
        help="let a resent file replace the earlier one",
    )

    watch = add(_watch, in_warehouse)
    watch.add_argument("--landing-zone", required=True)
    watch.add_argument("--every", default="1 minute")

    add(_sql, in_warehouse, with_result).add_argument("statement")
    add(_publish, in_warehouse)
    add(_export, in_warehouse).add_argument(
        "--views", action="store_true", help="export the eleven views instead"
    )
    add(_replay_quarantine, in_warehouse, on_date)
    add(_release_quarantine, in_warehouse, on_date)
    add(_old_versions, in_warehouse)

    query = add(_query, with_result)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="the data folder")
    add(_list)
    return parser
