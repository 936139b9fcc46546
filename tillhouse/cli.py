"""The command line: one sub-command per job, for a scheduler or ``spark-submit`` to call."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import categories
from tillhouse.cleaning.rejects import RejectRules
from tillhouse.functions.dates import utc_now
from tillhouse.operators.upsert import OnConflict
from tillhouse.plans.corrections import load_corrections
from tillhouse.plans.daily import TASKS, DailyRun, TaskOrderError
from tillhouse.plans.load import ParquetWarehouse, Warehouse
from tillhouse.profiling.exports import build_all_profiles
from tillhouse.quality.columns import enforce_columns
from tillhouse.quality.errors import DataError
from tillhouse.queries import discover_queries
from tillhouse.reports.business import publish_all
from tillhouse.session import LOCAL_SETTINGS, build_session
from tillhouse.sources import exports
from tillhouse.sources.exports import DAILY_LAYOUT, HISTORY_LAYOUT, Export
from tillhouse.sources.files import generate_unique_name
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.jdbc import Database
from tillhouse.sources.store import TableStore
from tillhouse.streaming import ingest, monitors
from tillhouse.streaming.sink import Sink
from tillhouse.tables import CATALOG_FEED, PRODUCTS, STAGED_LINES, WAREHOUSE_TABLES
from tillhouse.warehouse import upkeep, views
from tillhouse.warehouse.changes import diff_facts
from tillhouse.warehouse.external import ExternalWarehouse
from tillhouse.warehouse.setup import bootstrap

log = logging.getLogger(__name__)

# The exit status when the data stopped a load, which a scheduler shouldn't retry.
EXIT_REJECTED = 3

# Database credentials come from the environment, to keep them out of process lists.
CREDENTIAL_ENV_VARS = {"user": "TILLHOUSE_DB_USER", "password": "TILLHOUSE_DB_PASSWORD"}

Command = Callable[[SparkSession, Namespace], None]


def init(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse's missing tables, its views and its guest customer."""
    if options.warehouse:
        warehouse = TableStore(spark, options.warehouse)
        bootstrap(
            warehouse, wide_counts=options.wide_counts, view_prefix=options.view_prefix
        )
    else:
        _open_external_warehouse(spark, options.database).create(
            wide_counts=options.wide_counts
        )


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from existing NAME.parquet tables, which are checked but never changed."""
    warehouse = TableStore(spark, options.warehouse)
    data = DataFolder(spark, options.data)
    if warehouse.version:
        raise SystemExit(f"There already is a warehouse at {options.warehouse}")
    if not options.unchecked:
        enforce_columns({table.name: data.read(table) for table in WAREHOUSE_TABLES})
    for table in WAREHOUSE_TABLES:
        warehouse.adopt(table, data.path(table.name))
        log.info("%s: ids go on after %d", table.name, warehouse.last_id(table))
    warehouse.publish()


def run(spark: SparkSession, options: Namespace) -> None:
    """Extract, transform, check and load the exports, and print the counts as JSON."""
    if options.warehouse:
        _open_existing_store(spark, options.warehouse)
    job = DailyRun(
        spark,
        _build_exports(options),
        options.staging,
        _open_target_warehouse(spark, options, options.keep_categories),
        options.rules,
        options.run_id or generate_unique_name(),
        options.retries,
        options.retry_seconds,
    )
    print(json.dumps(job.start_task(options.task) if options.task else job.start()))


def correct(spark: SparkSession, options: Namespace) -> None:
    """Load a batch of late lines and corrections."""
    batch = spark.read.schema(STAGED_LINES.schema).parquet(options.batch)
    staging = TableStore(spark, options.staging)
    warehouse = _open_existing_store(spark, options.warehouse)
    load_corrections(staging, warehouse, batch, options.on_conflict)


def changes(spark: SparkSession, options: Namespace) -> None:
    """List the facts that have changed since an earlier version of the warehouse."""
    current = _open_existing_store(spark, options.warehouse)
    log.info("The warehouse is at version %d", current.version)
    _write_or_show(
        diff_facts(TableStore(spark, current.root, options.since), current), options
    )


def sales(spark: SparkSession, options: Namespace) -> None:
    """List the sales detail of a span of days or times, reading only its months."""
    period = views.Period(options.start, options.end)
    parts = views.read_star_schema_for_periods(
        _open_existing_store(spark, options.warehouse), [period]
    )
    _write_or_show(views.build_sales_detail(*parts), options)


def profile(spark: SparkSession, options: Namespace) -> None:
    """Show what is in the exports, before any rule is applied."""
    chosen = _build_exports(options)
    sources = [export.layout.source for export in chosen]
    for heading, figures in build_all_profiles(
        exports.read_exports(spark, chosen)
    ).items():
        print(heading)
        rows = figures.where(figures["fuente"].isin(sources))
        rows.show(options.rows, truncate=False, vertical=len(rows.columns) > 10)


def reports(spark: SparkSession, options: Namespace) -> None:
    """Publish the nine business reports as tables."""
    publish_all(
        _open_existing_store(spark, options.warehouse),
        TableStore(spark, options.output),
    )


def apply_feed(spark: SparkSession, options: Namespace) -> None:
    """Update the products' categories and active flags from the catalogue's change feed."""
    warehouse = _open_existing_store(spark, options.warehouse)
    feed = spark.read.schema(CATALOG_FEED.schema).parquet(options.feed)
    categories.apply_feed(warehouse, feed, utc_now())
    warehouse.publish()


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Merge small files, and print the folders that are no longer read."""
    store = _open_existing_store(spark, options.tables)
    if options.retire_superseded:
        log.info("%d superseded facts retired", upkeep.retire_superseded(store).count())
    for table in store.tables:
        log.info("%s: %d rows rewritten", table.name, store.compact(table))
    store.publish()
    for table in store.tables:
        for folder in store.unused_folders(table):
            print(folder)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the files that arrive in a folder."""
    sink = Sink(options.output, options.interval)
    arriving = (
        None
        if options.job == "csv-drop"
        else ingest.stream_deliveries(spark, options.input)
    )
    match options.job:
        case "csv-drop":
            stream = ingest.stage_dropped_files(spark, options.input, sink)
        case "new-lines":
            history = exports.typed(
                exports.read_exports(spark, _build_exports(options))
            )
            stream = ingest.pass_on_new_lines(arriving, history, sink)
        case "warehouse":
            stream = ingest.keep_warehouse_current(arriving, sink)
        case "file-quality":
            stream = monitors.watch_file_quality(arriving, sink)
        case "category-revenue":
            products = _open_existing_store(spark, options.warehouse).read(PRODUCTS)
            stream = monitors.keep_category_revenue(arriving, products, sink)
        case "return-alerts":
            stream = monitors.keep_return_windows(arriving, sink)
    stream.awaitTermination()


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over a warehouse and its views, or over any other published tables."""
    views.register_temp_views(_open_existing_store(spark, options.tables))
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query. It never changes its input."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _open_existing_store(spark: SparkSession, root: str) -> TableStore:
    """A mistyped location would otherwise pass for an empty warehouse."""
    store = TableStore(spark, root)
    if not store.version:
        raise SystemExit(f"Nothing has been published at {root}")
    return store


def _open_target_warehouse(
    spark: SparkSession, options: Namespace, keep_categories: bool = False
) -> Warehouse:
    if options.warehouse:
        return ParquetWarehouse(spark, options.warehouse, keep_categories)
    return _open_external_warehouse(spark, options.database, keep_categories)


def _open_external_warehouse(
    spark: SparkSession, url: str, keep_categories: bool = False
) -> ExternalWarehouse:
    given = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return ExternalWarehouse(Database(spark, url, given), keep_categories)


def _day_or_time(text: str) -> date:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _build_exports(options: Namespace) -> tuple[Export, ...]:
    if not options.daily and not options.history:
        raise SystemExit("Name at least one export, with --daily or --history")
    return tuple(
        Export(layout, tuple(paths), options.format)
        for layout, paths in (
            (DAILY_LAYOUT, options.daily),
            (HISTORY_LAYOUT, options.history),
        )
        if paths
    )


def _add_path_args(parser: ArgumentParser, **meanings: str) -> None:
    for name, meaning in meanings.items():
        parser.add_argument(f"--{name}", required=True, metavar="PATH", help=meaning)


def _add_target_args(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--warehouse", metavar="PATH", help="a warehouse of Parquet tables"
    )
    target.add_argument(
        "--database", metavar="JDBC_URL", help="a warehouse in a database"
    )


def _add_export_args(parser: ArgumentParser) -> None:
    parser.add_argument("--daily", nargs="+", metavar="PATH", help="the daily export")
    parser.add_argument(
        "--history", nargs="+", metavar="PATH", help="the history exports"
    )
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")


def _add_run_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        type=RejectRules,
        choices=list(RejectRules),
        default=DailyRun.rules,
        help="reject unpriced sales only, or every line that would stop the load",
    )
    parser.add_argument(
        "--keep-categories",
        action="store_true",
        help="don't reset categories and active flags",
    )
    parser.add_argument("--run-id", help="give the same id again to resume a run")
    parser.add_argument("--task", choices=TASKS, help="start only this task of the run")
    parser.add_argument("--retries", type=int, default=DailyRun.retries)
    parser.add_argument("--retry-seconds", type=float, default=DailyRun.retry_seconds)


def _add_output_args(parser: ArgumentParser, writable: bool = True) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    if writable:
        parser.add_argument(
            "--output", metavar="PATH", help="write all rows here, as Parquet"
        )


def _add_watch_jobs(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, stream: Callable) -> ArgumentParser:
        added = jobs.add_parser(name, help=_get_help_summary(stream))
        _add_path_args(
            added, input="the folder to watch", output="where the tables are kept"
        )
        added.add_argument(
            "--interval", help='such as "5 minutes"; otherwise catch up and end'
        )
        return added

    job("csv-drop", ingest.stage_dropped_files)
    job("warehouse", ingest.keep_warehouse_current)
    job("file-quality", monitors.watch_file_quality)
    job("return-alerts", monitors.keep_return_windows)
    _add_export_args(job("new-lines", ingest.pass_on_new_lines))
    by_category = job("category-revenue", monitors.keep_category_revenue)
    _add_path_args(by_category, warehouse="the warehouse that knows the categories")


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="size Spark for this one machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Command, **locations: str) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__.replace("_", "-"), help=_get_help_summary(function)
        )
        added.set_defaults(command=function)
        _add_path_args(added, **locations)
        return added

    creating = command(init)
    _add_target_args(creating)
    creating.add_argument(
        "--wide-counts", action="store_true", help="64-bit counts in the audit"
    )
    creating.add_argument(
        "--view-prefix", default="", help='before the views\' names, as in "shop."'
    )
    adopting = command(
        adopt, data="the folder of existing tables", warehouse="the new warehouse"
    )
    adopting.add_argument(
        "--unchecked",
        action="store_true",
        help="take them even with nulls or overlong texts",
    )

    running = command(run, staging="where the tasks keep their tables")
    _add_target_args(running)
    _add_export_args(running)
    _add_run_args(running)

    correcting = command(
        correct,
        batch="staged lines",
        staging="takes the quarantine",
        warehouse="the warehouse",
    )
    correcting.add_argument(
        "--on-conflict",
        type=OnConflict,
        choices=list(OnConflict),
        default=OnConflict.UPDATE,
    )

    comparing = command(changes, warehouse="the warehouse to read")
    comparing.add_argument("--since", type=int, required=True, metavar="VERSION")
    _add_output_args(comparing)

    listing = command(sales, warehouse="the warehouse to read")
    listing.add_argument(
        "--start", type=_day_or_time, required=True, help="a day or a UTC time"
    )
    listing.add_argument(
        "--end", type=_day_or_time, required=True, help="the first one left out"
    )
    _add_output_args(listing)

    profiling = command(profile)
    _add_export_args(profiling)
    _add_output_args(profiling, writable=False)

    command(
        reports, warehouse="the warehouse to read", output="where the reports are kept"
    )
    command(
        apply_feed, warehouse="the warehouse to change", feed="the feed, as Parquet"
    )
    command(tidy, tables="a warehouse, or the output of a stream").add_argument(
        "--retire-superseded",
        action="store_true",
        help="drop daily facts that the history repeats",
    )
    _add_watch_jobs(command(watch))

    asking = command(sql, tables="a warehouse, or the output of another command")
    asking.add_argument("statement")
    _add_output_args(asking)

    names = command(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in discover_queries().items():
        named = names.add_parser(name, help=_get_help_summary(function))
        _add_path_args(named, data="a folder of NAME.parquet tables, or a warehouse")
        _add_output_args(named)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(
            build_session(LOCAL_SETTINGS if options.local else None), options
        )
    except DataError as refusal:
        log.error("The load was refused at stage '%s': %s", refusal.stage, refusal)
        return EXIT_REJECTED
    except TaskOrderError as early:
        raise SystemExit(str(early)) from early
    return 0
