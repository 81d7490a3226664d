"""The command line: one subcommand per job. The exit status is 1 if a job's verdict is bad."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from storemart.catalogue import discover_queries
from storemart.dashboard.orders import EXPORT_TABLE, export_orders
from storemart.dashboard.panels import Selection, build_panels
from storemart.dashboard.quality_page import build_quality_page
from storemart.defaults import START_DATE
from storemart.history import snapshots
from storemart.incremental.lines import LineFeeds, refresh_lines
from storemart.incremental.merge import MergeWindow
from storemart.ingest.batches import upserted_tables
from storemart.ingest.outbox import Outbox
from storemart.ingest.polls import preview_batches
from storemart.ingest.seeds import (
    REJECTED_LINES,
    SKIPPED_FILES,
    load_seeds,
    seeded_tables,
    write_seeds,
)
from storemart.loadtest.generator import Shop, generate
from storemart.models.build import (
    BuildOptions,
    PublishedModels,
    build_models,
    summarise_build,
)
from storemart.models.graph import (
    LAYER_SELECTIONS,
    MODELS,
    Models,
    resolve_model_selection,
)
from storemart.plans import runs
from storemart.plans.documentation import write_catalog
from storemart.plans.schedule import Sources, execute_scheduled_run
from storemart.quality.freshness import check_freshness, is_stale
from storemart.quality.results import to_run_log
from storemart.quality.runner import CheckRun, read_check_results
from storemart.session import build_session
from storemart.sources.batch_files import read_batch_folder, stream_batch_folder
from storemart.sources.csv_files import read_csv_lines
from storemart.sources.tables import RawTables, read_table, stream_table
from storemart.streaming import batches, orders, polls
from storemart.streaming.runner import EVERY_FIVE_MINUTES, Schedule
from storemart.warehouse.layers import DEFAULT_SCHEMA, Warehouse
from storemart.warehouse.table import GRAINS

type Arguments = argparse.Namespace

_MAX_PREVIEW_ROWS = 200
_FILE_STREAMS = {
    "load": batches.load_batch_files,
    "validation": batches.validate_batch_files,
    "customer-history": batches.track_customers,
}
# Each stream over the order feed, with the static models that it joins.
_FEED_STREAMS = {
    "fact": (orders.maintain_order_fact, ["stg_order_items"]),
    "daily-revenue": (
        orders.maintain_daily_revenue,
        ["stg_order_items", "stg_products"],
    ),
    "intake": (orders.monitor_intake, []),
    "status-changes": (orders.track_status_changes, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    return 1 if args.job(spark, args) else 0


def _seed(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files as the four raw tables."""
    warehouse = _warehouse(spark, args)
    load_seeds(warehouse, read_csv_lines(spark, args.folder))
    _show(warehouse.table(REJECTED_LINES).read().groupBy("dataset", "outcome").count())
    _show(warehouse.table(SKIPPED_FILES).read())


def _run(spark: SparkSession, args: Arguments) -> None:
    """Build and publish the models."""
    warehouse = _warehouse(spark, args)
    models = build_models(
        warehouse, _raw(warehouse, args), args.as_of, _build_options(args)
    )
    _show(
        summarise_build(
            warehouse, models, resolve_model_selection(args.select or MODELS)
        )
    )


def _test(spark: SparkSession, args: Arguments) -> bool:
    """Run the data checks of the selected models, or all checks on sources and models."""
    warehouse = _warehouse(spark, args)
    return _report_check_run(
        runs.check_published(warehouse, _raw(warehouse, args), args.as_of, args.select)
    )


def _build(spark: SparkSession, args: Arguments) -> bool:
    """Seed, run and test in one go."""
    _seed(spark, args)
    _run(spark, args)
    return _test(spark, args)


def _scheduled_run(spark: SparkSession, args: Arguments) -> bool:
    """Refresh the warehouse from the feeds: freshness, snapshot, merge, rebuild and checks."""
    sources = Sources.in_folder(spark, args.data_dir)
    verdict = execute_scheduled_run(_warehouse(spark, args), sources, args.at)
    print(verdict)
    return verdict.stale or verdict.checks_failed


def _refresh_lines(spark: SparkSession, args: Arguments) -> None:
    """Restate the changed days of the incremental line fact and daily report."""
    feeds = (
        read_table(spark, args.data_dir, name)
        for name in ("order_feed", "order_item_feed")
    )
    products = Models.in_folder(spark, args.data_dir)["stg_products"]
    refresh_lines(_warehouse(spark, args), LineFeeds(*feeds, products), args.at)


def _docs(spark: SparkSession, args: Arguments) -> None:
    """Write the catalog of the published models and their columns."""
    warehouse = _warehouse(spark, args)
    models = PublishedModels(warehouse, _raw(warehouse, args), args.as_of)
    models.register()
    _write_or_preview(write_catalog(warehouse, models), args.output)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Add the present state of the customers to both histories."""
    warehouse = _warehouse(spark, args)
    extract = snapshots.build_customer_extract(
        _raw(warehouse, args).frames["raw_customers"], args.at
    )
    for snapshot in (snapshots.BY_SIGNUP_DATE, snapshots.BY_TRACKED_COLUMNS):
        snapshots.apply_extracts(warehouse, snapshot, extract, [args.at])


def _freshness(spark: SparkSession, args: Arguments) -> bool:
    """Check that new orders are still arriving."""
    warehouse = _warehouse(spark, args)
    report = check_freshness(
        warehouse, _raw(warehouse, args).frames["raw_orders"], args.at
    )
    _show(report.orderBy("region"))
    return is_stale(report)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Turn arriving API polls into JSON batches."""
    if args.dry_run:
        _write_or_preview(
            preview_batches(read_table(spark, args.data_dir, "api_fetches")),
            args.output,
        )
        return
    arriving = stream_table(spark, args.data_dir, "api_fetches")
    outbox = Outbox(spark, args.folder, args.file_per_batch)
    polls.ingest_polls(_warehouse(spark, args), arriving, outbox, _schedule(args))


def _load_batches(spark: SparkSession, args: Arguments) -> None:
    """Upsert JSON batches into the raw tables and rebuild the models."""
    warehouse = _warehouse(spark, args)
    files = read_batch_folder(spark, args.folder)
    _show(
        summarise_build(
            warehouse, runs.load_batches_and_build(warehouse, files, args.as_of)
        )
    )


def _watch_batches(spark: SparkSession, args: Arguments) -> None:
    """Run a stream over a folder in which JSON batch files land."""
    files = stream_batch_folder(spark, args.folder)
    _FILE_STREAMS[args.stream](_warehouse(spark, args), files, _schedule(args))


def _watch_orders(spark: SparkSession, args: Arguments) -> None:
    """Run a stream over the order feed."""
    job, joined = _FEED_STREAMS[args.stream]
    models = Models.in_folder(spark, args.data_dir, args.as_of)
    feed = stream_table(spark, args.data_dir, "order_feed")
    job(
        _warehouse(spark, args),
        feed,
        *(models[name] for name in joined),
        _schedule(args),
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the order-level CSV that feeds the dashboard."""
    warehouse = _warehouse(spark, args)
    export_orders(warehouse, Models.over(_raw(warehouse, args).frames, args.as_of))
    print(*warehouse.table(EXPORT_TABLE).locations())


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show the business panels, computed from the last export."""
    exported = _warehouse(spark, args).table(EXPORT_TABLE).read()
    _write_or_preview(
        build_panels(Selection(args.start, args.end, args.regions).apply(exported)),
        args.output,
    )


def _quality(spark: SparkSession, args: Arguments) -> None:
    """Show the data-quality page."""
    warehouse = _warehouse(spark, args)
    page = build_quality_page(
        _raw(warehouse, args).frames, to_run_log(read_check_results(warehouse))
    )
    for name, rows in vars(page).items():
        _write_or_preview(rows, args.output and f"{args.output}/{name}")


def _tables(spark: SparkSession, args: Arguments) -> None:
    """Register the stored tables in the catalog and list them."""
    for table in _warehouse(spark, args).stored_tables():
        table.register()
        for line in table.superseded() if args.superseded else [table.relation]:
            print(line)


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write an invented shop of any size as CSV files."""
    shop = Shop(args.customers, args.products, args.orders, args.seed)
    write_seeds(generate(spark, shop), args.folder)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_preview(discover_queries()[args.name](spark, args.data_dir), args.output)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.target, args.default_schema, args.grain
    )


def _raw(warehouse: Warehouse, args: Arguments) -> RawTables:
    stored = {"seeds": seeded_tables, "batches": upserted_tables}.get(args.source)
    return (
        stored(warehouse)
        if stored
        else RawTables.in_folder(warehouse.spark, args.source)
    )


def _build_options(args: Arguments) -> BuildOptions:
    window = MergeWindow(args.lookback_days, args.start_date)
    return BuildOptions(args.select or MODELS, args.full_refresh, window)


def _schedule(args: Arguments) -> Schedule:
    return Schedule(None if args.until_done else args.interval, args.count)


def _report_check_run(run: CheckRun) -> bool:
    _show(
        run.results.filter("status <> 'pass'").select("unique_id", "status", "message")
    )
    return run.failed


def _write_or_preview(rows: DataFrame, output: str | None) -> None:
    """Write all rows to `output`. Without one, print a preview that says if it is cut short."""
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_PREVIEW_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    day = date.fromisoformat
    warehouse, source, select, build, moment, schedule, data, folder, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(9)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--target", default="dev", help="dev and staging prefix their schemas"
    )
    warehouse.add_argument(
        "--default-schema", default=DEFAULT_SCHEMA, help="that prefix"
    )
    warehouse.add_argument(
        "--grain", choices=GRAINS, default="month", help="size of partitions"
    )
    warehouse.add_argument(
        "--as-of", type=day, default=now.date(), help="default: today"
    )
    source.add_argument(
        "--source", default="seeds", help="seeds, batches, or a data folder"
    )
    choices = [*LAYER_SELECTIONS, *MODELS]
    select.add_argument(
        "--select", nargs="+", choices=choices, metavar="LAYER_OR_MODEL"
    )
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild the order fact"
    )
    build.add_argument(
        "--lookback-days", type=int, default=0, help="merge this much further back"
    )
    build.add_argument(
        "--start-date", type=day, default=START_DATE, help="for an empty order fact"
    )
    moment.add_argument(
        "--at", type=datetime.fromisoformat, default=now, help="UTC; default: now"
    )
    schedule.add_argument(
        "--interval", type=int, default=EVERY_FIVE_MINUTES.interval_seconds
    )
    schedule.add_argument(
        "--count", type=int, help="stop after this many micro-batches"
    )
    schedule.add_argument(
        "--until-done", action="store_true", help="stop when no input is waiting"
    )
    data.add_argument("data_dir", help="folder with the input tables")
    folder.add_argument("folder", help="folder of the CSV or JSON files")
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="storemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        about = job.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=options
        )
        added.set_defaults(job=job)
        return added

    command(_seed, warehouse, folder)
    command(_run, warehouse, source, select, build)
    command(_test, warehouse, source, select)
    command(_build, warehouse, folder, select, build).set_defaults(source="seeds")
    command(_scheduled_run, warehouse, data, moment)
    command(_refresh_lines, warehouse, data, moment)
    command(_docs, warehouse, source, output)
    command(_snapshot, warehouse, source, moment)
    command(_freshness, warehouse, source, moment)
    ingest = command(_ingest, warehouse, data, folder, schedule, output)
    ingest.add_argument(
        "--dry-run", action="store_true", help="describe the batches, ingest none"
    )
    ingest.add_argument(
        "--file-per-batch", action="store_true", help="instead of one line each"
    )
    command(_load_batches, warehouse, folder)
    watch = command(_watch_batches, warehouse, folder, schedule)
    watch.add_argument("stream", choices=_FILE_STREAMS)
    command(_watch_orders, warehouse, data, schedule).add_argument(
        "stream", choices=_FEED_STREAMS
    )
    command(_export, warehouse, source)
    dashboard = command(_dashboard, warehouse, output)
    dashboard.add_argument("--start", type=day)
    dashboard.add_argument("--end", type=day)
    dashboard.add_argument("--regions", nargs="*")
    command(_quality, warehouse, source, output)
    tables = command(_tables, warehouse)
    tables.add_argument(
        "--superseded", action="store_true", help="list their unused folders"
    )
    sizes = command(_generate, folder)
    for name, default in vars(Shop()).items():
        sizes.add_argument(f"--{name}", type=int, default=default)
    query = command(_query, data, output)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    return parser
