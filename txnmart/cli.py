"""Set up, fill, load and inspect a warehouse from the command line."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txnmart.analytics import jobs as analytics_jobs
from txnmart.defaults import FEED, SEED
from txnmart.functions.text import parse_run_id
from txnmart.functions.times import audit_time
from txnmart.operators.frames import union_all
from txnmart.plans import drills
from txnmart.plans import jobs as load_jobs
from txnmart.plans.extract import ARRIVAL_TIME, EVENT_TIME
from txnmart.plans.landing import land_from_database
from txnmart.plans.load import FULL, INCREMENTAL, Loader, quarantine_limit
from txnmart.plans.release import release_quarantine
from txnmart.plans.run_records import Run
from txnmart.plans.undo import undo_run
from txnmart.quality import jobs as quality_jobs
from txnmart.reports import jobs as report_jobs
from txnmart.reports.quality import SAMPLE_SIZE, build_quality_page
from txnmart.schemas import ALL_TABLES, RAW_TABLES, RAW_TRANSACTIONS, PERSISTENT_TABLES
from txnmart.session import build_session
from txnmart.sources import jobs as source_jobs
from txnmart.sources.database import Database
from txnmart.sources.tables import ExportFolder, read_stream
from txnmart.sources.warehouse import Warehouse
from txnmart.streaming import jobs as stream_jobs
from txnmart.streaming.transactions import start_streaming_load
from txnmart.synthetic import jobs as synthetic_jobs
from txnmart.synthetic.faults import FAULT_RATES, NAME_NOISE_RATE
from txnmart.synthetic.generators import DAYS_PER_MONTH, Generator, Sizes

Options = argparse.Namespace

_TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}
_JOB_MODULES = (
    source_jobs,
    load_jobs,
    drills,
    quality_jobs,
    report_jobs,
    stream_jobs,
    synthetic_jobs,
    analytics_jobs,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules, by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def setup(spark: SparkSession, options: Options) -> None:
    """Create the warehouse's tables, taking over existing data from a folder of exports or a JDBC URL."""
    warehouse = Warehouse(spark, options.warehouse)
    if not options.source:
        warehouse.setup()
    elif options.source.startswith("jdbc:"):
        warehouse.setup(Database(spark, options.source), ALL_TABLES)
    else:
        warehouse.setup(ExportFolder(spark, options.source), PERSISTENT_TABLES)


def land(spark: SparkSession, options: Options) -> None:
    """Append to the raw layer the raw tables in a folder of exports, or what is new to a feed at a JDBC URL."""
    warehouse = _open_existing_warehouse(spark, options)
    if options.source.startswith("jdbc:"):
        if options.reset or options.token:
            raise SystemExit("--reset and --token apply only to folders")
        land_from_database(warehouse, Database(spark, options.source), options.feed)
        return
    exports = ExportFolder(spark, options.source)
    arrival = {spec: exports.read(spec) for spec in RAW_TABLES if exports.has(spec)}
    if not arrival:
        raise SystemExit(f"{options.source} holds no raw table")
    warehouse.land(arrival, options.reset, options.token)


def generate(spark: SparkSession, options: Options) -> None:
    """Append an invented delivery, faults included, to the raw layer."""
    warehouse = _open_existing_warehouse(spark, options)
    generator = Generator(spark, options.seed)
    start = options.start or generator.arrival - timedelta(
        days=options.months * DAYS_PER_MONTH
    )
    sizes = Sizes(
        options.transactions, options.customers, options.accounts, options.merchants
    )
    rates = {fault: getattr(options, f"{fault}_rate") for fault in FAULT_RATES}
    delivery = generator.raw_layer(
        start,
        options.months,
        sizes,
        rates,
        options.name_noise_rate,
        options.first_number,
    )
    warehouse.land(delivery, options.reset)
    print(f"Landed delivery {generator.delivery_id}")


def load(spark: SparkSession, options: Options) -> None:
    """Run one load from the raw layer into the mart."""
    _print_run(
        _create_loader(spark, options, options.cursor).run(
            options.mode, options.run_id, options.reset_state
        )
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Load the Parquet files of raw transactions that arrive in a folder, each micro-batch as one run."""
    raw = read_stream(spark, RAW_TRANSACTIONS, options.inbox)
    start_streaming_load(
        raw, _create_loader(spark, options), options.checkpoint, options.interval
    ).awaitTermination()


def purge(spark: SparkSession, options: Options) -> None:
    """Delete the staging rows, rule results, quarantine and facts of one run."""
    _open_existing_warehouse(spark, options).purge_run(options.run_id)


def undo(spark: SparkSession, options: Options) -> None:
    """Remove all that one run wrote, and bring back the facts that it overwrote."""
    _print_run(undo_run(_open_existing_warehouse(spark, options), options.run_id))


def release(spark: SparkSession, options: Options) -> None:
    """Load the quarantined rows that pass the rules now, unless a later run has their key."""
    _print_run(
        release_quarantine(_open_existing_warehouse(spark, options), options.as_of)
    )


def quality(spark: SparkSession, options: Options) -> None:
    """Show the rule results and quarantine of a run; by default of the largest recent success."""
    page = build_quality_page(
        _open_existing_warehouse(spark, options), options.run_id, options.rows
    )
    for title, rows in vars(page).items():
        if not rows.isEmpty():
            print(title.capitalize())
            rows.show(max(options.rows, SAMPLE_SIZE), truncate=40)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a table into files of even size, ordered by its key or time."""
    _open_existing_warehouse(spark, options).table(
        _TABLES_BY_NAME[options.table]
    ).compact()


def unused(spark: SparkSession, options: Options) -> None:
    """List the data files that no table uses any more."""
    warehouse = _open_existing_warehouse(spark, options)
    _write_or_show(
        union_all(warehouse.table(spec).unused_files() for spec in ALL_TABLES), options
    )


def job(spark: SparkSession, options: Options) -> None:
    """Run a ready-made job on a warehouse or a folder of exports, which it leaves unchanged."""
    chosen = discover_jobs()[options.name]
    arguments = dict(options.set)
    accepted = list(inspect.signature(chosen).parameters)[2:]
    if unknown := arguments.keys() - accepted:
        raise SystemExit(
            f"{options.name} has no option {', '.join(unknown)}; it takes {', '.join(accepted) or 'none'}"
        )
    if "as_of" in accepted:
        arguments.setdefault("as_of", audit_time(options.as_of))
    _write_or_show(chosen(spark, options.tables, **arguments), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Options], None], target: str = "warehouse"
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument(target, help="a path or URI")
        return sub

    command(setup).add_argument("--source")
    command(compact).add_argument(
        "table", choices=_TABLES_BY_NAME, metavar="table", help="one of: %(choices)s"
    )
    for sub in (command(purge), command(undo)):
        sub.add_argument("run_id", type=parse_run_id)

    landing = command(land)
    generating = command(generate)
    landing.add_argument("source")
    landing.add_argument(
        "--feed", default=FEED, help="the feed past whose watermark a database is read"
    )
    landing.add_argument(
        "--token", help="a name for this arrival, which makes it safe to retry"
    )
    for table, size in asdict(Sizes()).items():
        generating.add_argument(f"--{table}", type=int, default=size)
    for fault, rate in {**FAULT_RATES, "name-noise": NAME_NOISE_RATE}.items():
        generating.add_argument(f"--{fault}-rate", type=float, default=rate)
    generating.add_argument(
        "--start", type=_instant, help="by default, the period ends now"
    )
    generating.add_argument("--months", type=int, default=12)
    generating.add_argument(
        "--first-number",
        type=int,
        default=1,
        help="the number in the first transaction id",
    )
    generating.add_argument("--seed", type=int, default=SEED)
    for sub in (landing, generating):
        sub.add_argument(
            "--reset", action="store_true", help="empty the raw layer first"
        )

    loading = command(load)
    streaming = command(stream)
    loading.add_argument("--mode", choices=[INCREMENTAL, FULL], default=INCREMENTAL)
    loading.add_argument(
        "--cursor", choices=[EVENT_TIME, ARRIVAL_TIME], default=EVENT_TIME
    )
    loading.add_argument(
        "--run-id", type=parse_run_id, help="restart or replay this run"
    )
    loading.add_argument(
        "--reset-state", action="store_true", help="forget the feed's watermark first"
    )
    streaming.add_argument("inbox")
    streaming.add_argument("checkpoint")
    streaming.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop after catching up"
    )
    for sub in (loading, streaming):
        sub.add_argument("--feed", default=FEED)
        sub.add_argument(
            "--max-quarantine-share",
            type=float,
            default=1.0,
            help="fail a batch with more bad rows",
        )

    page = command(quality)
    listing = command(unused)
    running = command(job, target="tables")
    page.add_argument("--run-id", type=parse_run_id)
    running.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="one of: %(choices)s"
    )
    running.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as limit=50",
    )
    for sub in (loading, streaming, running, command(release)):
        sub.add_argument(
            "--as-of",
            type=_instant,
            help="the instant that counts as now; by default the clock",
        )
    for sub in (page, listing, running):
        sub.add_argument(
            "--rows", type=int, default=SAMPLE_SIZE, help="how many rows to show"
        )
    for sub in (listing, running):
        sub.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options.action(build_session(f"txnmart {options.action.__name__}"), options)


def _instant(text: str) -> datetime:
    """An ISO 8601 date or time, in UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _option(text: str) -> tuple[str, object]:
    """A name and its value: JSON or else plain text, in which any text of the form 2026-01-31... is an instant."""

    def typed(value: object) -> object:
        if isinstance(value, dict):
            return {name: typed(each) for name, each in value.items()}
        if isinstance(value, list):
            return list(map(typed, value))
        return _instant(value) if re.match(r"\d{4}-\d\d-\d\d", str(value)) else value

    name, value = text.split("=", 1)
    with suppress(json.JSONDecodeError):
        value = json.loads(value)
    return name, typed(value)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists():
        raise SystemExit(
            f"There is no warehouse at {options.warehouse}; create one with 'setup'"
        )
    return warehouse


def _create_loader(
    spark: SparkSession, options: Options, cursor: str = EVENT_TIME
) -> Loader:
    approve = quarantine_limit(options.max_quarantine_share)
    return Loader(
        _open_existing_warehouse(spark, options),
        options.feed,
        cursor,
        options.as_of,
        approve=approve,
    )


def _print_run(run: Run) -> None:
    for name, value in asdict(run).items():
        print(f"{name}: {value}")


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
