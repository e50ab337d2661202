"""The command line: ``python -m cabpulse <command>``. Times are ISO 8601, and UTC unless they name a zone."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from cabpulse import schemas
from cabpulse.catalog import QueryFunction, get_all_queries
from cabpulse.plans import corrections, landing, loads, startup
from cabpulse.plans.registers import refresh_registers
from cabpulse.plans.state import prune_state
from cabpulse.plans.warehouse import SLOTS_PER_COMMIT, Warehouse
from cabpulse.session import build_session
from cabpulse.slots import slot_range, utc
from cabpulse.sources import service
from cabpulse.sources.database import FleetDatabase
from cabpulse.sources.feed import publish_to_feed, read_feed
from cabpulse.sources.registry import ENDPOINTS
from cabpulse.sources.store import Store
from cabpulse.streaming.loads import start_dump_loads

API_KEY_ENV_VAR = "CABPULSE_API_KEY"
PASSWORD_ENV_VAR = "CABPULSE_DB_PASSWORD"

_LOCATION_HELP = {
    "data_dir": "folder with the input tables, each named <table>.parquet",
    "dumps": "landing root, or Parquet table of fetched pages",
    "feed": "Parquet folder that receives whole slots of fetched pages",
    "landing": "root of the landing zone",
    "service": "base URL of the dump service, or path of a mirror of it",
    "store": "root of the tables",
    "url": "JDBC URL of a PostgreSQL or Derby database",
    "warehouse": "root of the warehouse",
}


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    chosen = get_all_queries()[args.name]
    result = chosen(spark, args.data_dir, **parse_query_arguments(chosen, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the service has for each slot of a range, without landing it."""
    report = landing.scan_slots(
        spark, create_dump_service(args.service), args.first, args.last
    )
    report.orderBy("slot").show(len(slot_range(args.first, args.last)), truncate=False)


def fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch and land the position dumps of a slot range. The API key is taken from CABPULSE_API_KEY."""
    source = create_dump_service(args.service)
    requested = slot_range(args.first, args.last or args.first)
    pages = service.fetch_positions(spark, source, requested)
    zone = landing.Landing(spark, args.landing)
    landed = zone.land_positions(pages)
    print_slot_outcomes(landed=landed, missing=sorted(set(requested) - set(landed)))
    if args.feed:
        publish_to_feed(pages, args.feed)
    if args.registers:
        zone.land_registry(service.fetch_registry(spark, source, ENDPOINTS))


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort position dumps into accepted reports and a quarantine."""
    dumps = landing.read_position_dumps(spark, args.dumps)
    landing.validate_dumps(dumps, Store(spark, args.store), args.strict).groupBy(
        "reason"
    ).count().show()


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing state and fact tables."""
    Warehouse(spark, args.warehouse).adopt(args.state, args.facts)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one slot, by default the newest, into the warehouse."""
    if args.slot is None:
        loaded = loads.load_latest_slot(spark, args.dumps, args.warehouse)
    else:
        loaded = (
            args.slot
            if loads.load_slot(spark, args.slot, args.dumps, args.warehouse)
            else None
        )
    print(f"loaded: {loaded.isoformat()}" if loaded else "nothing to load")


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a range of slots, skipping those that are finished."""
    report = loads.backfill(
        spark, args.first, args.last, args.dumps, args.warehouse, args.slots_per_commit
    )
    print_slot_outcomes(**vars(report))


def start(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse without state: seed it from the earliest dump and load all later ones."""
    print_slot_outcomes(
        **vars(
            startup.initialize_warehouse(
                spark, args.dumps, args.warehouse, args.prefix_length
            )
        )
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch and land the registers and one slot's positions, then roll that slot up without state."""
    source = create_dump_service(args.service)
    positions = service.fetch_positions(spark, source, [args.slot])
    if positions.isEmpty():
        raise service.MissingDumpError(f"The service has no dump for slot {args.slot}.")
    registers = service.fetch_registry(spark, source, ENDPOINTS)
    loads.extract_and_load(registers, positions, args.landing, args.warehouse).orderBy(
        "target"
    ).show()


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw dumps into a database, skipping finished slots. The password is taken from CABPULSE_DB_PASSWORD."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = FleetDatabase(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )
    report = loads.load_dumps_into_database(
        args.dumps, database, args.first, args.last, args.slots_per_commit
    )
    print_slot_outcomes(**vars(report))


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the warehouse after pages of finished slots were fetched again."""
    dumps = landing.read_position_dumps(spark, args.dumps)
    print_slot_outcomes(
        restated=corrections.restate_warehouse(Warehouse(spark, args.warehouse), dumps)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load position dumps into the warehouse as they arrive in a feed."""
    dumps = read_feed(spark, args.feed, schemas.POSITION_DUMPS_SCHEMA)
    start_dump_loads(dumps, args.warehouse, args.interval).awaitTermination()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored taxi, vehicle and permit registers from their dumps."""
    refresh_registers(
        landing.read_registry_dumps(spark, args.dumps), Store(spark, args.store)
    )


def prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut the warehouse's state back to one row per taxi."""
    prune_state(Warehouse(spark, args.warehouse))


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and commit files under a root that are no longer in force."""
    for location in Store(spark, args.store).superseded():
        print(location)


def create_dump_service(base: str) -> service.DumpService:
    """The service at a base location, with the API key from the environment if there is one."""
    key = os.environ.get(API_KEY_ENV_VAR)
    return service.DumpService(base, {service.API_KEY_HEADER: key} if key else {})


def get_query_options(chosen: QueryFunction) -> dict[str, object]:
    """The parameters that a query has beyond the session and the data folder, with their defaults."""
    return {
        name: option.default
        for name, option in list(inspect.signature(chosen).parameters.items())[2:]
    }


def parse_query_arguments(
    chosen: QueryFunction, assignments: Sequence[str]
) -> dict[str, object]:
    """Read ``name=value`` assignments, each value in the type of the parameter's default."""
    defaults = get_query_options(chosen)
    given = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := sorted(given.keys() - defaults.keys()):
        raise ValueError(
            f"{chosen.__name__} has the parameters {sorted(defaults)}, but not {unknown}."
        )
    return {name: type(defaults[name])(value) for name, value in given.items()}


def slot(text: str) -> datetime:
    """Read the label of a slot from the command line."""
    if not slot_range(text, text):
        raise argparse.ArgumentTypeError(
            f"{text} is not a whole multiple of ten minutes"
        )
    return utc(text)


def print_slot_outcomes(**outcomes: Sequence[datetime]) -> None:
    """Print one line of slots for each outcome."""
    for outcome, slots in outcomes.items():
        print(f"{outcome}:", *map(datetime.isoformat, slots))


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their arguments."""
    parser = argparse.ArgumentParser(
        prog="cabpulse", description="Taxi fleet telemetry on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None], *locations: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in locations:
            options.add_argument(name, help=_LOCATION_HELP[name])
        return options

    options = command(query, "data_dir")
    options.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="a name from the list command",
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    options.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a preview is shown",
    )

    options = command(scan, "service")
    options.add_argument("--first", type=slot, required=True, help="first slot")
    options.add_argument("--last", type=slot, required=True, help="last slot")

    options = command(fetch, "service", "landing")
    options.add_argument("--first", type=slot, required=True, help="first slot")
    options.add_argument("--last", type=slot, help="last slot; by default the first")
    options.add_argument(
        "--registers", action="store_true", help="also fetch the three registers"
    )
    options.add_argument(
        "--feed",
        help="also deliver the position pages to this feed, for the stream command",
    )

    options = command(validate, "dumps", "store")
    options.add_argument("--strict", action="store_true", help="fail on any fault")

    options = command(adopt, "warehouse")
    options.add_argument("--state", help="Parquet table with the carried state")
    options.add_argument("--facts", help="Parquet table with earlier facts")

    options = command(load, "dumps", "warehouse")
    options.add_argument("--slot", type=slot, help="the slot, labelled by its end")

    to_database = command(load_database, "dumps", "url")
    to_database.add_argument("--user", help="database user")
    for options in (command(backfill, "dumps", "warehouse"), to_database):
        options.add_argument(
            "--first",
            type=slot,
            help="first slot; by default that of the earliest dump",
        )
        options.add_argument(
            "--last", type=slot, help="last slot; by default that of the newest dump"
        )
        options.add_argument(
            "--slots-per-commit",
            type=int,
            default=SLOTS_PER_COMMIT,
            help="slots loaded together",
        )

    options = command(start, "dumps", "warehouse")
    options.add_argument(
        "--prefix-length",
        type=int,
        default=1,
        help="characters of an id that choose its snapshot",
    )

    options = command(extract, "service", "landing", "warehouse")
    options.add_argument(
        "--slot", type=slot, required=True, help="the slot, labelled by its end"
    )

    command(restate, "dumps", "warehouse")

    options = command(stream, "feed", "warehouse")
    options.add_argument(
        "--interval", help="keep running and look this often, such as '10 minutes'"
    )

    command(refresh, "dumps", "store")
    command(prune, "warehouse")
    command(superseded, "store")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in sorted(get_all_queries().items()):
            options = [
                f"[{option}={default}]"
                for option, default in get_query_options(function).items()
            ]
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}", *options)
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"cabpulse {args.command}"),
            args,
        )
    except (ValueError, FileNotFoundError, service.MissingDumpError) as error:
        raise SystemExit(f"cabpulse {args.command}: {error}") from error
