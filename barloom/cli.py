"""Command-line interface: ``python -m barloom COMMAND``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from barloom.dates import as_date
from barloom.jobs.compaction import compact, build_compaction_report
from barloom.jobs.equity_load import EquityLoader
from barloom.jobs.landed_candles import load_futures, load_options
from barloom.market import BROAD_LIST, DAYS_PER_REQUEST, HOME_EXCHANGE, NARROW_LIST
from barloom.plans.catalog import discover_queries
from barloom.plans.inputs import BarSelection
from barloom.schemas import CANDLES_SCHEMA
from barloom.session import build_session
from barloom.sources.broker import LandedCandleSource, LiveBroker, RateLimit
from barloom.sources.instrument_files import read_instrument_dump
from barloom.sources.warehouse import BAR_TABLE_SPECS, Warehouse

_QUERY_OPTIONS = ("symbols", "start_date", "end_date", "folder")
_INSTRUMENTS_HELP = "the broker's dump, as .csv, .json or .parquet"
_CANDLES_HELP = "landed candles, as Parquet"


def _build_equity_loader(args: argparse.Namespace) -> EquityLoader:
    spark = build_session()
    if args.broker:
        source = LiveBroker(
            pkgutil.resolve_name(args.broker),
            RateLimit(args.calls_per_second, args.lanes),
        )
    else:
        source = LandedCandleSource(
            spark.read.schema(CANDLES_SCHEMA).parquet(args.candles)
        )
    warehouse = Warehouse(spark, args.warehouse)
    return EquityLoader(
        warehouse,
        [args.list],
        args.instruments,
        source,
        args.exchange,
        args.bar_interval,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Load an index list's minute bars for a date range."""
    _build_equity_loader(args).backfill(args.start_date, args.end_date)


def _catch_up(args: argparse.Namespace) -> None:
    """Load an index list's minute bars from a date up to today."""
    _build_equity_loader(args).catch_up(args.start_date, args.end_date)


def _load_derivatives(args: argparse.Namespace) -> None:
    """Load landed futures and option candles."""
    spark = build_session()
    candles = spark.read.schema(CANDLES_SCHEMA).parquet(args.candles)
    instruments = read_instrument_dump(spark, args.instruments)
    for load_fn in (load_futures, load_options):
        load_fn(Warehouse(spark, args.warehouse), candles, instruments)


def _import_bars(args: argparse.Namespace) -> None:
    """Import a bar table's history from a data folder."""
    Warehouse(build_session(), args.warehouse).import_bars(args.data_dir, args.table)


def _import_lists(args: argparse.Namespace) -> None:
    """Store the two index lists that the heatmaps use."""
    Warehouse(build_session(), args.warehouse).import_lists(
        {BROAD_LIST: [args.broad], NARROW_LIST: [args.narrow]}
    )


def _compact(args: argparse.Namespace) -> None:
    """Copy a bar table to another warehouse, dropping superseded row versions."""
    spark = build_session()
    source_df = Warehouse(spark, args.warehouse).bars(args.table).rows()
    target = Warehouse(spark, args.target).bars(args.table)
    compact(source_df, target)
    build_compaction_report(source_df, target).orderBy("yyyymm").show(1200)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder or a warehouse."""
    query = discover_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    supported = set(inspect.signature(query).parameters)
    if "selection" in supported:
        supported |= BarSelection.__optional_keys__
    if unsupported := options.keys() - supported:
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    result = query(build_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_equity_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--list", required=True, help="the index list, a CSV file with a Symbol column"
    )
    parser.add_argument("--instruments", required=True, help=_INSTRUMENTS_HELP)
    parser.add_argument("--exchange", default=HOME_EXCHANGE)
    parser.add_argument(
        "--bar-interval", choices=DAYS_PER_REQUEST, default=EquityLoader.bar_interval
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--candles", help=_CANDLES_HELP)
    source_group.add_argument(
        "--broker",
        metavar="MODULE:FUNCTION",
        help="a function that connects to the broker",
    )
    parser.add_argument(
        "--calls-per-second", type=float, default=RateLimit.calls_per_second
    )
    parser.add_argument(
        "--lanes",
        type=int,
        default=RateLimit.lanes,
        help="the number of tasks that call",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        "barloom", description="One-minute market bars on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of the bar tables"
            )
        return subparser

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("start_date", type=as_date)
    backfill.add_argument("end_date", type=as_date)
    _add_equity_load_options(backfill)

    catch_up = add_command("catch-up", _catch_up)
    catch_up.add_argument("start_date", type=as_date)
    catch_up.add_argument("--end-date", type=as_date, help="instead of today")
    _add_equity_load_options(catch_up)

    derivatives = add_command("load-derivatives", _load_derivatives)
    derivatives.add_argument("--instruments", required=True, help=_INSTRUMENTS_HELP)
    derivatives.add_argument("--candles", required=True, help=_CANDLES_HELP)

    import_bars = add_command("import-bars", _import_bars)
    import_bars.add_argument("table", choices=BAR_TABLE_SPECS)
    import_bars.add_argument("data_dir")

    import_lists = add_command("import-lists", _import_lists)
    import_lists.add_argument(
        "--broad",
        required=True,
        help="the CSV file of the list that classifies symbols",
    )
    import_lists.add_argument(
        "--narrow",
        required=True,
        help="the CSV file of the list that is shown by default",
    )

    compaction = add_command("compact", _compact)
    compaction.add_argument("table", choices=BAR_TABLE_SPECS)
    compaction.add_argument("--target", required=True, help="the warehouse to write")

    add_command("queries", _list_queries, needs_warehouse=False)

    query = add_command("query", _run_query, needs_warehouse=False)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--symbols", type=lambda text: text.split(","), help="a comma list"
    )
    query.add_argument("--start-date", type=as_date)
    query.add_argument("--end-date", type=as_date)
    query.add_argument("--folder", help="where a query that writes keeps its tables")
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    args.run(args)
