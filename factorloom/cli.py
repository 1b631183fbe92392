"""Turn statements, announcement dates and daily trades into a panel of stock characteristics."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.jobs import queries as job_queries
from factorloom.jobs.backfill import Backfill
from factorloom.jobs.block_matrix import BLOCK_WIDTH, BlockMatrix
from factorloom.jobs.build import build_panel
from factorloom.jobs.ingest import load_downloads
from factorloom.jobs.prepare import prepare_tables
from factorloom.jobs.refresh import STOCK_BUCKETS, StoredPanel
from factorloom.models import queries as model_queries
from factorloom.plans import queries as plan_queries
from factorloom.plans import series
from factorloom.plans.flow import PanelFlow
from factorloom.quality import queries as quality_queries
from factorloom.quality.reconcile import Tolerance, read_panel, reconcile
from factorloom.research import queries as research_queries
from factorloom.session import build_session
from factorloom.sources.exports import ExportError, read_exports
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import PANEL_INPUTS, RISK_FREE_RATES
from factorloom.sources.sinks import create_table, write_tables
from factorloom.streaming import reports, trades
from factorloom.streaming.base import StreamLayout, with_streaming_sources

QueryFunction = Callable[[SparkSession, str], DataFrame]

TABLES = {table.name: table for table in PANEL_INPUTS}
LOADABLE_TABLES = {**TABLES, RISK_FREE_RATES.name: RISK_FREE_RATES}
STREAMS = {
    "trade_ingest": trades.TradeIngest,
    "market_totals": trades.MarketTotals,
    "delivery_monitor": trades.DeliveryMonitor,
    "rolling_characteristics": trades.RollingCharacteristics,
    "valuation_ratios": trades.ValuationRatios,
    "latest_report": reports.LatestReport,
    "report_matching": reports.ReportMatching,
}
_SAMPLE_OPTIONS = {
    "first_period": date.fromisoformat,
    "last_period": date.fromisoformat,
    "first_report_year": int,
    "first_trade_year": int,
    "first_output_year": int,
    "last_year": int,
}


def get_query_functions(*modules: ModuleType) -> dict[str, QueryFunction]:
    """The public functions that the modules define, by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, QueryFunction]:
    """Every query that runs over a folder of typed tables."""
    modules = (
        plan_queries,
        series,
        job_queries,
        quality_queries,
        research_queries,
        model_queries,
    )
    return get_query_functions(*modules)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel from raw exports into OUTPUT/panel."""
    panel = build_panel(
        spark, args.input, args.output, args.config, dict(args.location)
    )
    print(f"{panel.count()} rows in {args.output}/panel")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like build, but a stopped run resumes with the unfinished years."""
    flow = PanelFlow(read_exports(spark, args.input, dict(args.location)), args.config)
    backfill = Backfill(spark, args.output)
    backfill.run(flow)
    backfill.summary().orderBy("year").show(len(flow.config.output_years))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of raw exports into the panel stored under OUTPUT."""
    tables = [TABLES[name] for name in args.tables]
    panel = StoredPanel(spark, args.output, args.config, args.buckets)
    delivery = read_exports(
        spark, args.input, dict(args.location), tables, panel.last_seq()
    )
    panel.apply(args.delivery, delivery)
    print(f"{panel.read().count()} rows after delivery {args.delivery}")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert raw exports and downloads into the typed tables that queries and streams read."""
    tables = [LOADABLE_TABLES[name] for name in args.tables]
    write_tables(
        read_exports(spark, args.input, dict(args.location), tables),
        tables,
        args.output,
    )
    prepare_tables(spark, args.output, buckets=args.buckets)
    print(f"{len(tables)} tables in {args.output}")
    if args.downloads:
        files = load_downloads(spark, f"{args.input}/{args.downloads}", args.output)
        print(f"{files.count()} downloads in {args.output}")


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the sizes of typed tables and store their trades by stock, as load does."""
    facts = prepare_tables(spark, args.input, buckets=args.buckets).trade_facts
    print(f"{facts.get('n_rows', 0)} trade rows prepared in {args.input}")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List in OUTPUT/differences how the panel stored at --new differs from that at INPUT."""
    tolerance = Tolerance(args.absolute, args.relative)
    found = reconcile(spark, args.input, args.new, tolerance, _get_year_range(args))
    counts = (
        create_table(found, f"{args.output}/differences")
        .groupBy("status")
        .count()
        .collect()
    )
    print(
        ", ".join(f"{n} {status}" for status, n in sorted(counts)) or "the panels agree"
    )


def _matrices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Spread columns of the panel stored at INPUT into aligned matrices in OUTPUT/matrices."""
    panel = read_panel(spark, args.input, _get_year_range(args))
    folder = f"{args.output}/matrices"
    first, *others = BlockMatrix.write_aligned(
        panel, args.columns, folder, args.width
    ).values()
    print(f"{1 + len(others)} matrices of {first.index.count()} stocks in {folder}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over typed tables into OUTPUT/NAME."""
    query = get_named_queries()[args.name]
    offered = {
        "config": args.config,
        "output": args.output,
        "stock_ids": args.stocks,
        "block_width": args.block_width,
    }
    options = {
        name: offered[name]
        for name in offered.keys() & inspect.signature(query).parameters
    }
    result = create_table(
        query(spark, args.input, **options), f"{args.output}/{args.name}"
    )
    print(f"{result.count()} rows in {args.output}/{args.name}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the feeds under INBOX/<table>, with INPUT holding the static typed tables."""
    kind = STREAMS[args.name]
    inboxes = {table: f"{args.inbox}/{table.name}" for table in kind.feeds}
    data = with_streaming_sources(
        spark, MarketData.from_tables(spark, args.input), inboxes
    )
    layout = StreamLayout(
        args.span, args.state_partitions, tuple(args.busy_stocks), args.spread
    )
    job = kind(spark, data, args.output, args.config, layout)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        print(f"{job.catch_up().count()} rows in the result of {args.name}")


def _config(args: argparse.Namespace) -> PanelConfig:
    given = {
        name: getattr(args, name, None) for name in ("corrected", *_SAMPLE_OPTIONS)
    }
    return PanelConfig(
        **{name: value for name, value in given.items() if value is not None}
    )


def _get_year_range(args: argparse.Namespace) -> range | None:
    return args.years and range(args.years[0], args.years[1] + 1)


def _location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in LOADABLE_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(LOADABLE_TABLES)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    sample = argparse.ArgumentParser(add_help=False)
    for name, kind in _SAMPLE_OPTIONS.items():
        default = getattr(DEFAULT_CONFIG, name)
        sample.add_argument(
            f"--{name.replace('_', '-')}", type=kind, help=f"default {default}"
        )
    mode = argparse.ArgumentParser(add_help=False)
    mode.add_argument("--corrected", action="store_true", help="use the corrected mode")
    exports = argparse.ArgumentParser(add_help=False)
    exports.add_argument(
        "--location",
        type=_location,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="where an export lies within INPUT, if not under its usual name",
    )

    buckets = argparse.ArgumentParser(add_help=False)
    buckets.add_argument(
        "--buckets", type=int, help="of stocks; default: the shuffle partitions"
    )
    years = argparse.ArgumentParser(add_help=False)
    years.add_argument(
        "--years", nargs=2, type=int, metavar="YEAR", help="first and last"
    )

    parser = argparse.ArgumentParser(prog="factorloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, in_place: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        about = run.__doc__
        sub = commands.add_parser(name, parents=parents, help=about, description=about)
        sub.add_argument("--input", required=True, help="folder to read")
        if not in_place:
            sub.add_argument("--output", required=True, help="folder to write")
        sub.set_defaults(run=run)
        return sub

    command(_build, exports, mode, sample)
    command(_backfill, exports, mode, sample)
    refresh = command(_refresh, exports, mode, sample)
    refresh.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )
    refresh.add_argument(
        "--tables",
        nargs="+",
        choices=TABLES,
        default=list(TABLES),
        help="what it contains",
    )
    refresh.add_argument(
        "--buckets", type=int, default=STOCK_BUCKETS, help="of stocks, per year"
    )
    load = command(_load, exports, buckets)
    load.add_argument(
        "--tables",
        nargs="*",
        choices=LOADABLE_TABLES,
        default=list(TABLES),
        help="default: the panel's",
    )
    load.add_argument(
        "--downloads", help="folder within INPUT with files such as income/a (1).csv"
    )
    command(_prepare, buckets, in_place=True)
    compare = command(_reconcile, years)
    compare.add_argument("--new", required=True, help="the second stored panel")
    for name, default in vars(Tolerance()).items():
        compare.add_argument(
            f"--{name}", type=float, default=default, help="tolerance for doubles"
        )
    matrices = command(_matrices, years)
    matrices.add_argument(
        "--columns", nargs="+", required=True, help="such as ret ep size"
    )
    matrices.add_argument("--block-width", dest="width", type=int, default=BLOCK_WIDTH)
    query = command(_query, mode, sample)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--stocks", nargs="+", type=int, help="for stock_return_matrix; default all"
    )
    query.add_argument(
        "--block-width",
        type=int,
        default=BLOCK_WIDTH,
        help="for export_full_return_matrix",
    )
    stream = command(_stream, sample)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feeds' files arrive"
    )
    stream.add_argument(
        "--every", help="poll interval such as '1 minute'; default: catch up once"
    )
    usual = StreamLayout()
    stream.add_argument(
        "--span", default=usual.span, help="dates per partition, such as yyyy-MM"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    stream.add_argument(
        "--busy-stocks", nargs="+", type=int, default=(), help="to spread out"
    )
    stream.add_argument(
        "--spread", type=int, default=usual.spread, help="for the busy stocks"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.config = _config(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ExportError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
