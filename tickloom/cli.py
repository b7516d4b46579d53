"""Run the jobs and queries from a shell or a scheduler. The exit status is 1 if a check failed."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.plans import ingest, warehouse
from tickloom.plans.compaction import compact_lake
from tickloom.plans.daily import daily_run
from tickloom.plans.dashboard import Dashboard
from tickloom.plans.lake import Lake
from tickloom.queries.catalog import all_queries
from tickloom.queries.serving import PREFERRED_COIN
from tickloom.session import build_session
from tickloom.sources.dataset import Dataset
from tickloom.sources.tables import DatedTable
from tickloom.streaming.job import read_file_stream
from tickloom.streaming.merged import FeedSessions, LiveDimension, PriceBoard
from tickloom.streaming.recomputed import (
    JumpAlerts,
    LiveCandles,
    LoadMatches,
    SlidingRanges,
)
from tickloom.streaming.routing import PriceQuarantine

# Maps each streaming job name to its class and the landing sources it reads.
_STREAMING_JOBS = {
    "candles": (LiveCandles, ["prices"]),
    "ranges": (SlidingRanges, ["prices"]),
    "alerts": (JumpAlerts, ["prices"]),
    "board": (PriceBoard, ["prices"]),
    "sessions": (FeedSessions, ["prices"]),
    "quarantine": (PriceQuarantine, ["prices"]),
    "dimension": (LiveDimension, ["coins"]),
    "matches": (LoadMatches, ["prices", "coins"]),
}
_PANELS = ("figures", "coverage", "coins", "kpis", "charts", "matrix")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if options.command(options) else 1


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake",
        required=True,
        help="root folder of the landed data, state, marts and exports",
    )
    lake_parser.add_argument(
        "--price-archive",
        action="append",
        default=[],
        help="raw prices landed elsewhere, read in place",
    )
    lake_parser.add_argument(
        "--coin-archive",
        action="append",
        default=[],
        help="snapshots landed elsewhere, read in place",
    )
    lake_parser.add_argument(
        "--mixed-types",
        action="store_true",
        help="the archived files differ in their column types",
    )
    lake_parser.add_argument(
        "--grain",
        choices=["month", "day"],
        default="month",
        help="what shares files in a new table",
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    refresh_parser = argparse.ArgumentParser(add_help=False)
    refresh_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="recompute all candles, not only the lookback",
    )

    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, parents in [
        (_run, [lake_parser, data_parser, refresh_parser]),
        (_ingest, [lake_parser, data_parser]),
        (_adopt, [lake_parser]),
        (_build, [lake_parser, refresh_parser]),
        (_export, [lake_parser]),
        (_compact, [lake_parser]),
        (_stream, [lake_parser]),
        (_serve, []),
        (_obsolete, [lake_parser]),
        (_queries, []),
        (_query, [data_parser]),
    ]:
        name = command.__name__.lstrip("_")
        subparsers.add_parser(name, parents=parents, help=command.__doc__).set_defaults(
            command=command
        )
    subparsers.choices["stream"].add_argument("name", choices=_STREAMING_JOBS)
    subparsers.choices["stream"].add_argument(
        "--every", help='keep running, with a batch every so often: "1 minute"'
    )
    subparsers.choices["query"].add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    subparsers.choices["serve"].add_argument("panel", choices=_PANELS)
    subparsers.choices["serve"].add_argument(
        "--exports", required=True, help="folder with the exported marts"
    )
    subparsers.choices["serve"].add_argument(
        "--coin", default=PREFERRED_COIN, help="the coin to open on"
    )
    for name in ("query", "serve"):
        subparsers.choices[name].add_argument(
            "--output", help="new Parquet folder for the result"
        )
    return parser


def _create_lake(options: argparse.Namespace) -> Lake:
    archives = tuple(options.price_archive), tuple(options.coin_archive)
    return Lake(
        build_session(),
        options.lake,
        *archives,
        mixed_types=options.mixed_types,
        grain=options.grain,
    )


def _print_build_report(report: warehouse.BuildReport) -> None:
    for name, result in report.models.items():
        failures = "".join(
            f", {count} x {check}"
            for check, count in (result.violations or {}).items()
            if count
        )
        detail = (
            f"behind {result.blocked_by}"
            if result.blocked_by
            else f"{result.n_rows} rows{failures}"
        )
        print(f"{name}: {result.status} ({detail})")


def _print_exports(row_counts: dict[str, int]) -> None:
    for name, row_count in row_counts.items():
        print(f"{name}: exported ({row_count} rows)")


def _run(options: argparse.Namespace) -> bool:
    """ingest, build, and export if every check passes"""
    lake = _create_lake(options)
    dataset = Dataset(lake.spark, options.data)
    report = daily_run(
        lake,
        dataset.chart_payloads(),
        dataset.market_payloads(),
        dataset.coin_universe(),
        options.full_refresh,
    )
    _print_build_report(report.build)
    _print_exports(report.exported_rows)
    return report.build.passed


def _ingest(options: argparse.Namespace) -> bool:
    """ingest the provider's responses into the landing zone"""
    lake = _create_lake(options)
    dataset = Dataset(lake.spark, options.data)
    ingest.ingest_all_prices(lake, dataset.chart_payloads(), dataset.coin_universe())
    ingest.ingest_all_coin_snapshots(
        lake, dataset.market_payloads(), dataset.coin_universe()
    )
    return True


def _adopt(options: argparse.Namespace) -> bool:
    """advance the watermarks to the latest landed prices, including archived ones"""
    lake = _create_lake(options)
    ingest.save_watermarks(lake.watermarks, lake.raw_prices())
    return True


def _build(options: argparse.Namespace) -> bool:
    """refresh the marts, gated by their data quality checks"""
    report = warehouse.build_warehouse(_create_lake(options), options.full_refresh)
    _print_build_report(report)
    return report.passed


def _export(options: argparse.Namespace) -> bool:
    """export the stored marts"""
    _print_exports(warehouse.export_warehouse(_create_lake(options)))
    return True


def _compact(options: argparse.Namespace) -> bool:
    """compact the landed prices into a date-partitioned copy that later builds read instead"""
    compact_lake(_create_lake(options))
    return True


def _stream(options: argparse.Namespace) -> bool:
    """run a streaming job that updates a table under <lake>/live from the archives and landing folders"""
    if options.mixed_types:
        raise SystemExit(
            "a stream reads all its files with one schema, so it cannot follow archives of mixed types"
        )
    lake, (job_type, source_names) = (
        _create_lake(options),
        _STREAMING_JOBS[options.name],
    )
    sources = {
        "prices": (
            [*lake.price_archive, lake.prices_path, lake.streamed_prices_path],
            schemas.RAW_PRICES,
        ),
        "coins": ([*lake.coin_archive, lake.coins_path], schemas.RAW_COINS),
    }
    streams = [read_file_stream(lake.spark, *sources[name]) for name in source_names]
    job = job_type(lake.spark, lake.live_path(options.name), lake.grain)
    if options.every:
        job.start(*streams, processingTime=options.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        job.drain(*streams)
    return True


def _serve(options: argparse.Namespace) -> bool:
    """query a dashboard panel using only the exported marts"""
    dashboard = Dashboard(build_session(), options.exports, options.coin)
    return _write_or_show(getattr(dashboard, options.panel)(), options.output)


def _obsolete(options: argparse.Namespace) -> bool:
    """list the superseded folders, which may be deleted while no job or reader is running"""
    lake = _create_lake(options)
    jobs = [
        job_type(lake.spark, lake.live_path(name))
        for name, (job_type, _) in _STREAMING_JOBS.items()
    ]
    tables = [
        getattr(job, attr, None) for job in jobs for attr in ("table", "seen_files")
    ]
    streaming_folders = [
        folder
        for table in tables
        if isinstance(table, DatedTable)
        for folder in table.obsolete_folders()
    ]
    for folder in (*lake.obsolete_folders(), *streaming_folders):
        print(folder)
    return True


def _queries(_options: argparse.Namespace) -> bool:
    """list the built-in queries"""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return True


def _query(options: argparse.Namespace) -> bool:
    """run a built-in query, and write its result or show the first rows"""
    return _write_or_show(
        all_queries()[options.name](build_session(), options.data), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
    return True
