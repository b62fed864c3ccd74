"""Command-line interface. Run with `python -m cairnway <command> ...` or through `spark-submit`."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators.areas import Box, area_visits
from cairnway.operators.points import TimeRange
from cairnway.plans import build, exchange, ingest
from cairnway.plans.cleaning import finalize_points
from cairnway.plans.file_updates import POINT_SORT_KEY
from cairnway.plans.folder_watch import scan_folder, watch_folder
from cairnway.plans.places import export_zordered_trips
from cairnway.plans.releases import Publisher
from cairnway.plans.tracks import build_tracks
from cairnway.queries import (
    files,
    heights,
    learning,
    movement,
    reports,
    tracks,
    updates,
)
from cairnway.schemas import ARRIVALS_SCHEMA
from cairnway.session import build_session
from cairnway.sources.decoded import BadRecording
from cairnway.sources.folders import RecordingFolder
from cairnway.sources.inputs import read_points
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.periods import PERIOD_NAME_LENGTHS
from cairnway.sources.track_csv import read_csv_lines
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming.fixes import keep_first_fixes, monitor_quality
from cairnway.streaming.lateness import separate_late_fixes
from cairnway.streaming.recordings import load_recordings
from cairnway.streaming.runner import read_arrivals
from cairnway.streaming.tracks import maintain_sessions, raise_speed_alerts

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (files, tracks, movement, heights, reports, updates, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

FEED_JOBS = {
    "first-fixes": keep_first_fixes,
    "quality": monitor_quality,
    "sessions": maintain_sessions,
    "speed-alerts": raise_speed_alerts,
    "late-fixes": separate_late_fixes,
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _area(text: str) -> tuple[str, Box]:
    name, bounds = _setting(text)
    return name, Box(*map(float, bounds.split(",")))


_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the list command shows",
    },
    "job": {"choices": FEED_JOBS},
    "data_dir": {"help": "folder of the input tables"},
    "root": {"help": "folder tree of the files to read"},
    "points": {"help": "Parquet point table"},
    "inbox": {"help": "folder in which Parquet files of arrivals appear"},
    "output": {"help": "folder for the job's tables and exports"},
    "name": {"help": "a table or export in the output folder"},
    "arrivals": {
        "nargs": "*",
        "help": "Parquet tables of new and corrected fixes, one for each release",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "the first time, in ISO 8601; UTC without a zone",
    },
    "end": {"type": datetime.fromisoformat, "help": "the time at which to stop"},
    "areas": {
        "nargs": "+",
        "type": _area,
        "help": "areas as NAME=SOUTH,NORTH,WEST,EAST",
    },
    "statement": {"help": "a SQL query"},
    "tables": {
        "nargs": "+",
        "help": "the tables of the output folder that the query reads",
    },
    "--names": {
        "nargs": 2,
        "default": ("current_points", "current_trips"),
        "metavar": ("POINTS", "TRIPS"),
    },
    "--period": {
        "choices": PERIOD_NAME_LENGTHS,
        "help": "write a folder for each such period",
    },
    "--new-only": {
        "action": "store_true",
        "help": "only append the points of new files to streamed_points",
    },
    "--output": {
        "help": "keep the stages, and the result as the table 'result', in this folder"
    },
    "--archive-id": {"type": int, "help": "the archive that owns the whole tree"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad file instead of setting it aside",
    },
    "--full-paths": {
        "action": "store_true",
        "help": "tell equally named files apart by their folders",
    },
    "--every": {"help": "keep running with this interval, such as '1 minute'"},
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data folder."""
    query = QUERIES[args.query]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data_dir, args.output)
        if accepts_output
        else query(spark, args.data_dir)
    )
    (
        Warehouse(spark, args.output).store("result", result) if args.output else result
    ).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load GPX and FIT recordings into a GeoParquet point table."""
    folder = RecordingFolder(spark, args.root, args.archive_id)
    ingest.ingest(
        folder, Warehouse(spark, args.output), args.strict, args.full_paths, args.period
    )


def _files_to_tracks(spark: SparkSession, args: Namespace) -> None:
    """Load recordings and build line geometries for the deduplicated trips."""
    ingest.files_to_tracks(
        RecordingFolder(spark, args.root, args.archive_id),
        Warehouse(spark, args.output),
    ).show()


def _files_to_points(spark: SparkSession, args: Namespace) -> None:
    """Load a folder incrementally, then clean all its points and repair their elevations."""
    warehouse = Warehouse(spark, args.output)
    scan_folder(
        RecordingFolder(spark, args.root, args.archive_id), warehouse, with_trips=False
    )
    finalize_points(warehouse.read("watched_points"), warehouse, POINT_SORT_KEY)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build trips and repair elevations for a point table, resuming any interrupted run."""
    build.build_all(args.points, Warehouse(spark, args.output)).groupBy("stage").sum(
        "row_count", "track_count"
    ).show()


def _trips(spark: SparkSession, args: Namespace) -> None:
    """Build trips from a point table in the output folder, such as streamed_points from the watch command."""
    warehouse = Warehouse(spark, args.output)
    build_tracks(warehouse.read(args.name), warehouse).show()


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks before and after elevation repair; exit with status 1 if any fails."""
    results = build.check_repair(read_points(spark, args.points))
    results.report.show()
    return int(not results.passed)


def _csv_to_gpx(spark: SparkSession, args: Namespace) -> None:
    """Convert track CSV files to GPX with one track per label and day."""
    lines = read_csv_lines(spark, args.root, args.archive_id or 0)
    exchange.csv_to_daily_gpx(lines, Warehouse(spark, args.output)).show()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Detect recordings added, modified, moved or deleted since the last scan, and update points and trips."""
    folder = RecordingFolder(spark, args.root, args.archive_id)
    warehouse = Warehouse(spark, args.output)
    if args.new_only:
        load_recordings(folder, warehouse, args.every)
    elif args.every:
        watch_folder(
            folder, warehouse, spark.sql(f"SELECT INTERVAL {args.every}").first()[0]
        )
    else:
        scan_folder(folder, warehouse).show(truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a point table and its trips to SQL, then merge in each batch of arrivals as a release."""
    publisher = Publisher(Warehouse(spark, args.output), *args.names)
    publisher.start(read_points(spark, args.points))
    for path in args.arrivals:
        publisher.release(spark.read.schema(ARRIVALS_SCHEMA).parquet(path))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Register the given tables from an output folder and run a SQL query on them."""
    for name in args.tables:
        Warehouse(spark, args.output).register(name, name)
    spark.sql(args.statement).show(truncate=False)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the points in a time range to the 'extract' table."""
    points = read_points(spark, args.points, during=[TimeRange(args.start, args.end)])
    Warehouse(spark, args.output).store("extract", points)


def _visits(spark: SparkSession, args: Namespace) -> None:
    """Find when trips entered and left the given areas. Trips are Z-ordered and stored on the first run only."""
    warehouse = Warehouse(spark, args.output)
    warehouse.store(
        "area_visits",
        area_visits(export_zordered_trips(args.points, warehouse), dict(args.areas)),
    ).show()


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print each table and export in an output folder, with its version and write metrics."""
    warehouse = Warehouse(spark, args.output)
    for name in warehouse.names():
        head = warehouse.table(name).head
        print(
            f"{name:32} version {head.version}",
            *(f"{metric}={count}" for metric, count in head.counts.items()),
        )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the arrivals feed."""
    arrivals = read_arrivals(spark, args.inbox)
    FEED_JOBS[args.job](
        arrivals, Warehouse(spark, args.output), every=args.every
    ).awaitTermination()


def _location(spark: SparkSession, args: Namespace) -> None:
    """Print the folder or folders that hold the current files of a table or export."""
    print(*Warehouse(spark, args.output).table(args.name).locations, sep="\n")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a merged table by rewriting files with superseded rows, so that other tools can read them."""
    KeyedTable(Warehouse(spark, args.output), args.name, by=()).compact()


_COMMANDS = {
    "run": (_run, "query", "data_dir", "--output"),
    "ingest": (
        _ingest,
        "root",
        "output",
        "--archive-id",
        "--strict",
        "--full-paths",
        "--period",
    ),
    "files-to-tracks": (_files_to_tracks, "root", "output", "--archive-id"),
    "files-to-points": (_files_to_points, "root", "output", "--archive-id"),
    "build": (_build, "points", "output"),
    "trips": (_trips, "output", "name"),
    "check": (_check, "points"),
    "csv-to-gpx": (_csv_to_gpx, "root", "output", "--archive-id"),
    "watch": (_watch, "root", "output", "--archive-id", "--every", "--new-only"),
    "follow": (_follow, "job", "inbox", "output", "--every"),
    "publish": (_publish, "points", "output", "arrivals", "--names"),
    "sql": (_sql, "output", "statement", "tables"),
    "extract": (_extract, "points", "output", "start", "end"),
    "visits": (_visits, "points", "output", "areas"),
    "status": (_status, "output"),
    "location": (_location, "output", "name"),
    "compact": (_compact, "output", "name"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cairnway", description="Clean and analyse GPS recordings with Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cairnway").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        return args.handler(spark, args) or 0
    except (BadRecording, FileNotFoundError) as exc:
        print(f"cairnway: {exc}", file=sys.stderr)
        return 1
