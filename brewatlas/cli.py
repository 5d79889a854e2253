"""The command line: `python -m brewatlas <command>`, or the same through spark-submit."""

import argparse
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewatlas.errors import InputError
from brewatlas.functions.hexgrid import DEFAULT_RESOLUTION
from brewatlas.functions.periods import SECOND_MS
from brewatlas.functions.tags import BREWERY_RULES, PROVINCE_LEVEL
from brewatlas.jobs import cell_counts, extracts, indexes, loads, rankings
from brewatlas.operators.areas import Areas
from brewatlas.operators.gazetteer import build_city_lookup, parse_features
from brewatlas.operators.rings import DEFAULT_ANGLE
from brewatlas.operators.sliding import DEFAULT_WINDOW_MS
from brewatlas.plans.catalog import get_named_queries
from brewatlas.session import build_session
from brewatlas.sources import files
from brewatlas.sources.elements import ELEMENT_SCHEMA, read_extract
from brewatlas.sources.geojson import read_features
from brewatlas.sources.stores import write_table
from brewatlas.sources.styles import read_styles
from brewatlas.sources.topics import (
    FolderTopic,
    Topic,
    FanOutTopic,
    open_topic,
    stream_files,
)
from brewatlas.streaming.breweries import BreweryCounts
from brewatlas.streaming.checkins import CheckinArchive, CityTotals, EventTimeCounts
from brewatlas.streaming.control import POLL_SECONDS, running
from brewatlas.streaming.counter import SlidingCounter
from brewatlas.streaming.live_map import UpdateEnricher, LiveMap
from brewatlas.streaming.retries import RetryDeduplicator
from brewatlas.streaming.wall_clock import (
    DEFAULT_TRIGGER_MS,
    WallClockCounter,
    await_expiry,
)

# The extract that the word 'default' stands for, in the working folder.
DEFAULT_EXTRACT = "zuid-holland.orc"

ARGUMENTS = {
    "extract": {"help": "ORC file or folder of map elements"},
    "output": {"help": "folder for the result"},
    "archive": {"help": "Parquet table of archived check-ins"},
    "work": {"help": "folder for the stages that a restart reuses"},
    "gazetteer": {"help": "GeoJSON FeatureCollection of cities"},
    "styles": {"help": "text file with one allowed style per line"},
    "source": {
        "help": "topic to read: a folder, or kafka://host:port/name[?setting=value&...]"
    },
    "sink": {
        "help": "topic to write: a folder, kafka://host:port/name[?setting=value&...], console:// or log://"
    },
    "--also": {
        "action": "append",
        "default": [],
        "metavar": "SINK",
        "help": "a further sink, such as console://",
    },
    "folder": {"help": "folder for the stream's tables, state and progress"},
    "--resolution": {
        "type": int,
        "default": DEFAULT_RESOLUTION,
        "help": "cell size, from 0 (coarse) to 15",
    },
    "--grid": {
        "choices": cell_counts.GRIDS,
        "default": cell_counts.DEFAULT_GRID,
        "help": "hexagon grid",
    },
    "--rules": {
        "nargs": "+",
        "default": BREWERY_RULES,
        "metavar": "KEY=VALUE",
        "help": "tags that mark a brewery",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad record instead of setting it aside",
    },
}

log = logging.getLogger("brewatlas")

CommandHandler = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    if arguments.handler is None:
        print(
            "\n".join(
                f"{name}: {query.__doc__.splitlines()[0]}"
                for name, query in get_named_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.handler(SparkSession.getActiveSession() or build_session(), arguments)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="brewatlas",
        description="Brewery counts and live check-in counts on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: CommandHandler, *shared: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for name in (*shared, *(["--also"] if "sink" in shared else [])):
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.set_defaults(handler=handler)
        return subparser

    top = command(top_cities, "--rules")
    top.add_argument(
        "extract",
        nargs="?",
        default="default",
        help=f"ORC extract, or 'default' for {DEFAULT_EXTRACT}",
    )
    top.add_argument(
        "angle",
        nargs="?",
        type=int,
        default=DEFAULT_ANGLE,
        help="bend to keep, in half degrees",
    )
    top.add_argument(
        "--limit", type=int, default=rankings.TOP_CITIES, help="number of cities"
    )
    command(tag_or_boundary, "extract", "--rules")
    command(count_by_cells, "extract", "output", "--resolution", "--grid", "--rules")
    command(
        planet, "extract", "output", "work", "--resolution", "--grid", "--rules"
    ).set_defaults(resolution=cell_counts.PLANET_RESOLUTION)
    command(split, "extract", "output")
    command(cut_extracts, "extract", "output").add_argument(
        "--level",
        type=int,
        default=PROVINCE_LEVEL,
        help="administrative level of the areas",
    )
    command(assign_nodes, "extract", "output")
    command(index_cities, "extract", "output", "--resolution")
    command(load_gazetteer, "gazetteer", "output", "--strict")
    command(load_checkins, "source", "output", "--strict")
    command(publish_history, "archive", "sink").add_argument(
        "--name", help="a folder topic takes each name once"
    )

    counters = [
        command(handler, "source", "styles", "sink", "folder")
        for handler in (count, count_live)
    ]
    for counter in counters:
        counter.add_argument(
            "window",
            nargs="?",
            type=_seconds_to_ms,
            default=DEFAULT_WINDOW_MS,
            help="in seconds",
        )
    counters[0].add_argument(
        "--reset",
        action="store_true",
        help="start with empty state, and read the input anew",
    )
    counters[0].add_argument(
        "--drain",
        action="store_true",
        help="when the input has ended, publish the last falls",
    )
    counters[1].add_argument(
        "--reset",
        action="store_true",
        help="start with empty state, and read on in the input",
    )
    counters[1].add_argument(
        "--every",
        type=_seconds_to_ms,
        default=DEFAULT_TRIGGER_MS,
        help="seconds between batches",
    )
    streams = [
        *counters,
        command(enrich, "source", "gazetteer", "sink", "folder"),
        command(live_map, "source", "gazetteer", "folder"),
        command(archive, "source", "styles", "folder"),
        command(totals, "source", "styles", "folder"),
        command(window_counts, "source", "styles", "folder"),
        command(drop_retries, "source", "sink", "folder"),
        command(follow_extracts, "extract", "folder"),
    ]
    streams[-1].add_argument(
        "inbox", help="folder in which further ORC extracts arrive"
    )
    for stream in streams:
        stream.add_argument(
            "--once",
            action="store_true",
            help="stop when the input that is there has been processed",
        )

    commands.add_parser("queries", help="List the named queries.").set_defaults(
        handler=None
    )
    query = command(run)
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="a name from the command 'queries'",
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--output", help="store the result as Parquet instead of showing its first rows"
    )
    return parser


def top_cities(spark: SparkSession, args: Namespace) -> None:
    """Log the cities with the most breweries, using simplified boundary rings."""
    extract = DEFAULT_EXTRACT if args.extract == "default" else args.extract
    rankings.rank_by_rings(spark, extract, args.angle, args.limit, args.rules)


def tag_or_boundary(spark: SparkSession, args: Namespace) -> None:
    """Log the leading cities, placing breweries by their city tag or else by boundaries."""
    rankings.rank_by_tag_or_boundary(spark, args.extract, args.rules)


def count_by_cells(spark: SparkSession, args: Namespace) -> None:
    """Write the breweries per city name as ORC, joining through hexagonal cells. Replaces earlier output."""
    cell_counts.count_by_cells(
        spark, args.extract, args.output, args.resolution, args.grid, args.rules
    )


def planet(spark: SparkSession, args: Namespace) -> None:
    """Like count-by-cells, on coarser cells and resuming a stopped run."""
    cell_counts.ResumableCountJob(
        spark, args.extract, args.work, args.resolution, args.grid
    ).run(args.output, args.rules)


def split(spark: SparkSession, args: Namespace) -> None:
    """Store an extract as one table per element type. Replaces earlier output."""
    loads.split_extract(spark, args.extract, args.output).show()


def cut_extracts(spark: SparkSession, args: Namespace) -> None:
    """Write one ORC extract per province, with whole ways and city borders. Replaces earlier output."""
    extracts.cut_extracts(spark, args.extract, args.output, args.level)


def assign_nodes(spark: SparkSession, args: Namespace) -> None:
    """Store the city of every node."""
    indexes.assign_nodes(read_extract(spark, args.extract), args.output)


def index_cities(spark: SparkSession, args: Namespace) -> None:
    """Store the index from hexagon to city. Replaces earlier output."""
    indexes.index_cities(
        read_extract(spark, args.extract), args.output, args.resolution
    )


def load_gazetteer(spark: SparkSession, args: Namespace) -> None:
    """Store the lookup from city id to feature."""
    loads.load_gazetteer(spark, args.gazetteer, args.output, args.strict)


def load_checkins(spark: SparkSession, args: Namespace) -> None:
    """Store the messages of a folder topic as typed check-ins."""
    files.require_path(spark, args.source, "the topic")
    loads.load_checkins(
        FolderTopic(spark, args.source).read(), args.output, args.strict
    )


def publish_history(spark: SparkSession, args: Namespace) -> None:
    """Publish archived check-ins as keyed JSON messages."""
    files.require_path(spark, args.archive, "the archive")
    loads.publish_history(
        spark.read.parquet(args.archive), _open_sink(spark, args), args.name
    )


def count(spark: SparkSession, args: Namespace) -> None:
    """Publish every rise and fall of each city's sliding count, by the broker's clock."""
    counter = SlidingCounter(spark, args.folder, _open_sink(spark, args), args.window)
    if args.reset:
        counter.reset()
    query = counter.start(
        _read_source_stream(spark, args), read_styles(spark, args.styles)
    )
    _await_queries(args, query, before_stop=counter.drain if args.drain else None)


def count_live(spark: SparkSession, args: Namespace) -> None:
    """Publish every rise and fall of each city's sliding count, by the machine's clock."""
    counter = WallClockCounter(spark, args.folder, _open_sink(spark, args), args.window)
    if args.reset:
        counter.reset()
    _await_queries(
        args,
        counter.start(
            _read_source_stream(spark, args),
            read_styles(spark, args.styles),
            args.every,
        ),
        finish=await_expiry,
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Publish each count update together with its city's feature."""
    enricher = UpdateEnricher(
        spark, args.folder, _load_city_lookup(spark, args), _open_sink(spark, args)
    )
    _await_queries(args, enricher.start(_read_source_stream(spark, args)))


def live_map(spark: SparkSession, args: Namespace) -> None:
    """Keep the table of map markers current."""
    _await_queries(
        args,
        LiveMap(spark, args.folder, _load_city_lookup(spark, args)).start(
            _read_source_stream(spark, args)
        ),
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append the check-ins of allowed styles to a typed table."""
    _await_queries(
        args,
        CheckinArchive(spark, args.folder).start(
            _read_source_stream(spark, args), read_styles(spark, args.styles)
        ),
    )


def totals(spark: SparkSession, args: Namespace) -> None:
    """Keep each city's all-time check-in total current."""
    _await_queries(
        args,
        CityTotals(spark, args.folder).start(
            _read_source_stream(spark, args), read_styles(spark, args.styles)
        ),
    )


def window_counts(spark: SparkSession, args: Namespace) -> None:
    """Count check-ins in windows of the senders' own time."""
    windows = EventTimeCounts(spark, args.folder)
    inputs = (_read_source_stream(spark, args), read_styles(spark, args.styles))
    _await_queries(args, windows.start(*inputs), windows.start_side_output(*inputs))


def drop_retries(spark: SparkSession, args: Namespace) -> None:
    """Pass check-ins on without their senders' retries."""
    _await_queries(
        args,
        RetryDeduplicator(spark, args.folder, _open_sink(spark, args)).start(
            _read_source_stream(spark, args)
        ),
    )


def follow_extracts(spark: SparkSession, args: Namespace) -> None:
    """Keep the breweries per city of an extract current while further extracts arrive."""
    counts = BreweryCounts(
        spark, args.folder, Areas.of_map(read_extract(spark, args.extract))
    )
    _await_queries(
        args, counts.start(stream_files(spark, args.inbox, ELEMENT_SCHEMA, "orc"))
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=False)


def _seconds_to_ms(seconds: str) -> int:
    return round(float(seconds) * SECOND_MS)


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source).stream()


def _open_sink(spark: SparkSession, args: Namespace) -> Topic:
    return FanOutTopic(
        tuple(
            open_topic(spark, address, create=True)
            for address in (args.sink, *args.also)
        )
    )


def _load_city_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_city_lookup(parse_features(read_features(spark, args.gazetteer)))


def _await_queries(
    args: Namespace,
    *queries: StreamingQuery,
    finish: Callable[[StreamingQuery], None] = StreamingQuery.processAllAvailable,
    before_stop: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Keep the queries running until they finish (with --once) or a signal asks for a graceful stop."""
    stop_requested = threading.Event()
    with ExitStack() as cleanup:
        for query in queries:
            cleanup.enter_context(running(query))
        if args.once:
            for query in queries:
                finish(query)
        else:
            for number in (signal.SIGINT, signal.SIGTERM):
                cleanup.callback(
                    signal.signal,
                    number,
                    signal.signal(number, lambda *_: stop_requested.set()),
                )
            while not stop_requested.is_set() and not any(
                query.awaitTermination(POLL_SECONDS) for query in queries
            ):
                pass
        for query in queries if before_stop else ():
            before_stop(query)
