"""Road travel-time analytics and models on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linktime.columns import LEVELS, FeatureSet
from linktime.functions.clock import WINDOW_SECONDS, duration_seconds
from linktime.learning.learners import LEARNERS
from linktime.operators.split import HOURLY_SEED, SEED
from linktime.plans import (
    data,
    hourly_model,
    link_models,
    network_model,
    road_changes,
    scoring,
)
from linktime.plans.runs import Run
from linktime.queries.catalog import all_queries
from linktime.sources import files
from linktime.sources.scratch import discard_scratch
from linktime.sources.tables import DataFolder, scan_link_metadata, write_table
from linktime.sources.versioned import Delivery
from linktime.streaming.ingest import TraversalIngest
from linktime.streaming.links import LiveLinkState
from linktime.streaming.live_table import LiveTable
from linktime.streaming.predictions import LatestPredictions, LiveModelError
from linktime.streaming.trips import LiveTrips
from linktime.streaming.windows import (
    LiveCongestionAlerts,
    LiveWindowScores,
    LiveWindowStats,
)

Command = Callable[[SparkSession, Namespace], None]

# Results are written whole. This much of them is also printed.
MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_CHARS = 40

_MERGED_TABLES = (
    "ingest",
    "window-stats",
    "scores",
    "alerts",
    "trips",
    "latest-predictions",
)
_STREAM_ONLY_TABLES = ("link-state", "model-error")

# Arguments that several commands share.
_ARGUMENTS = {
    "metadata": {"help": "Parquet table of link attributes"},
    "traversals": {"help": "Parquet table of vehicles crossing links"},
    "duration": {
        "type": duration_seconds,
        "help": "window length, such as 100 or '5 minutes'",
    },
    "data_dir": {"help": "folder with traversals.parquet and the other tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--levels": {"type": int, "default": LEVELS, "help": "neighbourhood levels to use"},
    "--with-ratios": {
        "action": "store_true",
        "help": "also learn from the flow-capacity ratios",
    },
    "--learner": {"choices": LEARNERS, "default": "gbt"},
    "--seed": {"type": int, "default": SEED},
    "--if-stored": {
        "choices": get_args(data.IfStored),
        "default": "refuse",
        "help": "what to do about window statistics that an earlier run has left in the output",
    },
}


def network(spark: SparkSession, args: Namespace) -> None:
    """Train one travel-time model for all links, save it, and report its test errors."""
    run = network_model.run_network_job(
        spark,
        args.metadata,
        args.traversals,
        args.duration,
        args.output,
        learner=args.learner,
        features=FeatureSet(args.levels, args.with_ratios),
        seed=args.seed,
        if_stored=args.if_stored,
    )
    run.model.save(spark, files.join(run.folder, "model"))
    _show_reports(run)


def per_link(spark: SparkSession, args: Namespace) -> None:
    """Train and report a separate model for each link on a list."""
    run = link_models.run_per_link_job(
        spark,
        args.metadata,
        args.traversals,
        args.links,
        args.duration,
        args.output,
        features=FeatureSet(args.levels),
        seed=args.seed,
        if_stored=args.if_stored,
    )
    _show_reports(run)


def hourly(spark: SparkSession, args: Namespace) -> None:
    """Train a travel-time model on hourly link statistics, save it, and report its test errors."""
    run = hourly_model.run_hourly_job(
        spark,
        args.path,
        args.format,
        args.output,
        learner=args.learner,
        normalize=args.normalize,
        seed=args.seed,
    )
    run.model.save(files.join(run.folder, "model"))
    _show_reports(run)


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict travel times with a saved network model."""
    scoring.run_scoring_job(
        spark, args.model, args.metadata, args.traversals, args.output, since=args.since
    ).show(MAX_DISPLAY_ROWS)


def window_stats(spark: SparkSession, args: Namespace) -> None:
    """Write the mean travel time and the traffic statistics per link and window."""
    data.export_window_stats(
        spark,
        args.traversals,
        args.duration,
        args.output,
        args.levels,
        single_file=args.single_file,
        if_stored=args.if_stored,
    )


def training_table(spark: SparkSession, args: Namespace) -> None:
    """Write the window statistics joined to the attributes of their links."""
    data.build_training_table(
        spark,
        args.metadata,
        args.traversals,
        args.duration,
        args.levels,
        write_to=args.output,
    )


def what_if(spark: SparkSession, args: Namespace) -> None:
    """Predict every link's travel time after widening or closing some roads."""
    tables = DataFolder(spark, args.data_dir)
    outcome = road_changes.what_if_road_changes(
        tables.traversals,
        tables.link_nodes,
        tables.link_metadata,
        road_changes.scan_road_changes(spark, args.changes),
        features=FeatureSet(args.levels),
        seed=args.seed,
    )
    write_table(outcome, args.output).filter("effect <> 'none'").show(MAX_DISPLAY_ROWS)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current with the Parquet files that arrive in a folder."""
    table = _build_live_table(spark, args)
    table.follow(args.source, args.files_per_batch, args.every).awaitTermination()
    table.read().show(MAX_DISPLAY_ROWS)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet delivery into a live table. The same path counts only once."""
    table = _build_live_table(spark, args)
    rows = spark.read.schema(table.source_schema).parquet(args.source)
    table.apply(
        rows.select(table.inputs), Delivery(files.qualify_path(spark, args.source))
    )
    table.read().show(MAX_DISPLAY_ROWS)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables. The command 'list' names them."""
    result = all_queries()[args.name](spark, args.data_dir)
    (write_table(result, args.output) if args.output else result).show(MAX_DISPLAY_ROWS)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``run`` to its function."""
    parser = ArgumentParser(prog="linktime", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *shared: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for argument in shared:
            added.add_argument(argument, **_ARGUMENTS[argument])
        added.set_defaults(run=run)
        return added

    def live_command(run: Command, tables: Sequence[str]) -> ArgumentParser:
        added = command(run, "--output", "--levels")
        added.add_argument("table", choices=tables)
        added.add_argument("source", help="Parquet traversals, or logged predictions")
        added.add_argument(
            "--duration", default=WINDOW_SECONDS, **_ARGUMENTS["duration"]
        )
        added.add_argument("--metadata", help="link attributes, for alerts and scores")
        added.add_argument("--model", help="a saved network model, for scores")
        return added

    windowed = ("traversals", "duration", "--output", "--levels")
    command(
        network,
        "metadata",
        *windowed,
        "--if-stored",
        "--seed",
        "--learner",
        "--with-ratios",
    )

    options = command(per_link, "metadata", *windowed, "--if-stored", "--seed")
    options.add_argument(
        "--links", required=True, help="text file with one link id per line"
    )

    options = command(hourly, "--output", "--learner", "--seed")
    options.add_argument("path", help="hourly link statistics")
    options.add_argument("--format", choices=hourly_model.FORMATS, default="csv")
    options.add_argument(
        "--normalize", action="store_true", help="scale rows to unit length"
    )
    options.set_defaults(learner="linear", seed=HOURLY_SEED)

    options = command(score, "metadata", "traversals", "--output")
    options.add_argument(
        "--model", required=True, help="folder of a saved network model"
    )
    options.add_argument(
        "--since", type=int, help="leave out windows before this clock time"
    )

    options = command(window_stats, *windowed, "--if-stored")
    options.add_argument(
        "--single-file", action="store_true", help="for small exports only"
    )

    command(training_table, "metadata", *windowed)

    options = command(what_if, "data_dir", "--output", "--levels", "--seed")
    options.add_argument(
        "changes", help="CSV with the header link_id,added_lanes,closed"
    )

    options = live_command(follow, _MERGED_TABLES + _STREAM_ONLY_TABLES)
    options.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    options.add_argument("--files-per-batch", type=int)
    live_command(deliver, _MERGED_TABLES)

    options = command(query)
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument("data_dir", **_ARGUMENTS["data_dir"])
    options.add_argument("--output", help="write the result there as Parquet")

    commands.add_parser("list", help="Name the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session that ``spark-submit`` has set up, or else in a local one."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in all_queries().items():
            print(f"{name}: {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linktime").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("linktime")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        args.run(spark, args)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"linktime: {error}") from error
    finally:
        discard_scratch(spark)
        spark.stop()


def _build_live_table(spark: SparkSession, args: Namespace) -> LiveTable:
    def metadata() -> DataFrame:
        return scan_link_metadata(spark, _get_required_option(args, "metadata"))

    folder = args.output
    builders = {
        "ingest": lambda: TraversalIngest(spark, folder, args.levels),
        "window-stats": lambda: LiveWindowStats(
            spark, folder, args.duration, args.levels
        ),
        "scores": lambda: LiveWindowScores(
            spark, folder, _get_required_option(args, "model"), metadata()
        ),
        "alerts": lambda: LiveCongestionAlerts(spark, folder, metadata()),
        "trips": lambda: LiveTrips(spark, folder),
        "latest-predictions": lambda: LatestPredictions(spark, folder),
        "link-state": lambda: LiveLinkState(spark, folder),
        "model-error": lambda: LiveModelError(spark, folder),
    }
    return builders[args.table]()


def _get_required_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise ValueError(f"the table {args.table} needs --{option}")
    return getattr(args, option)


def _show_reports(run: Run) -> None:
    for name, report in run.reports.items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
    print(f"The results are in {run.folder}")
