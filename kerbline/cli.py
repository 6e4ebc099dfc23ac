"""Command-line interface for the scheduled jobs. Each command writes its tables and prints a short JSON report."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.lake.batch import LAYERS, rebuild_lake, run_batch
from kerbline.lake.bronze import ingest_feed, read_bronze
from kerbline.lake.incremental import run_cycle
from kerbline.lake.silver import read_silver
from kerbline.ml.anomaly.detector import run_detection
from kerbline.ml.anomaly.live import score_feed
from kerbline.ml.dataset.build import build_dataset, load_dataset
from kerbline.ml.dataset.features import build_feature_table
from kerbline.ml.forecasts import run_forecast
from kerbline.ml.laps.models import run_lap_models
from kerbline.ml.regression import FOREST_DEPTH, with_forest_depth
from kerbline.ml.wear.features import HORIZON_EVENTS
from kerbline.ml.wear.models import run_wear_models
from kerbline.plans.pace import BASE_LAP_SEC
from kerbline.plans.races import TireRules
from kerbline.plans.search import SearchSettings, run_search
from kerbline.quality.audits import run_audits
from kerbline.runs.inputs import read_records, read_runs
from kerbline.runs.ranking import run_leaderboards
from kerbline.runs.verdicts import audit_runs
from kerbline.session import build_session
from kerbline.sources.feed import (
    archived_feed,
    archived_feed_from_end,
    kafka_feed,
    kafka_options,
    send_to_kafka,
)
from kerbline.sources.landing import read_landing
from kerbline.sources.tables import read_table
from kerbline.stores.ingest import Stores
from kerbline.streaming.gate import append_documents, run_gate
from kerbline.streaming.signals import publish_signals, send_signals

Options = argparse.Namespace

STREAMS: dict[str, Callable[[DataFrame, str, bool], StreamingQuery]] = {
    "bronze": ingest_feed,
    "gate": run_gate,
    "documents": append_documents,
    "signals": publish_signals,
    "anomalies": score_feed,
}


def _records(report_df: DataFrame) -> list[dict]:
    return report_df.toArrow().to_pylist()


def _read_feed(spark: SparkSession, options: Options) -> DataFrame:
    if options.kafka:
        consumer_settings = options.batch_messages, options.allow_loss
        return kafka_feed(
            spark,
            kafka_options(
                options.kafka, options.source, options.start, *consumer_settings
            ),
        )
    if options.start == "latest":
        return archived_feed_from_end(spark, options.source, options.output)
    return archived_feed(spark, options.source)


def batch(spark: SparkSession, options: Options) -> object:
    """Build a lake from a .jsonl file or a directory tree of .jsonl files."""
    return run_batch(spark, options.source, options.output, options.layer)


def rebuild(spark: SparkSession, options: Options) -> object:
    """Rebuild Silver, quarantine and Gold from the Bronze table of a lake, regardless of how it was ingested."""
    return rebuild_lake(spark, options.source, options.output)


def cycle(spark: SparkSession, options: Options) -> object:
    """Incrementally process a feed's new messages through Bronze, Silver and Gold."""
    return run_cycle(_read_feed(spark, options), options.output)


def stream(spark: SparkSession, options: Options) -> object:
    """Run one streaming job on a feed."""
    if options.publish:
        if options.job != "signals" or options.batch_messages:
            raise ValueError(
                "--publish goes with --job signals, and not with --batch-messages"
            )
        send = partial(
            send_to_kafka, servers=options.publish[0], topic=options.publish[1]
        )
        query = send_signals(
            _read_feed(spark, options), options.output, send, options.live
        )
    else:
        query = STREAMS[options.job](
            _read_feed(spark, options), options.output, options.live
        )
    query.awaitTermination()
    return {"last_batch": query.lastProgress["batchId"]}


def store(spark: SparkSession, options: Options) -> object:
    """Load .jsonl files into the event, session and anomaly stores."""
    return _records(
        Stores(spark, options.output).ingest(read_landing(spark, options.source))
    )


def audit(spark: SparkSession, options: Options) -> object:
    """Audit the Bronze table of a lake."""
    return _records(
        run_audits(read_bronze(spark, options.source), options.output)["scorecard"]
    )


def features(spark: SparkSession, options: Options) -> object:
    """Build the event feature table from the Silver table of a lake."""
    tables = build_dataset(
        build_feature_table(read_silver(spark, options.source)), options.output
    )
    return {name: _records(tables[name]) for name in ("splits", "verdict")}


def anomalies(spark: SparkSession, options: Options) -> object:
    """Fit the anomaly detector on the output of `features`, and score every event."""
    return _records(
        run_detection(load_dataset(spark, options.source), options.output)[
            "anomaly_summary"
        ]
    )


def lap_model(spark: SparkSession, options: Options) -> object:
    """Train lap-time models on the Silver table of a lake, and save the best one."""
    settings = with_forest_depth(options.forest_depth)
    return _records(
        run_lap_models(
            read_silver(spark, options.source), options.output, settings=settings
        )["metrics"]
    )


def wear_model(spark: SparkSession, options: Options) -> object:
    """Train tire-wear models on the Silver table of a lake, and save the best one."""
    settings = with_forest_depth(options.forest_depth)
    tables = run_wear_models(
        read_silver(spark, options.source),
        options.output,
        options.horizon,
        settings=settings,
    )
    return _records(tables["metrics"].filter("wheel = 'GLOBAL'"))


def forecast(spark: SparkSession, options: Options) -> object:
    """Apply a model saved by lap-model or wear-model to the Silver table of any lake."""
    return {
        "forecasts": run_forecast(
            read_silver(spark, options.source), options.model, options.output
        ).count()
    }


def search(spark: SparkSession, options: Options) -> object:
    """Find the best tire plans for the races in a directory of input tables."""
    compounds = {weather: names for weather, *names in options.compounds}
    settings = SearchSettings(
        options.keep,
        options.limit,
        options.base_lap,
        TireRules(compounds, options.dry_rule),
    )
    tables = run_search(
        read_table(spark, options.source, "race_configs"), options.output, settings
    )
    return dict(tables["search_report"].groupBy("status").count().collect())


def verdicts(spark: SparkSession, options: Options) -> object:
    """Audit the reported runs in a directory of input tables."""
    tables = audit_runs(
        read_runs(spark, options.source),
        read_records(spark, options.source),
        options.output,
    )
    return dict(tables["verdicts"].groupBy("severity").count().collect())


def rank(spark: SparkSession, options: Options) -> object:
    """Build the leaderboards from the output of `verdicts`, without auditing the runs again."""
    tables = run_leaderboards(
        spark.read.parquet(f"{options.source}/verdicts"), options.output, options.keep
    )
    return {name: table.count() for name, table in tables.items()}


COMMANDS = (
    batch,
    rebuild,
    cycle,
    stream,
    store,
    audit,
    features,
    anomalies,
    lap_model,
    wear_model,
    forecast,
    search,
    verdicts,
    rank,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for job in COMMANDS:
        commands[job] = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        commands[job].add_argument("source", help="what the job reads")
        commands[job].add_argument(
            "output", help="the folder in which the job keeps its tables"
        )
        commands[job].set_defaults(run=job)

    commands[batch].add_argument("--layer", choices=LAYERS, default="all")
    commands[stream].add_argument("--job", choices=STREAMS, required=True)
    commands[stream].add_argument(
        "--live", action="store_true", help="keep running, a batch every five seconds"
    )
    commands[stream].add_argument(
        "--publish",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="send signals to Kafka too",
    )
    for job in (cycle, stream):
        commands[job].add_argument(
            "--kafka",
            metavar="SERVERS",
            help="take source for a topic, not a Parquet archive",
        )
        commands[job].add_argument(
            "--start", choices=("earliest", "latest"), default="earliest"
        )
        commands[job].add_argument(
            "--batch-messages",
            type=int,
            help="the most that a batch takes from the topic",
        )
        commands[job].add_argument(
            "--allow-loss",
            action="store_true",
            help="go on if unread messages have expired",
        )
    for job in (lap_model, wear_model):
        commands[job].add_argument("--forest-depth", type=int, default=FOREST_DEPTH)
    commands[wear_model].add_argument(
        "--horizon", type=int, default=HORIZON_EVENTS, help="events to look ahead"
    )
    commands[forecast].add_argument(
        "--model", required=True, help="the folder of the saved model"
    )
    for job in (search, rank):
        commands[job].add_argument(
            "--keep", type=int, default=10, help="plans to keep per race"
        )
    add_search_arg = commands[search].add_argument
    add_search_arg(
        "--limit",
        type=int,
        help="count the valid plans of races with up to this many, and skip the others",
    )
    add_search_arg(
        "--base-lap",
        type=float,
        default=BASE_LAP_SEC,
        help="seconds per lap without fuel or wear",
    )
    add_search_arg(
        "--no-dry-rule",
        dest="dry_rule",
        action="store_false",
        help="let dry plans keep one compound",
    )
    add_search_arg(
        "--compounds",
        nargs="+",
        action="append",
        default=[],
        type=str.upper,
        metavar=("WEATHER", "COMPOUND"),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    print(json.dumps(options.run(build_session(), options), default=str))
