"""Command-line interface. Run ``python -m deskroute --help`` to list the commands."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskroute import plans, streaming
from deskroute.errors import DeskrouteError, ModelNotFound
from deskroute.models.algorithms import ALGORITHMS, DEFAULT_ALGORITHM
from deskroute.models.base import Model
from deskroute.plans.assignments import AssignmentTable
from deskroute.plans.builds import retrain
from deskroute.plans.corpus import merge_closures, validate
from deskroute.plans.routing import route_backlog
from deskroute.runtime.sizing import repartition_if_small
from deskroute.schemas import (
    INCOMING_TICKET_SCHEMA,
    TICKET_SCHEMA,
    TICKET_MESSAGE_SCHEMA,
    TICKET_UPDATE_SCHEMA,
)
from deskroute.settings import resolve_labeled_source, load_settings, open_labeled
from deskroute.sources.build_log import SessionLog
from deskroute.sources.exported_models import export_stored_model
from deskroute.sources.legacy_models import import_model
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import read_files, read_stop_list, stream_files
from deskroute.sources.versioned_table import replace_table
from deskroute.streaming import monitoring
from deskroute.streaming.ingest import ingest, read_json_ticket_stream
from deskroute.streaming.learning import update_model
from deskroute.streaming.live import Live
from deskroute.streaming.replies import ReplyOutbox
from deskroute.streaming.router import Schedule, single_model_schedule
from deskroute.streaming.routing import TicketOutbox
from deskroute.streaming.service import Service

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Fair scheduling keeps a concurrent model build from starving routing of cores.
_FAIR_SCHEDULER_CONF = {"spark.scheduler.mode": "FAIR"}

_OPTIONS = {
    "source": {
        "help": "input path; labelled tickets may also come from a .toml settings file"
    },
    "models": {"help": "folder of the model store"},
    "folder": {"help": "model folder saved by Spark ML"},
    "name": {"help": "name of a stored model"},
    "stop-words": {"help": "Parquet table with a column 'word', or a .txt file"},
    "output": {"help": "folder for the results"},
    "progress": {"help": "folder in which a stream keeps its position"},
    "tickets": {"help": "path of the incoming tickets"},
    "updates": {"help": "path of the ticket updates"},
    "algorithm": {"choices": list(ALGORITHMS), "default": DEFAULT_ALGORITHM},
    "session-id": {"type": int, "help": "log the build's steps under this id"},
    "build-log": {
        "help": "folder of the build log (default: _build_log in the model store)"
    },
    "settings": {"help": "TOML file with the service's settings"},
    "every": {
        "type": float,
        "help": "keep running, looking for input every so many seconds",
    },
    "job": {"help": "name of a job, as listed by 'jobs'"},
    "data": {"help": "folder that holds the tables"},
}


def _build(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate, fit, save, evaluate and publish a model; stop words enable text cleaning."""
    session_log = None
    if args.session_id is not None:
        session_log = SessionLog(
            spark, args.build_log or f"{args.models}/_build_log", args.session_id
        )
    source = partial(open_labeled, spark, resolve_labeled_source(args.source))
    stop_list = read_stop_list(spark, args.stop_words) if args.stop_words else None
    result = retrain(
        source, ModelStore(spark, args.models), args.algorithm, session_log, stop_list
    )
    print(json.dumps(result.report()))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Publish the latest version of the named model for serving."""
    store = ModelStore(spark, args.models)
    store.publish(store.find(args.name))


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import a saved Spark ML model into the model store under the given name."""
    ModelStore(spark, args.models).save(args.name, import_model(spark, args.source))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the latest version of the named model in native Spark ML format."""
    print(export_stored_model(ModelStore(spark, args.models), args.name, args.output))


def _route_imported(spark: SparkSession, args: Arguments) -> None:
    """Route a backlog of tickets with a model loaded directly from a Spark ML directory."""
    tickets = repartition_if_small(
        read_files(spark, args.source, INCOMING_TICKET_SCHEMA)
    )
    model = import_model(spark, args.folder)
    stop_list = read_stop_list(spark, args.stop_words)
    route_backlog(tickets, model, stop_list, args.output)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate the labelled table and write its valid rows, quarantined rows and findings."""
    result = validate(
        open_labeled(spark, resolve_labeled_source(args.source)), args.output
    )
    replace_table(result.findings, f"{args.output}/findings")
    if not result.passed:
        raise DeskrouteError("the labelled table cannot be trained on")


def _route(spark: SparkSession, args: Arguments) -> None:
    """Route a backlog of tickets in one batch, overwriting the output."""
    tickets = repartition_if_small(
        read_files(spark, args.source, INCOMING_TICKET_SCHEMA)
    )
    route_backlog(
        tickets,
        _model(spark, args),
        read_stop_list(spark, args.stop_words),
        args.output,
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Route a batch of tickets and upsert the results into the current assignments table."""
    batch = read_files(spark, args.source, INCOMING_TICKET_SCHEMA)
    stop_list = read_stop_list(spark, args.stop_words)
    AssignmentTable(spark, args.output).merge(batch, _model(spark, args), stop_list)


def _merge_closed(spark: SparkSession, args: Arguments) -> None:
    """Merge tickets closed by staff into a stored copy of the labelled table."""
    merge_closures(
        read_files(spark, args.source, TICKET_SCHEMA),
        read_files(spark, args.tickets, INCOMING_TICKET_SCHEMA),
        read_files(spark, args.updates, TICKET_UPDATE_SCHEMA),
        args.output,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Route a ticket stream using the store's release schedule, or the named model if given."""
    store = ModelStore(spark, args.models)
    TicketOutbox(spark, args.output, args.progress).route(
        stream_files(spark, args.source, INCOMING_TICKET_SCHEMA),
        store,
        read_stop_list(spark, args.stop_words),
        _schedule(store, args),
        _live(args),
    )


def _answer(spark: SparkSession, args: Arguments) -> None:
    """Parse and reply to incoming broker messages, using the same model selection as 'stream'."""
    store = ModelStore(spark, args.models)
    ReplyOutbox(spark, args.output, args.progress).answer(
        stream_files(spark, args.source, TICKET_MESSAGE_SCHEMA),
        store,
        read_stop_list(spark, args.stop_words),
        _schedule(store, args),
        _live(args),
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON Lines tickets into a table partitioned by day, deduplicating messages."""
    ingest(read_json_ticket_stream(spark, args.source), args.output)


def _learn(spark: SparkSession, args: Arguments) -> None:
    """Update and publish the Naive Bayes model as labelled tickets arrive."""
    labeled = stream_files(spark, args.source, TICKET_SCHEMA)
    update_model(labeled, args.progress, ModelStore(spark, args.models))


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Track hourly load, reporter bursts and daily accuracy from 'stream' or 'serve' output."""
    routed = TicketOutbox(spark, args.source).follow_routed()
    updates = stream_files(spark, args.updates, TICKET_UPDATE_SCHEMA)
    monitoring.update_assignee_load(routed, f"{args.output}/load")
    monitoring.update_routing_accuracy(routed, updates, f"{args.output}/accuracy")
    monitoring.update_reporter_bursts(routed, f"{args.output}/bursts")


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Run the full service: process build commands and route incoming tickets."""
    service = Service(spark, load_settings(args.settings))
    if trigger := _live(args):
        with service.running(trigger):
            trigger.stop.wait()
    else:
        service.catch_up()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a job or report on a table directory, then write the result or show its first rows."""
    if args.job not in jobs():
        raise DeskrouteError(f"there is no job {args.job!r}; see the command 'jobs'")
    result = jobs()[args.job](spark, args.data)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


def _schedule(store: ModelStore, args: Arguments) -> Schedule:
    return (
        single_model_schedule(store.find(args.name))
        if args.name
        else ModelStore.releases
    )


def _live(args: Arguments) -> Live | None:
    return None if args.every is None else Live(args.every)


def _model(spark: SparkSession, args: Arguments) -> Model:
    store = ModelStore(spark, args.models)
    model = store.load(args.name) if args.name else store.load_served()
    if model is None:
        raise ModelNotFound(f"{args.models} serves no model; build or load one first")
    return model


# Maps each command to its handler and options. Options in brackets are optional.
_COMMANDS = {
    "build": (
        _build,
        "source models [algorithm] [stop-words] [session-id] [build-log]",
    ),
    "load": (_load, "models name"),
    "import": (_import, "source models name"),
    "export": (_export, "models name output"),
    "route-imported": (_route_imported, "folder source stop-words output"),
    "validate": (_validate, "source output"),
    "route": (_route, "source models [name] stop-words output"),
    "upsert": (_upsert, "source models [name] stop-words output"),
    "merge-closed": (_merge_closed, "source tickets updates output"),
    "stream": (_stream, "source models [name] stop-words output progress [every]"),
    "answer": (_answer, "source models [name] stop-words output progress [every]"),
    "ingest": (_ingest, "source output [every]"),
    "learn": (_learn, "source models progress [every]"),
    "monitor": (_monitor, "source updates output [every]"),
    "serve": (_serve, "settings [every]"),
    "run": (_run, "job data [output]"),
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskroute", description="Route tickets with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs and reports that 'run' takes.")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, every=None)
        for option in options.split():
            flag = option.strip("[]")
            subparser.add_argument(
                f"--{flag}", required=flag == option, **_OPTIONS[flag]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskroute").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"deskroute {args.command}")
    spark = (
        SparkSession.getActiveSession()
        or builder.config(map=_FAIR_SCHEDULER_CONF).getOrCreate()
    )
    try:
        args.action(spark, args)
        while args.every is not None:
            time.sleep(args.every)
            args.action(spark, args)
    except DeskrouteError as error:
        logger.error("%s", error)
        return 1
    return 0
