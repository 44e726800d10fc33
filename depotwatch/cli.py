"""The command line: watch the live topics, publish readings, or run a job on stored tables."""

import argparse
import inspect
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from threading import Event
from types import UnionType
from typing import get_args

from depotwatch import catalog
from depotwatch.config import DEFAULT_RULES, Rules, load_rules, apply_overrides
from depotwatch.plans.messages import publish
from depotwatch.scratch import workspace
from depotwatch.session import build_session
from depotwatch.sources.tables import READINGS, WAREHOUSES
from depotwatch.sources.topics import Topic, folder_topics, kafka_topics
from depotwatch.streaming.publish import publish_stream
from depotwatch.streaming.run import StreamRun

# Static tables that can be injected into streaming jobs, keyed by parameter name.
_TABLE_PARAMETERS = {"history": READINGS, "warehouses": WAREHOUSES}


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def _list(_: argparse.Namespace) -> None:
    for title, jobs in (
        ("watch", catalog.get_watch_jobs()),
        ("run", catalog.get_jobs()),
    ):
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:34}{catalog.get_description(job)}")


def _watch(args: argparse.Namespace) -> None:
    job = catalog.get_watch_jobs()[args.job]
    rules = _resolve_rules(args)
    params = _parse_parameters(job, args.set)
    tables = {
        name: table
        for name, table in _TABLE_PARAMETERS.items()
        if _has_parameter(job, name)
    }
    if tables and not args.data:
        raise UsageError(f"{args.job} needs --data")
    spark = build_session()
    params |= {name: table.read(spark, args.data) for name, table in tables.items()}
    topics = _build_topics(args, rules)
    stream_options = {"live": not args.once, "from_end": not args.from_start}
    with _graceful_shutdown() as stop_event, workspace(spark):
        with StreamRun.subscribe(
            spark, topics, args.out, rules, until=stop_event, **stream_options
        ) as run:
            job(run, **params)
            run.wait()
    if args.once and stop_event.is_set():
        raise SystemExit(
            "stopped before all messages were handled; start again to resume"
        )


def _publish(args: argparse.Namespace) -> None:
    rules = _resolve_rules(args)
    spark = build_session()
    topics = _build_topics(args, rules)
    if args.follow:
        with _graceful_shutdown() as stop_event:
            publish_stream(
                READINGS.stream(spark, args.data),
                topics,
                args.follow,
                rules,
                follow_until=stop_event,
            )
    else:
        publish(READINGS.read(spark, args.data), topics, rules)


def _run(args: argparse.Namespace) -> None:
    job = catalog.get_jobs()[args.job]
    if args.out and not _has_parameter(job, "out_dir"):
        raise UsageError(
            f"{args.job} keeps no tables of its own; use --save for its result"
        )
    options = {"rules": _resolve_rules(args), "out_dir": args.out}
    params = _parse_parameters(job, args.set) | {
        name: value for name, value in options.items() if _has_parameter(job, name)
    }
    spark = build_session()
    with workspace(spark):
        result_df = job(spark, args.data, **params)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=False)


@contextmanager
def _graceful_shutdown() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM. PySpark's own handler would interrupt the in-flight JVM call."""
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _has_parameter(func: Callable, param_name: str) -> bool:
    return param_name in inspect.signature(func).parameters


def _build_topics(args: argparse.Namespace, rules: Rules) -> dict[str, Topic]:
    options = dict(args.option)
    return (
        kafka_topics(args.kafka, rules, **options)
        if args.kafka
        else folder_topics(args.topics, rules, **options)
    )


def _resolve_rules(args: argparse.Namespace) -> Rules:
    """Load the ``--rules`` file, or the defaults if none is given, and apply command-line overrides."""
    overrides = {
        "temperature": (
            None
            if args.max_temperature is None
            else {"threshold": args.max_temperature}
        ),
        "humidity": (
            None if args.max_humidity is None else {"threshold": args.max_humidity}
        ),
        "tolerance": args.tolerance,
        "lateness": args.lateness,
    }
    try:
        rules = load_rules(args.rules) if args.rules else DEFAULT_RULES
        return apply_overrides(
            rules,
            {name: value for name, value in overrides.items() if value is not None},
        )
    except (OSError, TypeError, ValueError) as error:
        raise UsageError(f"bad rules: {error}") from error


def _parse_duration(text: str) -> timedelta:
    if not float(text) >= 0:
        raise ValueError("must not be negative")
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    timedelta: _parse_duration,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    Sequence[int]: _numbers,
}


def _parse_parameters(
    func: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse the ``--set`` values according to the function's type annotations."""
    parsers = {
        name: _PARSERS[param_type]
        for name, param in inspect.signature(func).parameters.items()
        for param_type in _get_union_members(param.annotation)
        if param_type in _PARSERS
    }
    values = {}
    for name, text in assignments:
        if name not in parsers:
            raise UsageError(
                f"cannot set {name}; this job takes {', '.join(parsers) or 'no parameters'}"
            )
        try:
            values[name] = parsers[name](text)
        except ValueError as error:
            raise UsageError(f"bad value for {name}: {error}") from error
    return values


def _get_union_members(annotation: object) -> tuple:
    return get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)


def _build_parser() -> argparse.ArgumentParser:
    repeatable_kwargs = {"action": "append", "default": []}
    assignment_kwargs = {
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
        **repeatable_kwargs,
    }

    rules_parser = argparse.ArgumentParser(add_help=False)
    add = rules_parser.add_argument
    add(
        "--rules",
        metavar="FILE",
        help="a TOML file with topics, limits, wording and other settings",
    )
    add("--max-temperature", type=int, help="highest value without alert")
    add("--max-humidity", type=int, help="highest value without alert")
    add("--tolerance", type=_parse_duration, help="seconds within which readings pair")
    add("--lateness", type=_parse_duration, help="seconds that a live reading may lag")

    params_parser = argparse.ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--set",
        help="a job's parameter; durations in seconds, times in ISO form",
        **assignment_kwargs,
    )

    topics_parser = argparse.ArgumentParser(add_help=False)
    source_group = topics_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topics", metavar="DIR", help="a folder with one Parquet folder per topic"
    )
    topics_parser.add_argument(
        "--option",
        help="an option for Spark's Kafka or file source",
        **assignment_kwargs,
    )

    parser = argparse.ArgumentParser(prog="depotwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("list", _list, "name the jobs and say what each is for")

    add = add_command(
        "watch",
        _watch,
        "run a job on the live topics until interrupted",
        topics_parser,
        rules_parser,
        params_parser,
    )
    add(
        "job",
        choices=catalog.get_watch_jobs(),
        metavar="JOB",
        nargs="?",
        default="monitor",
        help="default: monitor",
    )
    add(
        "--out",
        required=True,
        metavar="DIR",
        help="where outputs and progress go; use it again to resume",
    )
    add(
        "--data",
        metavar="DIR",
        help="the stored tables, for jobs that need the history or the registry",
    )
    add(
        "--from-start",
        action="store_true",
        help="on a first start, read the backlog too",
    )
    add("--once", action="store_true", help="handle the messages present, then stop")

    add = add_command(
        "publish",
        _publish,
        "send the stored readings to the topics",
        topics_parser,
        rules_parser,
    )
    add("--data", required=True, metavar="DIR", help="the stored tables")
    add(
        "--follow",
        metavar="DIR",
        help="go on sending the files added to the history, and keep progress here",
    )

    add = add_command(
        "run",
        _run,
        "run a job on stored tables and recorded topics",
        rules_parser,
        params_parser,
    )
    add("job", choices=catalog.get_jobs(), metavar="JOB")
    add("--data", required=True, metavar="DIR", help="the stored tables")
    add(
        "--out",
        metavar="DIR",
        help="where a job that maintains tables of its own keeps them",
    )
    add(
        "--save",
        metavar="DIR",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to show",
    )
    return parser
