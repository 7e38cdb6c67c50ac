"""The options of each command."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

import pricewright
from pricewright.cli import commands
from pricewright.operators.splitting import SEED, TRAIN_PERCENT
from pricewright.plans.catalog import all_queries
from pricewright.streaming.runner import DEFAULT_INTERVAL


def build_parser() -> ArgumentParser:
    """A parser whose result holds the chosen function of ``commands`` as ``command``."""
    parser = ArgumentParser(prog="pricewright", description=pricewright.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        options = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(command=command)
        for add_group in (*option_groups, _session):
            add_group(options)
        return options

    running = add(commands.run, _history, _split, _feed, _output, _record)
    training = add(commands.train, _history, _split, _models, _record)
    streaming = add(commands.stream, _models, _feed, _output, _record)
    scoring = add(commands.score, _models, _output)
    loading = add(commands.load, _history, _output, _record)
    add(commands.export, _history, _output, _record)
    add(commands.archive, _feed, _output)
    monitoring = add(commands.monitor, _models, _feed, _output, _record)
    add(commands.learn, _feed, _output, _record)
    add(commands.merge, _models, _feed, _output, _record)
    querying = add(commands.query)

    variants = streaming.add_mutually_exclusive_group()
    variants.add_argument(
        "--quarantine",
        help="put malformed lines into this folder instead of pricing them",
    )
    variants.add_argument(
        "--once", action="store_true", help="price each message_id only once"
    )
    variants.add_argument(
        "--follow-models",
        action="store_true",
        help="use the model in service when a line arrives",
    )
    for options in (running, variants):
        options.add_argument(
            "--failed-batches",
            help="set failed batches aside in this folder instead of stopping",
        )
    for options in (running, streaming):
        options.add_argument(
            "--preview",
            action="store_true",
            help="print five predictions of each batch",
        )
    training.add_argument(
        "--unless-worse",
        action="store_true",
        help="add no model that tests worse than the newest",
    )
    scoring.add_argument(
        "--table", required=True, help="a Parquet table with the features"
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on a value that is not exactly of its type",
    )
    monitoring.add_argument(
        "report",
        choices=["metrics", "hourly", "shift"],
        help="what to publish after each batch",
    )
    querying.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--tables", required=True, help="the folder of Parquet tables"
    )
    querying.add_argument("--output", help="write the whole result to this folder")
    return parser


def _session(options: ArgumentParser) -> None:
    options.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    _add_key_value_option(options, "--conf", "a Spark setting")


def _record(options: ArgumentParser) -> None:
    options.add_argument(
        "--fields",
        help="the record, such as 'town string, rooms int, rent double'; else a laptop",
    )
    options.add_argument("--features", nargs="+", help="the fields to predict from")
    options.add_argument("--label", help="the field to predict")


def _history(options: ArgumentParser) -> None:
    options.add_argument(
        "--history", required=True, help="a CSV file with a header, or a folder of them"
    )


def _split(options: ArgumentParser) -> None:
    options.add_argument(
        "--split",
        choices=["content", "random"],
        default="content",
        help="what decides a row's side",
    )
    options.add_argument(
        "--train-percent", type=int, default=TRAIN_PERCENT, help="default: %(default)s"
    )
    options.add_argument("--seed", type=int, default=SEED, help="default: %(default)s")


def _models(options: ArgumentParser) -> None:
    options.add_argument(
        "--models", required=True, help="the folder of the model table"
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="the folder to write to")


def _feed(options: ArgumentParser) -> None:
    options.add_argument(
        "--source",
        default="text",
        help="a streaming source: text (default), parquet, kafka, socket",
    )
    options.add_argument("--lines", help="the folder that a file source watches")
    _add_key_value_option(options, "--option", "an option of the source")
    options.add_argument(
        "--checkpoint",
        required=True,
        help="the folder that keeps the stream's progress",
    )
    options.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="the time between batches; default: %(default)s",
    )
    options.add_argument(
        "--drain",
        action="store_true",
        help="stop once the lines that are there have been dealt with",
    )


def _add_key_value_option(options: ArgumentParser, flag: str, description: str) -> None:
    def setting(text: str) -> tuple[str, str]:
        name, equals, value = text.partition("=")
        if not equals:
            raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
        return name, value

    options.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=description,
    )
