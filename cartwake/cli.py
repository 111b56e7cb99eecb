"""Command-line interface: ``python -m cartwake <job> <source> [options]``. Job keyword parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from cartwake.jobs import get_all_jobs
from cartwake.session import build_session
from cartwake.sinks.targets import open_target
from cartwake.sources.feeds import CONTINUOUS_CONFIG, StreamConfig

# Help text is shared because an option has the same meaning in every job that accepts it.
_OPTION_HELP = {
    "ads": "ads to keep per day and area",
    "as_list": 'write [{"3":9},{"1":5}] instead of {"3":9,"1":5}',
    "bans": "source of the blacklist, if it lies elsewhere",
    "bucket": "seconds in a bucket of click time",
    "categories": "categories to rank",
    "cut_off": "the moment before which actions count, as yyyy-MM-dd HH:mm:ss",
    "damping": "share of a product's score that follows its links",
    "database": "catalog database to write to",
    "day": "the day, as yyyy-MM-dd",
    "days": "days within which a user counts as coming back",
    "delivery": "number of this delivery, from 0",
    "deviations": "standard errors below the earlier rate that make a drop",
    "echo": "also print every line that is added to the report table",
    "edits": "source of the blacklist edits, if they lie elsewhere",
    "factor": "multiple of the usual clicks that makes a spike",
    "flow": "page ids in order",
    "folds": "groups of users that are each scored by a model of the others",
    "grace_seconds": "how long after its end an hour is closed",
    "history_days": "days to learn from",
    "holdout_start": "first day that is predicted and not learned from",
    "home_page": "page to measure from",
    "keywords": "keywords to keep per day, or per keyword that they follow",
    "late_after_seconds": "delay above which a click is late",
    "length": "pages in a path",
    "location": "folder for the database, if it has to be created",
    "lookback_seconds": "how long an ad click can lead to something",
    "max_length": "most pages in a sequence",
    "min_baskets": "fewest baskets that must contain a set",
    "min_clicks": "fewest clicks to qualify",
    "min_gaps": "fewest gaps between clicks that a user must have",
    "min_orders": "fewest orders that must contain a pair",
    "min_products": "fewest distinct products that a user must have clicked",
    "min_sessions": "fewest sessions that must contain a sequence",
    "min_share": "least share of a page's moves that makes a link",
    "min_similarity": "least Jaccard similarity",
    "min_slots": "fewest simultaneous clicks that link two users",
    "min_support": "least share of all baskets or sessions",
    "neighbours": "neighbours to list per product",
    "new_from": "first booking date of the second delivery",
    "paths": "paths to rank",
    "pause_seconds": "longest gap that does not end a visit or session",
    "preview": "rows of each table to print",
    "products": "products to keep per area or user",
    "quarantine": "where rejected rows go: a folder, database:<name> or a JDBC URL",
    "recall": "least share of the true nearest neighbours that the search must find",
    "recent_days": "days before the cut-off whose clicks count",
    "segments": "most segments to form",
    "sessions": "sessions to keep per category",
    "settings": "JSON with startDate, endDate and targetPageFlow",
    "share": "share of all clicks from which a product must be reported",
    "slide": "seconds between the starts of windows",
    "sort_by_date": "sort the actions, so that date ranges can skip files",
    "span_seconds": "length of a burst",
    "store": "folder of the job's tables and checkpoints; give the same one again to resume",
    "strict": "fail at the first row that cannot be read",
    "table": "name of the table to write",
    "target": "where to write: a folder, database:<name> or a JDBC URL; for records, a folder or kafka://...",
    "task_id": "identifier of the run, instead of a new UUID",
    "threshold": "clicks on one ad in one day that get a user banned",
    "thresholds": "ban thresholds to compare",
    "url": "JDBC URL of the report database",
    "vocabulary": "path of a tokenizer's JSON file",
    "waits": "waits to compare, in seconds",
    "watch_mirror": "also honour bans and pardons that are made directly in Redis",
    "window": "seconds in a window",
    "within_seconds": "how soon the second event must follow the first",
}


def _get_job_parameters(
    job_func: Callable[..., DataFrame],
) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each job parameter after ``spark`` and ``source``."""
    type_hints = get_type_hints(job_func)
    parameters = list(inspect.signature(job_func).parameters.values())[2:]
    return [
        (parameter.name, type_hints[parameter.name], parameter.default)
        for parameter in parameters
    ]


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--channel",
        help="the ad log's text folder, or kafka://<brokers>/<topic>[?group.id=...]",
    )
    parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all available input is processed",
    )
    parser.add_argument(
        "--batch-seconds",
        type=int,
        default=CONTINUOUS_CONFIG.batch_seconds,
        help="(default: %(default)s)",
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="most files, or records of a topic, in one batch",
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    if param_type is StreamConfig:
        _add_stream_options(parser)
        return
    flag = "--" + name.replace("_", "-")
    help_suffix = "" if default is None else " (default: %(default)s)"
    common_kwargs = {"default": default, "help": _OPTION_HELP[name] + help_suffix}
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif get_origin(param_type) is Sequence:
        parser.add_argument(
            flag, type=get_args(param_type)[0], nargs="+", **common_kwargs
        )
    else:
        parser.add_argument(
            flag, type=(get_args(param_type) or [param_type])[0], **common_kwargs
        )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="cartwake", description="Clickstream and ad-click analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_func in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(function=job_func)
        subparser.add_argument(
            "source",
            help="a folder of <table>.parquet, database:<name>, or a single table",
        )
        for option in _get_job_parameters(job_func):
            _add_option(subparser, *option)
        subparser.add_argument(
            "--output", help="also store the result under the job's name in this target"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: %(default)s)",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not give one"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    return parser


def get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job."""

    def build_stream_config() -> StreamConfig:
        return StreamConfig(
            args.channel, not args.catch_up, args.batch_seconds, args.max_per_batch
        )

    parameters = _get_job_parameters(args.function)
    return {
        name: (
            build_stream_config() if param_type is StreamConfig else getattr(args, name)
        )
        for name, param_type, _ in parameters
    }


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write and print its result according to ``--output`` and ``--show``."""
    result_df = args.function(spark, args.source, **get_job_options(args))
    if args.output:
        result_df = open_target(spark, args.output).replace(args.job, result_df)
    if args.show:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(f"cartwake {args.job}", args.master, dict(args.conf)) as spark:
        run(spark, args)
