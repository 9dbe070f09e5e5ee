"""Command-line interface with one subcommand per job. Paths ending in .csv use CSV; all others use Parquet."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from posixpath import normpath

from pyspark.sql import SparkSession

from tickerloom.functions.metrics import DEFAULT_CAPITAL
from tickerloom.jobs import (
    backtest,
    clean,
    collect,
    export,
    features,
    research,
    sentiment,
    study,
    train,
    updates,
)
from tickerloom.jobs.imports import import_exports
from tickerloom.jobs.universes import study_universes
from tickerloom.operators.date_formats import DATE_FORMATS
from tickerloom.operators.folds import Schedule
from tickerloom.operators.forest import Forest
from tickerloom.operators.headlines import NEWS_END, NEWS_START
from tickerloom.operators.portfolio import TOP_N
from tickerloom.operators.significance import TrialConfig
from tickerloom.plans.catalog import QUERIES
from tickerloom.runtime.filesystem import stored_bytes
from tickerloom.runtime.session import build_session
from tickerloom.runtime.sizing import scale_shuffle_partitions
from tickerloom.sources.bar_files import COLLECTION_END, COLLECTION_START
from tickerloom.sources.tables import (
    MissingColumnError,
    MissingInputError,
    UnsafeOverwriteError,
    write_table,
)
from tickerloom.streaming.launch import STREAMS, run_stream

# Maps each job parameter name to the settings dataclass that groups its CLI options.
_SETTINGS_CLASSES = {"forest": Forest, "schedule": Schedule, "chance": TrialConfig}

AddCommand = Callable[..., argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On a missing input or unsafe overwrite, exit with a message instead of a traceback."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    master = arguments.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    input_paths = _get_input_paths(arguments)
    output_path = arguments.get("output_path")
    if output_path and normpath(output_path) in map(normpath, input_paths):
        raise SystemExit(
            f"{output_path} cannot be both read and replaced. Choose another output path."
        )
    spark = build_session(master)
    scale_shuffle_partitions(
        spark, sum(stored_bytes(spark, path) for path in input_paths)
    )
    try:
        job(spark, **build_job_kwargs(arguments))
    except (
        MissingInputError,
        MissingColumnError,
        UnsafeOverwriteError,
        train.TrainingStopped,
    ) as error:
        raise SystemExit(str(error)) from None


def build_job_kwargs(options: Mapping[str, object]) -> dict[str, object]:
    """Convert parsed options to job keyword arguments, grouping related options into settings objects."""
    kwargs = dict(options)
    for parameter, settings_cls in _SETTINGS_CLASSES.items():
        if values := {
            field.name: kwargs.pop(field.name)
            for field in fields(settings_cls)
            if field.name in kwargs
        }:
            kwargs[parameter] = settings_cls(**values)
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="command").add_parser
    )
    for add_commands in (
        _add_data_commands,
        _add_model_commands,
        _add_analysis_commands,
        _add_update_commands,
    ):
        add_commands(command)
    return parser


def _add_data_commands(command: AddCommand) -> None:
    period = {"start": COLLECTION_START, "end": COLLECTION_END}
    subparser = command(
        "collect", collect.collect_bars, "landing_dir", "output_path", **period
    )
    subparser.add_argument(
        "--tickers", nargs="+", help="default: every ticker that has landed"
    )
    command("collect-news", collect.collect_news, "landing_dir", "output_path")
    subparser = command("clean", clean.clean_bars, "raw_path", "output_path")
    subparser.add_argument("--date-formats", nargs="+", default=())
    subparser = command("import", import_exports)
    subparser.add_argument("exports", nargs="+")
    subparser.add_argument("output_path")
    subparser.add_argument(
        "--date-formats", nargs="+", default=DATE_FORMATS, help="default: %(default)s"
    )
    command("store", clean.store_by_year, "stage_path", "output_path")
    command("export", export.export_table, "table_path", "output_path", by_date=False)

    options = {"start": NEWS_START, "end": NEWS_END, "full_rules": False}
    subparser = command(
        "sentiment",
        sentiment.build_sentiment,
        "headlines_path",
        "lexicon_path",
        **options,
    )
    subparser.add_argument("modifiers_path", nargs="?")
    subparser.add_argument("output_path")
    subparser.add_argument("--date-formats", nargs="+", default=())
    command(
        "features",
        features.build_features,
        "panel_path",
        "sentiment_path",
        "output_path",
    )
    command(
        "latest",
        features.publish_latest_features,
        "panel_path",
        "sentiment_path",
        "output_path",
    )
    period = {"news_start": NEWS_START, "news_end": NEWS_END}
    command(
        "as-known",
        features.build_features_as_known,
        "data_dir",
        "output_path",
        **period,
    )
    subparser = command(
        "check-merge",
        sentiment.check_merge,
        "features_path",
        "sentiment_path",
        "output_path",
    )
    subparser.add_argument("--ticker", help="whose first rows to show")


def _add_model_commands(command: AddCommand) -> None:
    command(
        "folds",
        features.store_fold_datasets,
        "features_path",
        "output_path",
        settings=[Schedule],
    )
    command(
        "train",
        train.train_walk_forward,
        "features_path",
        "output_path",
        settings=[Forest, Schedule],
    )
    paths = ("features_path", "latest_path", "model_path", "output_path")
    command(
        "pick",
        train.pick_next_day,
        *paths,
        settings=[Forest],
        train_days=Schedule().train_days,
        top_n=TOP_N,
    )

    options = {
        "news_start": NEWS_START,
        "news_end": NEWS_END,
        "top_n": TOP_N,
        "resume": False,
    }
    subparser = command(
        "run", _run, "data_dir", "output_dir", settings=[Forest, Schedule], **options
    )
    subparser.add_argument(
        "--stop-after-folds", type=int, help="stop once this many more folds are stored"
    )


def _add_analysis_commands(command: AddCommand) -> None:
    command(
        "scores", backtest.prepare_scores, "scores_path", "panel_path", "output_path"
    )
    command(
        "backtest",
        backtest.backtest_predictions,
        "predictions_path",
        "output_path",
        top_n=TOP_N,
    )
    paths = ("predictions_path", "portfolio_path", "output_dir")
    command("report", backtest.publish_report, *paths, capital=DEFAULT_CAPITAL)
    paths = ("predictions_path", "output_path")
    command(
        "attribute",
        backtest.attribute_alpha,
        *paths,
        top_n=TOP_N,
        capital=DEFAULT_CAPITAL,
    )
    command(
        "significance",
        backtest.compare_with_chance,
        *paths,
        settings=[TrialConfig],
        top_n=TOP_N,
    )
    subparser = command("study", study.study_returns, "panel_path", "output_dir")
    subparser.add_argument(
        "--tickers", nargs="+", default=(), help="default: every ticker"
    )
    command("universes", study_universes, "panel_path", "watchlists_path", "output_dir")
    command(
        "matrices",
        study.publish_return_matrices,
        "panel_path",
        "watchlists_path",
        "output_path",
    )

    subparser = command("query", _run_query)
    summaries = (
        f"  {name:28}{_get_help_text(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    subparser.epilog = "\n".join(["queries:", *summaries])
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument("--output-path", help="default: show the first rows")
    subparser.add_argument(
        "--tree-count", type=int, help="for the queries that compare forests"
    )
    subparser.add_argument("--tickers", nargs="+", help="for the pivot")


def _add_update_commands(command: AddCommand) -> None:
    command("upsert", updates.upsert_downloads, "data_dir", "landing_dir", "store_path")
    command(
        "backfill", updates.backfill_sentiment, "data_dir", "landing_dir", "store_path"
    )
    subparser = command("refresh", updates.refresh_features, "data_dir", "store_path")
    subparser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="take in only what arrived before this UTC time",
    )

    subparser = command("stream", run_stream)
    subparser.add_argument("name", choices=STREAMS)
    for path in ("inbox", "store_path"):
        subparser.add_argument(path)
    subparser.add_argument(
        "--data-dir",
        required=True,
        help="the delivered tables that the stream is joined with",
    )
    subparser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up and stop",
    )


def _add_command(
    add_parser: AddCommand,
    name: str,
    job: Callable,
    *paths: str,
    settings: Sequence[type] = (),
    **options: object,
) -> argparse.ArgumentParser:
    """Register ``job`` as a subcommand with positional ``paths``. ``options`` maps flag names to their defaults."""
    description = _get_help_text(job)
    subparser = add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    for path in paths:
        subparser.add_argument(path)
    options |= {
        field.name: field.default
        for settings_cls in settings
        for field in fields(settings_cls)
    }
    for option, default in options.items():
        flag = f"--{option.replace('_', '-')}"
        if isinstance(default, bool):
            subparser.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            subparser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )
    return subparser


def _get_input_paths(arguments: Mapping[str, object]) -> list[str]:
    names = [
        name
        for name in arguments
        if name.endswith(("_path", "_dir")) and not name.startswith("output_")
    ]
    return [str(arguments[name]) for name in names if arguments[name]] + list(
        arguments.get("exports", ())
    )


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    resume: bool,
    stop_after_folds: int | None,
    **settings,
) -> None:
    """Run every stage, from raw bars and headlines to the backtested portfolio."""
    research.run_research(
        spark,
        data_dir,
        output_dir,
        research.ResearchSettings(**settings),
        resume,
        stop_after_folds,
    )


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str | None,
    **options: object,
) -> None:
    """Run a predefined query on a directory of input tables."""
    query_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise SystemExit(
            f"{name} does not take --{min(unsupported).replace('_', '-')}."
        )
    result = QUERIES[name](spark, data_dir, **query_kwargs)
    if output_path:
        write_table(result, output_path)
    else:
        result.show()
