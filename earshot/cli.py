"""Command-line interface. Run `earshot --help` for the available subcommands."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.prediction import LoadOptions, predict_from_files
from earshot.jobs.report import report_from_files
from earshot.jobs.scoring import score_files
from earshot.model.classifier import Settings
from earshot.model.search import FULL_SEARCH, SearchSpace
from earshot.plans.registry import get_named_queries
from earshot.session import build_session
from earshot.sources.catalogs import EPISODES, TRACKS
from earshot.sources.play_logs import LogFormat
from earshot.sources.sinks import write_table
from earshot.storage.progress import compute_input_signature
from earshot.streaming.batches import AVAILABLE_NOW_TRIGGER
from earshot.streaming.landing import load_log_files, open_log_tables, watch_log_folder

_FLAG_VALUES = {"null": None, "true": True, "false": False}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    options.run(build_session(options.master), options).show(options.show, truncate=40)


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    search_space = _build_search_space(options)
    load_options = LoadOptions(
        log_format=_build_log_format(options),
        kinds=(
            replace(TRACKS, file_prefix=options.track_prefix),
            replace(EPISODES, file_prefix=options.episode_prefix),
        ),
        sample_fraction=options.sample_fraction,
        max_catalog_files=options.max_catalog_files,
    )
    signature = compute_input_signature(spark, options.logs, options.catalog)
    return predict_from_files(
        spark,
        options.logs,
        options.catalog,
        options.output,
        search_space,
        load_options,
        signature,
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return score_files(
        spark, options.logs, options.trained, options.output, _build_log_format(options)
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return report_from_files(
        spark, options.logs, options.output, _build_log_format(options)
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    log_stream = watch_log_folder(spark, options.logs)
    load_log_files(
        log_stream, options.output, trigger, _build_log_format(options)
    ).awaitTermination()
    return open_log_tables(spark, options.output).files.read()


def _build_log_format(options: argparse.Namespace) -> LogFormat:
    return LogFormat(
        renames=dict(options.rename),
        missing_flag=_FLAG_VALUES[options.missing_flag],
        time_patterns=tuple(options.time_pattern),
    )


def _build_search_space(options: argparse.Namespace) -> SearchSpace:
    n_trees = min(options.trees), max(options.trees)
    return SearchSpace(options.trials, n_trees, max_rows=options.max_training_rows)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[options.name]
    available_kwargs = {
        "output_dir": options.output,
        "space": _build_search_space(options),
        "settings": Settings(
            n_trees=min(options.trees), max_rows=options.max_training_rows
        ),
    }
    accepted_params = available_kwargs.keys() & inspect.signature(query).parameters
    result = query(
        spark,
        options.data,
        **{name: available_kwargs[name] for name in accepted_params},
    )
    return write_table(result, f"{options.output}/result") if options.output else result


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    spark_args.add_argument("--show", type=int, default=20, help="result rows to print")

    log_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    log_args.add_argument(
        "--logs", required=True, help="folder or glob of tab-separated logs"
    )
    log_args.add_argument(
        "--output", required=True, help="folder for everything the job writes"
    )
    log_args.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="read the header name HEADER as the play column COLUMN; may be repeated",
    )
    log_args.add_argument(
        "--missing-flag",
        choices=_FLAG_VALUES,
        default="null",
        help="what an empty shuffle, offline or incognito_mode stands for",
    )
    log_args.add_argument(
        "--time-pattern",
        action="append",
        default=[],
        help="also accept times like this, such as 'dd/MM/yyyy HH:mm'; may be repeated",
    )

    training_args = argparse.ArgumentParser(add_help=False)
    training_args.add_argument(
        "--trials", type=int, default=FULL_SEARCH.trials, help="settings to try"
    )
    training_args.add_argument(
        "--trees",
        type=int,
        nargs="+",
        default=FULL_SEARCH.n_trees,
        help="number of trees, or its range in a search; a single fit takes the fewest",
    )
    training_args.add_argument(
        "--max-training-rows",
        type=int,
        help="fit on a sample of the feature rows, not on all",
    )

    parser = argparse.ArgumentParser(prog="earshot")
    subparsers = parser.add_subparsers(dest="command", required=True)

    predict = subparsers.add_parser(
        "predict",
        parents=[log_args, training_args],
        help="predict a skip probability for every unlabeled play",
    )
    predict.set_defaults(run=_run_predict)
    predict.add_argument("--catalog", required=True, help="folder of JSON documents")
    predict.add_argument(
        "--track-prefix", default=TRACKS.file_prefix, help="of file names"
    )
    predict.add_argument(
        "--episode-prefix", default=EPISODES.file_prefix, help="of file names"
    )
    predict.add_argument(
        "--sample-fraction",
        type=float,
        default=1.0,
        help="share of the training plays to use",
    )
    predict.add_argument(
        "--max-catalog-files",
        type=int,
        default=0,
        help="catalog files to use; 0 means all",
    )

    score = subparsers.add_parser(
        "score",
        parents=[log_args],
        help="predict the new plays of later logs with a saved model",
    )
    score.set_defaults(run=_run_score)
    score.add_argument(
        "--trained", required=True, help="output folder of `earshot predict`"
    )

    report = subparsers.add_parser(
        "report", parents=[log_args], help="write the tables of the skip report"
    )
    report.set_defaults(run=_run_report)

    watch = subparsers.add_parser(
        "watch",
        parents=[log_args],
        help="load the log files that are new since the last run",
    )
    watch.set_defaults(run=_run_watch)
    watch.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    query = subparsers.add_parser(
        "query", parents=[spark_args, training_args], help="run one named query"
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see `earshot list`"
    )
    query.add_argument("--data", required=True, help="folder of stored tables")
    query.add_argument(
        "--output", help="folder for the result and for what the query writes"
    )

    subparsers.add_parser("list", help="name and describe all queries")
    return parser
