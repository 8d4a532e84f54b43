"""Build datasets, train recommenders and deliver top-ten lists of offers."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from offerrank.incremental.catalog import OfferCatalog
from offerrank.incremental.counters import CounterTable
from offerrank.incremental.purchase_history import PurchaseHistory
from offerrank.jobs import BATCH_JOBS, STREAM_JOBS
from offerrank.lists.backtests import evaluate_lists
from offerrank.models.recommenders import RECOMMENDERS, Recommender
from offerrank.models.runs import STAGES, RecommendationRun
from offerrank.plans.user_file import visit_tables_from_user_file
from offerrank.session import build_session
from offerrank.sources.delivery import read_delivery
from offerrank.sources.exports import (
    profile_columns,
    load_exports,
    load_visit_log,
    open_exports,
)
from offerrank.sources.schemas import SourceError
from offerrank.sources.storage import scratch_scope, store
from offerrank.sources.tables import open_tables

# Options that override the field of the same name in a job's model settings or time split.
_MODEL_OPTIONS = {
    "trees": (int, "trees in the forest"),
    "max_depth": (int, "depth of each tree"),
    "max_class_rows": (int, "most rows of one class that the forest draws from"),
    "rows_per_tree": (int, "most rows that one tree of the forest draws"),
    "learning_rate": (float, "weight of each boosted tree"),
    "round_limit": (int, "most boosted trees"),
    "patience": (int, "boosted trees without a lower validation loss before stopping"),
    "start": (datetime.fromisoformat, "first day of the training weeks"),
    "weeks": (int, "number of training weeks; later offers validate"),
}
_MAX_DISPLAY_ROWS = 100


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in BATCH_JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        with scratch_scope(spark):
            options.action(spark, options)
    except (SourceError, UsageError) as error:
        print(f"offerrank: {error}", file=sys.stderr)
        return 2
    return 0


def _resolve_settings(
    options: argparse.Namespace, target_name: str, target: Callable
) -> dict[str, object]:
    """Return the settings kwargs for `target`, applying command-line overrides to its dataclass defaults."""
    parameters = inspect.signature(target).parameters
    kwargs = {
        name: parameter.default
        for name, parameter in parameters.items()
        if is_dataclass(parameter.default)
    }
    for option in _MODEL_OPTIONS:
        if (value := getattr(options, option)) is None:
            continue
        matching_params = [
            name for name, settings in kwargs.items() if hasattr(settings, option)
        ]
        if not matching_params:
            raise UsageError(f"{target_name} has no setting {option}")
        kwargs |= {
            name: replace(kwargs[name], **{option: value}) for name in matching_params
        }
    return kwargs


def _build_recommender(options: argparse.Namespace, name: str) -> Recommender:
    return RECOMMENDERS[name](
        **_resolve_settings(options, f"the {name} model", RECOMMENDERS[name])
    )


def _run_recommendation(spark: SparkSession, options: argparse.Namespace) -> None:
    recommender = _build_recommender(options, options.model)
    if options.source:
        tables = open_exports(spark, options.source, options.splittable)
    else:
        tables = open_tables(spark, options.data)
    RecommendationRun(tables, recommender, options.output, options.single_file).resume(
        options.stop_after
    ).show()


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.job]
    parameters = inspect.signature(job).parameters
    for option in ("model", "single_file"):
        if getattr(options, option) and option not in parameters:
            raise UsageError(f"{options.job} has no setting {option}")
    if "model" in parameters:
        kwargs = {
            "model": _build_recommender(
                options, options.model or parameters["model"].default
            )
        }
    else:
        kwargs = _resolve_settings(options, options.job, job)
    output_kwargs = {"output_dir": options.output, "single_file": options.single_file}
    kwargs |= {
        name: value for name, value in output_kwargs.items() if name in parameters
    }
    store(
        job(spark, options.data, **kwargs), f"{options.output}/results/{options.job}"
    ).show()


def _build_visit_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    report = visit_tables_from_user_file(
        spark, options.data, options.users, options.output
    )
    store(report, f"{options.output}/rows_by_user").show()


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = open_tables(spark, options.data)
    ground_truth = tables.test_week_purchases.join(
        tables.offers_test, "offer_id", "left_semi"
    )
    store(
        evaluate_lists(read_delivery(spark, options.lists), ground_truth),
        f"{options.output}/evaluation",
    ).show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    loaded = load_exports(spark, options.source, options.output, options.splittable)
    profile_columns(loaded).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_visits(spark: SparkSession, options: argparse.Namespace) -> None:
    visits = load_visit_log(
        spark,
        options.source,
        f"{options.output}/visit_log",
        options.month,
        options.splittable,
    )
    visits.groupBy("visit_month").count().orderBy("visit_month").show(_MAX_DISPLAY_ROWS)


def _merge_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    batch = open_tables(spark, options.data)
    table_dir = f"{options.output}/{options.table}"
    if options.table == "counters":
        CounterTable(spark, table_dir).merge(options.label, batch.visits)
    elif options.table == "history":
        PurchaseHistory(spark, table_dir).merge(options.label, batch.purchases)
    else:
        catalog = OfferCatalog(spark, table_dir)
        if not catalog.exists():
            catalog.start(batch.offers_train)
        catalog.merge(options.label, batch.offer_files)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    if (options.job == "visit_scoring") != bool(options.model_dir):
        raise UsageError("--model-dir goes with visit_scoring, and only with it")
    kwargs = {"model_dir": options.model_dir} if options.model_dir else {}
    tables = open_tables(spark, options.data)
    output_dir = f"{options.output}/{options.job}"
    job = STREAM_JOBS[options.job](
        tables, options.landing, output_dir, options.max_files, **kwargs
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.drain()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("offerrank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, when not started through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the batch jobs")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument(
            "--output", required=True, help="folder to write under"
        )
        command_parser.set_defaults(action=action)
        return command_parser

    recommend = add_command(
        "recommend",
        _run_recommendation,
        "from source tables to delivered lists; resumes a stopped run",
    )
    input_group = recommend.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", help="folder of CSV exports")
    input_group.add_argument("--data", help="folder of Parquet tables")
    recommend.add_argument("--model", choices=RECOMMENDERS, required=True)
    recommend.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    run = add_command("run", _run_batch_job, "run one batch job and store its result")
    run.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--model", choices=RECOMMENDERS, help="the model of scored_model_delivery"
    )
    for training_parser in (recommend, run):
        training_parser.add_argument(
            "--single-file",
            action="store_true",
            help="deliver the lists as one CSV file",
        )
        for name, (arg_type, help_text) in _MODEL_OPTIONS.items():
            training_parser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=help_text
            )

    visit_tables = add_command(
        "visit-tables",
        _build_visit_tables,
        "store both visit tables for the users of a CSV file",
    )
    visit_tables.add_argument(
        "--users", required=True, help="CSV file or folder of users with coordinates"
    )
    visit_tables.add_argument("--data", required=True, help="folder of Parquet tables")

    evaluate = add_command(
        "evaluate", _evaluate, "judge delivered lists by the test week's purchases"
    )
    evaluate.add_argument(
        "--lists", required=True, help="the delivered CSV file or folder"
    )
    evaluate.add_argument("--data", required=True, help="folder of Parquet tables")

    load = add_command("load", _load, "turn the CSV exports into Parquet tables")
    load.add_argument("--source", required=True, help="folder of CSV exports")

    load_visits = add_command(
        "load-visits",
        _load_visits,
        "load a visit log CSV into a table divided by month",
    )
    load_visits.add_argument("--source", required=True, help="CSV file or folder")
    load_visits.add_argument("--month", help="replace only this month, as yyyy-MM")
    for ingest_parser in (recommend, load, load_visits):
        ingest_parser.add_argument(
            "--splittable",
            action=argparse.BooleanOptionalAction,
            help="whether the CSV files are free of line breaks inside quotes (default: search large files for them)",
        )

    merge = add_command(
        "merge", _merge_batch, "merge one batch into an incrementally kept table"
    )
    merge.add_argument("table", choices=("catalog", "counters", "history"))
    merge.add_argument(
        "--data", required=True, help="folder with the batch as a Parquet table"
    )
    merge.add_argument(
        "--label",
        required=True,
        help="name of the batch; a label seen before is skipped",
    )

    stream = add_command(
        "stream", _run_streaming_job, "process the files that have landed"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder with visits/ and purchases/"
    )
    stream.add_argument(
        "--data", required=True, help="folder of the static Parquet tables"
    )
    stream.add_argument(
        "--model-dir", help="the model folder of a forest or boosted run"
    )
    stream.add_argument("--max-files", type=int, help="most files per micro-batch")
    stream.add_argument(
        "--every", help="keep running, with a trigger interval such as '1 minute'"
    )
    return parser
