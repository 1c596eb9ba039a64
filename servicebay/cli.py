"""Run jobs from a shell or a scheduler. Every job publishes to the workspace specified by --workspace."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from servicebay.models.boosting import NoTrainingDataError
from servicebay.models.trees import TreeModel, with_churn_scores
from servicebay.operators.cleaning import compute_fill_values
from servicebay.operators.segments import segment_summary
from servicebay.plans import (
    current,
    dashboard,
    evaluation,
    preparation,
    refresh,
    training,
    update,
)
from servicebay.plans.workflow import StageFailedError, Workflow, describe_run
from servicebay.queries.catalog import all_queries
from servicebay.schema import RAW_VISIT_SCHEMA, UPLOAD_SCHEMA, SchemaError
from servicebay.session import build_session
from servicebay.sources.csv_files import write_csv
from servicebay.sources.exports import BrokenExportError
from servicebay.sources.tables import fingerprint, read_raw_visits
from servicebay.sources.upload_folder import read_uploads
from servicebay.sources.workspace import MissingOutputError, Workspace
from servicebay.streaming.activity import (
    DAILY_INPUT_SCHEMA,
    MONTHLY_INPUT_SCHEMA,
    start_daily_demand,
    start_monthly_overview,
)
from servicebay.streaming.risk import (
    RISK_INPUT_SCHEMA,
    SCORE_INPUT_SCHEMA,
    start_current_scores,
    start_customer_risk,
)
from servicebay.streaming.sinks import get_append_table_path, await_all
from servicebay.streaming.sources import ChangedInputError, read_landing_folder
from servicebay.streaming.visits import (
    CLEANING_STREAM,
    start_cleaning,
    start_loading_uploads,
)

_OPTION_HELP = {
    "uploads": "a folder of CSV files",
    "raw": "the raw export: a file or a folder, in Parquet or CSV",
    "raw_format": "the export's format: %(choices)s (default: csv if its files are named so)",
    "keep": "how many of the newest releases must stay readable (default: 1)",
    "of": "the job that published the releases",
    "visits": "a Parquet visit table (default: the workspace's own)",
    "changes": "a Parquet table of new, corrected and voided job cards",
    "trees": "a Parquet table of trees (default: the workspace's trained churn model)",
    "top_risks": "a top-risk list as CSV (default: the one published last, if any)",
    "resume": "keep the stages that have finished on the current input",
    "job": "the streaming job: %(choices)s",
    "landing": "the folder in which Parquet files arrive",
    "interval": "keep running, with a batch this often, such as '1 minute' (default: stop when done)",
    "order_by": "columns to sort by, separated by commas",
    "table": "a published table, as JOB/TABLE",
    "to": "a folder that does not exist yet",
    "name": "the query; 'servicebay queries' lists them",
    "data": "the folder that holds the input tables",
}
_OPTION_CHOICES = {
    "job": (
        "uploads",
        "cleaning",
        "daily-demand",
        "monthly-overview",
        "customer-risk",
        "current-scores",
    ),
    "name": tuple(all_queries()),
    "raw_format": ("csv", "parquet"),
}

_USER_ERRORS = (
    BrokenExportError,
    ChangedInputError,
    MissingOutputError,
    NoTrainingDataError,
    refresh.OtherVisitsError,
    SchemaError,
    StageFailedError,
)


def _load_visits(workspace: Workspace, path: str | None) -> DataFrame:
    return workspace.spark.read.parquet(path) if path else current.visits(workspace)


def _load_churn_model(workspace: Workspace, path: str | None) -> TreeModel:
    if path:
        return TreeModel.from_table(workspace.spark.read.parquet(path))
    return training.load_trees(workspace.latest(training.CHURN_MODEL))


def _read_published_table(
    workspace: Workspace, table: str, order_by: str | None
) -> DataFrame:
    job, _, table_name = table.partition("/")
    if job == CLEANING_STREAM:
        df = workspace.spark.read.parquet(
            get_append_table_path(workspace, job, table_name)
        )
    else:
        df = workspace.latest(job).read(table_name or job)
    return df.orderBy(*order_by.split(",")) if order_by else df


def ingest(workspace: Workspace, uploads: str) -> None:
    """Ingest a directory of CSV uploads into a single raw visit table."""
    preparation.ingest(workspace, read_uploads(workspace.spark, uploads))


def clean(
    workspace: Workspace, raw: str | None = None, raw_format: str | None = None
) -> None:
    """Clean a raw export, or the ingested uploads if no export is given."""
    if raw:
        raw_visits = read_raw_visits(workspace.spark, raw, raw_format)
        preparation.clean(workspace, raw_visits, fingerprint(workspace.spark, raw))
    else:
        ingest_release = workspace.latest(preparation.INGEST)
        preparation.clean(
            workspace, ingest_release.read("raw_visits"), ingest_release.id
        )


def features(workspace: Workspace, visits: str | None = None) -> DataFrame:
    """Build the demand series and the customer features."""
    return preparation.describe_features(
        preparation.build_features(workspace, _load_visits(workspace, visits))
    )


def segment(workspace: Workspace) -> None:
    """Score customers from the stored features and assign value tiers."""
    preparation.segment(workspace, current.customer_features(workspace))


def summarize_segments(workspace: Workspace) -> DataFrame:
    """Summarize the stored segments by value tier."""
    return segment_summary(workspace.latest(preparation.SEGMENTS).read("segments"))


def train_demand(workspace: Workspace) -> None:
    """Fit the demand model on the stored demand series."""
    training.train_demand(workspace, current.demand_series(workspace))


def train_churn(workspace: Workspace) -> None:
    """Fit the churn model on the stored customer features."""
    training.train_churn(workspace, current.customer_features(workspace))


def evaluate(workspace: Workspace) -> DataFrame:
    """Write all reports from the stored tables and the saved models."""
    return evaluation.summarize_evaluation(evaluation.evaluate(workspace))


def run(
    workspace: Workspace, raw: str, resume: bool = False, raw_format: str | None = None
) -> DataFrame:
    """Run every stage from cleaning to evaluation."""
    Workflow(workspace, raw, resume, raw_format=raw_format).run()
    return describe_run(workspace)


def score(workspace: Workspace, trees: str | None = None) -> None:
    """Score the stored customer features with a churn model."""
    customers = current.customer_features(workspace)
    workspace.publish_table(
        "customer_scores",
        with_churn_scores(customers, _load_churn_model(workspace, trees)),
    )


def insight(
    workspace: Workspace, visits: str | None = None, top_risks: str | None = None
) -> DataFrame:
    """Generate a short text summary of the key metrics in the stored tables."""
    return dashboard.build_insight_from_stored_tables(
        workspace, _load_visits(workspace, visits), top_risks
    )


def refresh_dashboard(
    workspace: Workspace, visits: str | None = None, trees: str | None = None
) -> DataFrame:
    """Publish the tables used by the dashboard pages."""
    release = dashboard.refresh_dashboard(
        workspace, _load_visits(workspace, visits), _load_churn_model(workspace, trees)
    )
    return dashboard.describe_pages(release)


def churn_page(workspace: Workspace, trees: str | None = None) -> DataFrame:
    """Publish customer counts per risk tier and the 15 highest-risk customers from the stored customer features."""
    customers = current.customer_features(workspace)
    model = _load_churn_model(workspace, trees)
    return dashboard.publish_churn_page(workspace, customers, model).read(
        "risk_tier_counts"
    )


def apply_changes(
    workspace: Workspace,
    changes: str,
    visits: str | None = None,
    trees: str | None = None,
) -> None:
    """Apply a change batch to the visits, features and segments, and to the dashboard if a churn model is available."""
    base_visits = (
        workspace.spark.read.parquet(visits)
        if visits
        else workspace.latest(preparation.CLEAN).read("visits")
    )
    model = (
        _load_churn_model(workspace, trees)
        if trees or workspace.find(training.CHURN_MODEL)
        else None
    )
    update.apply_changes(
        workspace, base_visits, workspace.spark.read.parquet(changes), model
    )


def stream(
    workspace: Workspace,
    job: str,
    landing: str,
    interval: str | None = None,
    visits: str | None = None,
    trees: str | None = None,
) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    read_stream = partial(read_landing_folder, workspace.spark, landing)
    if job == "uploads":
        queries = [
            start_loading_uploads(workspace, read_stream(UPLOAD_SCHEMA), interval)
        ]
    elif job == "cleaning":
        medians = compute_fill_values(_load_visits(workspace, visits))
        queries = start_cleaning(
            workspace, read_stream(RAW_VISIT_SCHEMA), medians, interval
        )
    elif job == "daily-demand":
        queries = [
            start_daily_demand(workspace, read_stream(DAILY_INPUT_SCHEMA), interval)
        ]
    elif job == "monthly-overview":
        queries = [
            start_monthly_overview(
                workspace, read_stream(MONTHLY_INPUT_SCHEMA), interval
            )
        ]
    elif job == "customer-risk":
        queries = [
            start_customer_risk(
                workspace,
                read_stream(RISK_INPUT_SCHEMA),
                _load_churn_model(workspace, trees),
                interval,
            )
        ]
    else:
        customers = current.customer_features(workspace)
        queries = [
            start_current_scores(
                workspace, read_stream(SCORE_INPUT_SCHEMA), customers, interval
            )
        ]
    await_all(queries)


def show(workspace: Workspace, table: str, order_by: str | None = None) -> DataFrame:
    """Show the first rows of a published table."""
    return _read_published_table(workspace, table, order_by)


def export(
    workspace: Workspace, table: str, to: str, order_by: str | None = None
) -> None:
    """Write a published table as CSV."""
    write_csv(_read_published_table(workspace, table, order_by), to)


def expired(workspace: Workspace, of: str, keep: str | None = None) -> None:
    """List a job's expired release directories, which can be deleted."""
    for folder in workspace.expired_folders(of, int(keep or 1)):
        print(folder)


def query(workspace: Workspace, name: str, data: str) -> DataFrame:
    """Run a predefined query and publish its result as results.NAME."""
    query_fn = all_queries()[name]
    output_kwargs = (
        {"output": workspace.root}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    return workspace.publish_table(
        f"results.{name}", query_fn(workspace.spark, data, **output_kwargs)
    )


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    ingest,
    clean,
    features,
    segment,
    summarize_segments,
    train_demand,
    train_churn,
    evaluate,
    run,
    score,
    insight,
    refresh_dashboard,
    churn_page,
    apply_changes,
    stream,
    show,
    export,
    expired,
    query,
)


def _parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in ``COMMANDS`` and one option per parameter."""
    parser = argparse.ArgumentParser(prog="servicebay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--workspace", required=True, help="the folder of published outputs"
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            value_kwargs = {
                "metavar": name.upper(),
                "choices": _OPTION_CHOICES.get(name),
            }
            kwargs = (
                {"action": "store_true"} if parameter.default is False else value_kwargs
            )
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                help=_OPTION_HELP[name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name}: {query_fn.__doc__}"
                for name, query_fn in all_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("servicebay").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    try:
        result = command(Workspace(spark, options.pop("workspace")), **options)
    except _USER_ERRORS as error:
        print(f"servicebay: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0
