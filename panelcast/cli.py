"""Run a panelcast job. Paths may be on any file system that Spark can access."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelcast.models.budget import FitBudget
from panelcast.models.selection import GRID
from panelcast.plans import (
    brands,
    explanations,
    features,
    forecast,
    ingest,
    lags,
    newcomers,
    review,
    revisions,
    routine,
    validation,
)
from panelcast.session import build_session
from panelcast.sources.csv_records import MalformedCsvError
from panelcast.sources.inputs import TABLE_SCHEMAS, DELIVERED_TABLES, InputError, Inputs
from panelcast.sources.stored import FILE_FORMATS, MonthlyTable, StoredTable
from panelcast.sources.submissions import write_submission
from panelcast.streaming import contacts, forecasts, sales
from panelcast.streaming.feed import FileFeed

Arguments = argparse.Namespace

# Streaming jobs that maintain a single table: job name -> (start function, table class).
_TABLE_STREAMS = {
    "emails": (contacts.keep_email_features, MonthlyTable),
    "activity": (contacts.keep_activity_features, MonthlyTable),
    "scalers": (sales.keep_sales_scalers, StoredTable),
    "lags": (sales.keep_sales_lags, MonthlyTable),
}

_ARGUMENTS = {
    "data": {"help": "the folder of input tables"},
    "delivery": {"help": "the folder of delivered CSV files"},
    "file": {"help": "one delivered CSV file"},
    "table": {"choices": DELIVERED_TABLES},
    "submissions": {"help": "the folder of kept submissions"},
    "features": {"help": "the stored feature table"},
    "model": {"help": "the stored model"},
    "output": {"help": "where the result is stored"},
    "month": {"help": "the month to add, as yyyy-MM"},
    "query": {
        "help": "a function in panelcast.plans, such as regional_series.series_summary"
    },
    "job": {"choices": [*_TABLE_STREAMS, "revisions", "requests"]},
    "landing": {"help": "the folder in which Parquet files arrive"},
    "--compat": {"action": "store_true", "help": "use the legacy features and label"},
    "--descriptors": {"choices": ["core", "full", "none"], "default": "core"},
    "--all-categories": {
        "action": "store_true",
        "help": "add columns for undeclared categories",
    },
    "--derived": {"help": "a folder with ready exp_fit and month_brand_stats tables"},
    "--regional": {
        "help": "a folder with regions.csv and regions_hcps.csv, extra columns allowed"
    },
    "--parallel-fits": {
        "type": int,
        "default": FitBudget.parallel_fits,
        "help": "at most at once",
    },
    "--cache-mb": {
        "type": int,
        "help": "what they may cache; else half the storage memory",
    },
    "--format": {"choices": FILE_FORMATS, "default": "csv"},
    "--search": {"action": argparse.BooleanOptionalAction, "default": True},
    "--name": {
        "default": "submission",
        "help": "the submission's name before its timestamp",
    },
    "--stop-after": {"choices": routine.STAGES, "default": routine.STAGES[-1]},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Load a delivery of CSV files into typed tables."""
    report = ingest.build_load_report(
        ingest.load_delivery(spark, args.delivery, args.data)
    )
    report.orderBy("table_name", "column_name").show(100)


def _run_load_file(spark: SparkSession, args: Arguments) -> None:
    """Load one large CSV file in parallel as an input table, and index its records by block."""
    index = ingest.load_file(
        spark, args.file, TABLE_SCHEMAS[args.table], f"{args.data}/{args.table}"
    )
    index.selectExpr("count(*) AS n_blocks", "sum(n_records) AS n_records").show()


def _run_validate(spark: SparkSession, args: Arguments) -> None:
    """Validate the input tables and quarantine invalid rows."""
    validation.validate_inputs(spark, args.data, args.output).show(100)


def _run_derive(spark: SparkSession, args: Arguments) -> None:
    """Write the exp_fit and month_brand_stats tables used by the feature job."""
    brands.brand_exp_fit(spark, args.data, args.output)
    brands.month_brand_stats(spark, args.data, args.output)


def _run_features(spark: SparkSession, args: Arguments) -> None:
    """Build and save the feature table."""
    features.run_feature_job(
        spark, args.data, args.features, _build_feature_settings(args), args.format
    )


def _run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Tune a model on the saved features, save it, and write a submission."""
    candidates = GRID if args.search else forecast.CHOSEN
    paths = (args.data, args.features, args.output)
    budget = FitBudget(args.parallel_fits, args.cache_mb and args.cache_mb * 2**20)
    options = (args.name, candidates, args.compat, budget)
    print(forecast.run_forecast_job(spark, *paths, *options))


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Write a submission from a saved model, without training."""
    artifacts = forecast.load_for_scoring(spark, args.model, args.features)
    forecast_df = forecast.forecast_requests(
        *artifacts, Inputs(spark, args.data)["submission_sample"]
    )
    print(write_submission(forecast_df, args.output, args.name))


def _run_explain(spark: SparkSession, args: Arguments) -> None:
    """Write a saved model's feature contributions for each forecast request."""
    requests = Inputs(spark, args.data)["submission_sample"]
    contributions = explanations.explain_requests(
        spark, args.model, args.features, requests
    )
    StoredTable(spark, args.output).replace(contributions)


def _run_review(spark: SparkSession, args: Arguments) -> None:
    """Write each saved submission's coverage gaps, change from the previous one, and errors."""
    inputs = Inputs(spark, args.data)
    reference_dfs = (inputs["submission_sample"], inputs["sales_train"])
    StoredTable(spark, args.output).replace(
        review.review_submissions(spark, args.submissions, *reference_dfs)
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline from input tables to submission, or resume a stopped run."""
    settings = _build_feature_settings(args)
    submission = routine.run_routine(
        spark, args.data, args.output, settings, args.stop_after
    )
    print(submission or f"Stopped after the {args.stop_after}")


def _run_prepare(spark: SparkSession, args: Arguments) -> None:
    """Save the features, model and other artifacts needed to add new regions later."""
    newcomers.prepare_for_newcomers(
        Inputs(spark, args.data), args.output, _build_feature_settings(args)
    )


def _run_admit(spark: SparkSession, args: Arguments) -> None:
    """Add new regions to the output of 'prepare' and forecast them without refitting."""
    print(
        newcomers.admit_regions(
            Inputs(spark, args.data), args.output, args.name, args.regional
        )
    )


def _run_revise(spark: SparkSession, args: Arguments) -> None:
    """Apply sales revisions to the stored sales and refresh the market-share panel."""
    revisions.refresh_revised_features(spark, args.data, args.output)


def _run_append(spark: SparkSession, args: Arguments) -> None:
    """Append a month to the lag feature table."""
    lags.append_month(
        MonthlyTable(spark, args.output), args.month, Inputs(spark, args.data)
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream updates to <output>/<job>. 'revisions' needs revise output, 'requests' run output."""
    feed = FileFeed(
        spark, args.landing, f"{args.output}/checkpoints/{args.job}", args.interval
    )
    target_path = f"{args.output}/{args.job}"
    if args.job == "revisions":
        upstream = MonthlyTable(spark, f"{args.output}/sales")
        query = sales.upsert_sales_revisions(
            feed, upstream, StoredTable(spark, target_path)
        )
    elif args.job == "requests":
        upstream = (f"{args.output}/model", f"{args.output}/features")
        query = forecasts.answer_requests(
            feed, *upstream, MonthlyTable(spark, target_path)
        )
    else:
        start_stream, table_cls = _TABLE_STREAMS[args.job]
        query = start_stream(feed, table_cls(spark, target_path))
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Write the result of any query to a new Parquet directory."""
    query = pkgutil.resolve_name(f"panelcast.plans.{args.query}")
    query(spark, args.data).write.parquet(args.output)


def _build_feature_settings(args: Arguments) -> features.FeatureSettings:
    return features.FeatureSettings(
        args.compat, args.descriptors, args.all_categories, args.derived, args.regional
    )


_FEATURE_OPTIONS = "--compat --descriptors --all-categories --derived --regional"
_SEARCH_OPTIONS = "--search --parallel-fits --cache-mb"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "load": (_run_load, "delivery data"),
    "load-file": (_run_load_file, "file table data"),
    "validate": (_run_validate, "data output"),
    "derive": (_run_derive, "data output"),
    "features": (_run_features, f"data features --format {_FEATURE_OPTIONS}"),
    "forecast": (
        _run_forecast,
        f"data features output --name --compat {_SEARCH_OPTIONS}",
    ),
    "predict": (_run_predict, "data features model output --name"),
    "explain": (_run_explain, "data features model output"),
    "review": (_run_review, "data submissions output"),
    "run": (_run_pipeline, f"data output --stop-after {_FEATURE_OPTIONS}"),
    "prepare": (_run_prepare, f"data output {_FEATURE_OPTIONS}"),
    "admit": (_run_admit, "data output --name --regional"),
    "revise": (_run_revise, "data output"),
    "append": (_run_append, "data month output"),
    "stream": (_run_stream, "job landing output --interval"),
    "query": (_run_query, "query data output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the command-line arguments) and run the selected command."""
    parser = argparse.ArgumentParser("panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, MalformedCsvError, FileNotFoundError) as exc:
        raise SystemExit(f"panelcast: {exc}") from exc
