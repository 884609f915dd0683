"""Coverage, drift and error metrics for archived submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import BRAND_MONTH, KEY
from panelcast.functions.sql import is_finite, literal_array
from panelcast.operators.joins import join_large
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.plans import panel
from panelcast.sources.submissions import Submission, list_submissions, read_submissions


def review_submissions(
    spark: SparkSession,
    submissions_dir: str,
    requests: DataFrame,
    actual_sales: DataFrame,
) -> DataFrame:
    """Compute metrics for each submission in ``submissions_dir``, per requested month and brand.

    Of the ``n_requested`` keys, ``n_missing`` have no finite prediction in the submission.
    ``mean_abs_change`` covers the ``n_compared`` keys also predicted by the immediately preceding
    submission. ``mae`` covers the ``n_scored`` predicted keys that have ``actual_sales``.

    Duplicate predictions for a key are averaged, and unrequested keys are ignored. All
    submissions are read in one scan and shuffled once; the directory is never written to.
    """
    submissions = list_submissions(spark, submissions_dir)
    keys = project(requests, KEY).distinct()
    metrics = aggregate(
        _load_sales_comparison(spark, submissions, keys, actual_sales),
        ["number", *BRAND_MONTH],
        n_given="count(*)",
        n_compared="count(previous)",
        mean_abs_change="avg(abs(sales - previous))",
        n_scored="count(actual)",
        mae="avg(abs(sales - actual))",
    )
    indices = f"CAST({literal_array(range(len(submissions)))} AS array<int>)"
    expected_counts = extend(
        aggregate(keys, BRAND_MONTH, n_requested="count(*)"),
        number=f"explode({indices})",
    )
    names = literal_array(submission.name for submission in submissions)
    timestamps = literal_array(
        submission.written_at.isoformat() for submission in submissions
    )
    return project(
        join_large(expected_counts, metrics, ["number", *BRAND_MONTH], "left"),
        [],
        submission=f"string({names}[number])",
        written_at=f"timestamp({timestamps}[number])",
        month="month",
        brand="brand",
        n_requested="n_requested",
        n_missing="n_requested - coalesce(n_given, 0)",
        n_compared="coalesce(n_compared, 0)",
        mean_abs_change="mean_abs_change",
        n_scored="coalesce(n_scored, 0)",
        mae="mae",
    )


def _load_sales_comparison(
    spark: SparkSession,
    submissions: Sequence[Submission],
    keys: DataFrame,
    actual_sales: DataFrame,
) -> DataFrame:
    """Load each submission's ``sales`` for ``keys``, with ``previous`` and ``actual`` values."""
    predictions = (
        read_submissions(spark, submissions)
        .filter(is_finite("sales"))
        .repartition(*KEY)
    )
    mean_predictions = aggregate(predictions, [*KEY, "number"], sales="avg(sales)")
    actuals = project(panel.average_sales_per_key(actual_sales), KEY, actual="sales")
    window = over_clause(KEY, "number")
    return extend(
        join_large(
            join_large(mean_predictions, keys, KEY, "left_semi"), actuals, KEY, "left"
        ),
        previous=f"if(lag(number) {window} = number - 1, lag(sales) {window}, NULL)",
    )
