"""Model inputs: training and scoring sets, feature encodings and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import KEY
from panelcast.functions.sql import literal_array
from panelcast.functions.statistics import deviation
from panelcast.models.encoding import (
    ColumnRoles,
    design_layout,
    build_design_matrix,
    with_indicator_indices,
)
from panelcast.operators.categories import CategoryIndex
from panelcast.operators.columns import Standardizer, profile_columns
from panelcast.operators.correlations import compute_pairwise_correlations
from panelcast.operators.folds import with_balanced_folds, with_hashed_folds
from panelcast.operators.joins import (
    attach,
    join_wide,
    join_copartitioned,
    prefilter_by_keys,
)
from panelcast.operators.relational import aggregate, extend, project
from panelcast.plans import features, lags, panel
from panelcast.session import run_concurrently
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import materialize, new_scratch_path
from panelcast.sources.stored import StoredTable

FRAME_KEY = ("frame", *KEY)

# Calendar fields used as both categorical and numeric features, in one-hot encoding order.
CALENDAR_CATEGORIES = (
    "year_number",
    "month_number",
    "days_in_month",
    "is_quarter_start",
    "is_quarter_end",
    "is_year_start",
    "is_year_end",
    "quarter",
)

# Skip the principal components in queries that only use the other columns.
_NO_PCA_SETTINGS = features.FeatureSettings(descriptors="none")


def build_labelled_keys(sales: DataFrame, compat: bool = False) -> DataFrame:
    """Return the training keys: those with positive ``sales``, excluding context series.

    The ``label`` is ``log1p(sales)``. With ``compat``, ``log1p`` is applied twice.
    """
    positive_sales = panel.average_sales_per_key(
        sales.filter(f"NOT ({panel.IS_CONTEXT})")
    ).filter("sales > 0")
    return extend(
        positive_sales, label="log1p(log1p(sales))" if compat else "log1p(sales)"
    )


def frame_keys(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the labelled keys (``frame`` = 'train') and requested keys (``frame`` = 'score')."""
    train_keys = extend(build_labelled_keys(sales), frame="'train'")
    score_keys = project(requests, KEY, frame="'score'")
    combined = train_keys.unionByName(score_keys, allowMissingColumns=True)
    return project(combined, [*FRAME_KEY, "sales", "label"])


def with_features(keys: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Left join the features onto ``keys``. All features are null for unmatched keys."""
    return project(
        join_wide(keys, feature_table, KEY, ["region"]),
        dict.fromkeys([*keys.columns, *feature_table.columns]),
    )


def with_requested_features(requests: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Join the features onto the requested keys, filtering out unrequested regions at the scan."""
    keys = project(requests, KEY)
    return with_features(keys, prefilter_by_keys(feature_table, keys, ["region"]))


def with_copartitioned_features(keys: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Like :func:`with_features`, for a table returned directly by ``build_features``.

    That table is already partitioned by region, so only the keys are shuffled, not the wide rows.
    """
    return join_copartitioned(keys, feature_table, KEY, ["region"])


def infer_column_roles(feature_table: DataFrame) -> ColumnRoles:
    """Infer a role for every feature except month; calendar fields are also categorical.

    Brand has low cardinality. Region and any undeclared string columns have unbounded cardinality:
    each distinct value in the training rows becomes its own category.
    """
    return ColumnRoles.from_schema(
        feature_table.schema, ["month"], CALENDAR_CATEGORIES, ["brand"]
    )


def count_keys_per_region(keys: DataFrame) -> DataFrame:
    """Count the ``keys`` in each region."""
    return aggregate(keys, ["region"], n_rows="count(*)")


def with_folds(keys: DataFrame) -> DataFrame:
    """Add a ``fold`` column, assigned by region so that the folds are of nearly equal size."""
    folds = with_balanced_folds(count_keys_per_region(keys), "region", "n_rows")
    return project(
        attach(keys, folds.drop("n_rows"), ["region"]), [*keys.columns, "fold"]
    )


def encode_frames(
    inputs: Inputs,
    feature_table: DataFrame,
    passthrough_columns: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write the training and scoring design matrix as ``rows`` and ``layout``; return the rows.

    The rows also include ``passthrough_columns`` and, for each categorical one, a
    ``<column>_index``: the one-hot index within that column, or null for an unseen category.
    ``feature_table`` is read twice to keep its numeric columns out of category fitting.
    """
    keys = frame_keys(inputs["sales_train"], inputs["submission_sample"])
    roles = infer_column_roles(feature_table)
    categorical_features = project(
        feature_table, dict.fromkeys([*KEY, *roles.categorical])
    )
    categorical_rows = materialize(
        with_features(keys, categorical_features), "frame-categories"
    )
    categories = CategoryIndex.fit(
        _filter_training_rows(categorical_rows), roles.categorical
    )
    indexed_keys = with_indicator_indices(categorical_rows, keys.columns, categories)
    dataset = with_features(indexed_keys, feature_table)
    layout = design_layout(inputs.spark, roles, categories)
    StoredTable(inputs.spark, f"{output_dir}/layout").replace(layout)
    indexed_columns = [
        column for column in passthrough_columns if column in roles.categorical
    ]
    matrix = build_design_matrix(
        dataset,
        [*FRAME_KEY, "label", *passthrough_columns],
        roles,
        categories,
        indexed_columns,
    )
    return StoredTable(inputs.spark, f"{output_dir}/rows").replace(matrix)


def _read_frame_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return frame_keys(inputs["sales_train"], inputs["submission_sample"])


def _get_numeric_columns(feature_table: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in feature_table.dtypes
        if dtype in ("int", "bigint", "double")
    ]


def _filter_training_rows(dataset: DataFrame) -> DataFrame:
    return dataset.filter("frame = 'train'")


def _with_calendar_features(keys: DataFrame) -> DataFrame:
    """Add the calendar columns. As in the feature table, they are null for non-panel keys."""
    return panel.with_calendar(keys, f"if({panel.IS_PANEL_KEY}, month, NULL)")


def _fit_categories(keys: DataFrame) -> CategoryIndex:
    """Fit the category index on the training keys alone, as all categories derive from the key."""
    train_rows = _with_calendar_features(project(_filter_training_rows(keys), KEY))
    return CategoryIndex.fit(train_rows, infer_column_roles(train_rows).categorical)


def model_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and scoring rows with all features and return a five-feature preview."""
    feature_table = features.build_features(Inputs(spark, data_dir))
    table = StoredTable(spark, output_dir or new_scratch_path(spark, "model-frames"))
    dataset = table.replace(
        with_copartitioned_features(_read_frame_keys(spark, data_dir), feature_table)
    )
    preview_columns = [
        "brand_12_market",
        "brand_penetration_sum",
        "density",
        "brand_3_lag_1",
        "activity_channel_sum_f2f",
    ]
    return project(dataset, [*FRAME_KEY, "sales", "label", *preview_columns])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's one-hot index per categorical column, fitted on the training rows only."""
    keys = _read_frame_keys(spark, data_dir)
    categories = _fit_categories(keys)
    encoded = categories.with_slots(_with_calendar_features(keys))
    return project(
        encoded, [*FRAME_KEY, *categories.slot_columns], width=str(categories.width)
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the training and scoring lag features and save the fitted parameters."""
    lag_features = lags.lag_features(spark, data_dir)
    keys = project(_read_frame_keys(spark, data_dir), FRAME_KEY)
    dataset = materialize(with_features(keys, lag_features), "lag-frames")
    standardizer = Standardizer.fit(
        _filter_training_rows(dataset), lag_features.drop(*KEY).columns
    )
    standardizer.save(spark, output_dir or new_scratch_path(spark, "standardizer"))
    return standardizer.transform(dataset)


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode training and scoring rows as sparse vectors and save the index-to-name mapping."""
    keys = materialize(
        project(_read_frame_keys(spark, data_dir), FRAME_KEY), "frame-keys"
    )
    feature_table, categories = run_concurrently(
        spark,
        lambda: features.build_features(Inputs(spark, data_dir), _NO_PCA_SETTINGS),
        lambda: _fit_categories(keys),
    )
    roles = infer_column_roles(feature_table)
    layout_table = StoredTable(
        spark, output_dir or new_scratch_path(spark, "design-layout")
    )
    layout_table.replace(design_layout(spark, roles, categories))
    indexed_keys = with_indicator_indices(
        _with_calendar_features(keys), FRAME_KEY, categories
    )
    return build_design_matrix(
        with_copartitioned_features(indexed_keys, feature_table),
        FRAME_KEY,
        roles,
        categories,
    )


def feature_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature: missing values, range, mean and usability for training."""
    feature_table = features.build_features(Inputs(spark, data_dir), _NO_PCA_SETTINGS)
    return profile_columns(feature_table, _get_numeric_columns(feature_table))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the label on the training rows.

    Use this to find redundant features, and those correlated with sales, before fitting a model.
    """
    inputs = Inputs(spark, data_dir)
    feature_table = features.build_features(inputs, _NO_PCA_SETTINGS)
    train_rows = with_copartitioned_features(
        build_labelled_keys(inputs["sales_train"]), feature_table
    )
    return compute_pairwise_correlations(
        train_rows, ["label", *_get_numeric_columns(feature_table)]
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution shift between the training and scoring rows.

    Most requests are for regions unseen in training. A large mean ``shift``, in training standard
    deviations, or a much higher null rate shows where a model has to extrapolate.
    """
    feature_table = features.build_features(Inputs(spark, data_dir), _NO_PCA_SETTINGS)
    roles = infer_column_roles(feature_table)
    dataset = with_copartitioned_features(
        _read_frame_keys(spark, data_dir), feature_table
    )
    packed = roles.pack(dataset, ["frame"])
    train_value_expr = "if(frame = 'train', value, NULL)"
    stats = aggregate(
        packed.selectExpr("frame", "posexplode(numeric_values) AS (position, value)"),
        ["position"],
        train_missing_share="avg(int(value IS NULL)) FILTER (WHERE frame = 'train')",
        score_missing_share="avg(int(value IS NULL)) FILTER (WHERE frame = 'score')",
        train_mean=f"avg({train_value_expr})",
        score_mean="avg(value) FILTER (WHERE frame = 'score')",
        train_deviation=deviation(train_value_expr),
    )
    named_stats = extend(stats, feature=f"{literal_array(roles.numeric)}[position]")
    return project(
        named_stats,
        ["feature", *stats.drop("position").columns],
        shift="try_divide(score_mean - train_mean, train_deviation)",
    )


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each region to one of five folds, balancing the number of training keys per fold."""
    region_counts = count_keys_per_region(
        build_labelled_keys(Inputs(spark, data_dir)["sales_train"])
    )
    return with_balanced_folds(region_counts, "region", "n_rows")


def stable_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash regions into five roughly equal folds, keeping assignments stable as the data grows."""
    region_counts = count_keys_per_region(
        build_labelled_keys(Inputs(spark, data_dir)["sales_train"])
    )
    return with_hashed_folds(region_counts, "region")
