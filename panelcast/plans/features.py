"""Feature job that combines all inputs into a wide table with one row per spine key.

Feature groups are built concurrently at four grains: key, region, brand and brand-month. They are
joined into the wide table last. The lags and the regional join share a single shuffle by region,
and the small brand tables are broadcast-joined to the result.

Sales are scanned three times: once for the per-key moments, which feed the spine, the series and
the regional scalers, and twice for the monthly statistics and their exact quartiles.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from fnmatch import fnmatchcase
from functools import reduce
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import (
    BRAND_MONTH,
    CONTEXT_SERIES,
    HAS_VALID_KEY,
    KEY,
    REGION_MONTH,
)
from panelcast.functions.calendar import calendar_fields, is_valid_month
from panelcast.functions.sql import finite_or_null
from panelcast.operators.joins import join_large, join_copartitioned
from panelcast.operators.lags import get_lag_specs
from panelcast.operators.matrix import PCAResult, Projection
from panelcast.operators.moments import moment_exprs
from panelcast.operators.partitions import (
    repartition_by_input_size,
    estimate_task_count,
)
from panelcast.operators.relational import aggregate, extend, project
from panelcast.plans import brands, contacts, descriptors, lags, market, panel, regions
from panelcast.session import run_concurrently
from panelcast.sources import files
from panelcast.sources.csv_files import read_csv_with_extra_columns
from panelcast.sources.inputs import TABLE_SCHEMAS, InputError, Inputs
from panelcast.sources.scratch import materialize, new_scratch_path, scratch_scope
from panelcast.sources.stored import StoredTable, VersionLog

# Output column order; a trailing * is a glob wildcard.
_COLUMN_ORDER = (
    *KEY,
    *CONTEXT_SERIES,
    "brand_penetration_sum",
    *brands.MONTHLY_SALES,
    *market.MARKET_RATIOS,
    "pca_brand_*",
    "pca_region_*",
    *brands.MONTHLY_SCALERS,
    *brands.BRAND_SCALERS,
    "ss_region_*",
    *brands.BRAND_VS_MARKET,
    "date_month",
    *calendar_fields("date_month"),
    "brand_sales_aggs_*",
    *regions.DEMOGRAPHICS,
    *(name for tab in regions.HCP_TABS for name in tab.columns),
    *(
        name
        for tab in (*contacts.EMAIL_TABS, *contacts.ACTIVITY_TABS)
        for name in tab.columns
    ),
    "n_months",
    "exp_fit_*",
    "month_brand_*",
)

# Columns added in training or final assembly. User-supplied columns must not shadow these.
_RESERVED_NAMES = frozenset(
    [*KEY, "sales", "label", "frame", "fold", "date_month", *brands.BRAND_VS_MARKET]
).union(calendar_fields("date_month"))

# Contact records and per-key features compress less than sales, so each task gets more bytes.
_BYTES_PER_TASK = 6 * 2**20
_TILE_ROWS = 1_024

# Aliases of the monthly statistics, kept for compatibility with existing models.
_SALES_AGGREGATES = {
    "brand_sales_aggs_max": "highest",
    "brand_sales_aggs_mean": "mean",
    "brand_sales_aggs_min": "lowest",
    "brand_sales_aggs_sum": "total",
}


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for building the feature table.

    compat: Reproduce the legacy definitions for models trained on them: the regional mean
        columns contain the standard deviation, and three calendar flags are incorrect.
    descriptors: Inputs to the ``pca_*`` columns: the twelve 'core' descriptors of each
        series, the 'full' descriptor set, or 'none' to omit these columns.
    all_categories: Create a column for every tier, specialty, email type and channel in the data,
        not just the declared ones. This makes the output schema data-dependent.
    derived_dir: Directory with precomputed ``exp_fit`` and ``month_brand_stats``, either as
        stored tables or as CSV files containing the key columns and any other columns.
    regional_dir: Directory with ``regions.csv`` and ``regions_hcps.csv`` that override those
        inputs. They may contain columns beyond the declared schema.

    Every undeclared column in these files becomes a feature: numeric if all its values are
    numbers, categorical otherwise.
    """

    compat: bool = False
    descriptors: Literal["core", "full", "none"] = "core"
    all_categories: bool = False
    derived_dir: str | None = None
    regional_dir: str | None = None


FULL = FeatureSettings(descriptors="full", all_categories=True)


@dataclass(frozen=True)
class PanelState:
    """State fitted across all ``regions``. Every other feature depends only on its own region."""

    regions: DataFrame
    per_brand: DataFrame
    per_brand_month: DataFrame
    region_projection: Projection | None

    def save(self, path: str, settings: FeatureSettings) -> None:
        """Save the state and its ``settings`` as the current version at ``path``."""
        versions = VersionLog(self.per_brand.sparkSession, path)
        previous = versions.current()
        folder = versions.new_folder()
        self.regions.write.parquet(versions.locate(f"{folder}/regions"))
        self.per_brand.write.parquet(versions.locate(f"{folder}/brands"))
        self.per_brand_month.write.parquet(versions.locate(f"{folder}/months"))
        projection = self.region_projection and asdict(self.region_projection)
        record = {
            "folder": folder,
            "projection": projection,
            "settings": asdict(settings),
        }
        versions.commit(record, previous)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple[Self, FeatureSettings]:
        """Load the state and settings written by :meth:`save`."""
        versions = VersionLog(spark, path)
        record = versions.require()
        folder = versions.locate(record["folder"])
        projection = record["projection"]
        dfs = [
            spark.read.parquet(f"{folder}/{name}")
            for name in ("regions", "brands", "months")
        ]
        state = cls(*dfs, projection and Projection.from_record(projection))
        return state, FeatureSettings(**record["settings"])


def build_features(
    inputs: Inputs, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build the feature table. It has no label, but its brand statistics use all regions' sales."""
    return fit_features(inputs, settings)[0]


def fit_features(
    inputs: Inputs, settings: FeatureSettings
) -> tuple[DataFrame, PanelState]:
    """Return the feature table and the fitted state needed to build features for new regions."""

    def build_moment_features() -> list:
        moments = _compute_key_moments(inputs["sales_train"])
        return run_concurrently(
            inputs.spark,
            lambda: compute_brand_scores(moments),
            lambda: fit_regional(moments),
        )

    def compute_brand_scores(moments: DataFrame) -> list[DataFrame]:
        pca = _fit_components(descriptors.brand_components, moments, settings)
        return [materialize(pca.scores.to_columns(), "brand-scores")] if pca else []

    def build_base_features(moments: DataFrame) -> tuple:
        per_key, regional = _build_regional_features(inputs, moments, settings)
        shares = project(
            market.compute_penetration(per_key), [*BRAND_MONTH, "brand_penetration_sum"]
        )
        return per_key, regional, materialize(shares, "shares")

    def fit_regional(moments: DataFrame) -> tuple:
        pca, (per_key, regional, shares) = run_concurrently(
            inputs.spark,
            lambda: _fit_components(descriptors.region_components, moments, settings),
            lambda: build_base_features(moments),
        )
        if pca:
            regional = materialize(
                _join_pca_scores(regional, pca.scores.to_columns()), "regions"
            )
        return per_key, regional, shares, pca and pca.projection

    (scores, (per_key, regional, shares, projection)), (per_brand, monthly) = (
        run_concurrently(
            inputs.spark,
            build_moment_features,
            lambda: _build_brand_features(
                inputs["sales_train"].filter(panel.IS_TARGET), settings
            ),
        )
    )
    per_brand = reduce(brands.with_brands, scores, per_brand)
    known_regions = per_key.select("region").distinct()
    state = PanelState(
        known_regions,
        per_brand,
        market.join_brand_month_features(shares, monthly),
        projection,
    )
    return (
        _assemble_features(
            per_key, regional, state.per_brand_month, per_brand, settings
        ),
        state,
    )


def apply_features(
    inputs: Inputs, state: PanelState, settings: FeatureSettings
) -> DataFrame:
    """Build features for each region in ``inputs`` from its own rows and a fitted ``state``."""
    moments = _compute_key_moments(inputs["sales_train"])
    per_key, regional = _build_regional_features(inputs, moments, settings)
    if state.region_projection:
        matrix = descriptors.region_matrix(
            _select_mean_sales(moments), settings.descriptors == "full"
        )
        regional = _join_pca_scores(
            regional, state.region_projection.apply(matrix).to_columns()
        )
    brand_months = project(per_key, BRAND_MONTH).distinct()
    monthly = materialize(
        market.join_brand_month_features(brand_months, state.per_brand_month), "months"
    )
    return _assemble_features(per_key, regional, monthly, state.per_brand, settings)


def run_feature_job(
    spark: SparkSession,
    data_dir: str,
    features_path: str,
    settings: FeatureSettings = FeatureSettings(),
    file_format: str = "csv",
) -> DataFrame:
    """Validate the inputs, write the feature table as gzip 'csv' or 'parquet', and read it back."""
    inputs = Inputs(spark, data_dir)
    inputs.check()
    with scratch_scope(spark):
        features_df = build_features(inputs, settings)
        return store_features(features_df, features_path, settings, file_format)


def store_features(
    rows: DataFrame,
    features_path: str,
    settings: FeatureSettings,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a feature table and read it back.

    Parquet output serves request lookups, so it is partitioned by month and sorted by region.
    CSV output is for full-table export and is written without a shuffle.
    """
    layout = (
        {"month": "month", "sorted_by": "region"} if file_format == "parquet" else {}
    )
    output_df = rows if layout else _reorder_into_tiles(rows)
    table = StoredTable(rows.sparkSession, features_path)
    return table.replace(output_df, file_format, **layout, compat=settings.compat)


def read_features(
    spark: SparkSession, features_path: str, compat: bool = False
) -> DataFrame:
    """Read the feature table, which must have been built with the same ``compat`` setting."""
    table = StoredTable(spark, features_path)
    if table.versions.require().get("compat", False) != compat:
        raise InputError(
            f"The features at {features_path} were built with compat={not compat}"
        )
    return table.read()


def get_crosstab_columns(columns: Sequence[str]) -> list[str]:
    """Return the crosstab feature columns in ``columns``, excluding their lag columns."""
    crosstabs = (*regions.HCP_TABS, *contacts.EMAIL_TABS, *contacts.ACTIVITY_TABS)
    prefixes = tuple(f"{crosstab.name}_" for crosstab in crosstabs)
    lag_specs = get_lag_specs(lags.LAGGED_COLUMNS, lags.LAG_PERIODS)
    return [
        column
        for column in columns
        if column.startswith(prefixes) and column not in lag_specs
    ]


def _reorder_into_tiles(rows: DataFrame) -> DataFrame:
    """Sort region-clustered rows by month within tiles of a few regions to improve compression.

    Gzip's sliding window covers about thirty rows. Tiling puts repeated month-level values in that
    window as well as region-level ones.
    """
    tiled_df = extend(rows, _tile=f"monotonically_increasing_id() div {_TILE_ROWS}")
    return tiled_df.sortWithinPartitions("_tile", *KEY).drop("_tile")


def _compute_key_moments(sales: DataFrame) -> DataFrame:
    """Compute the moments of the finite sales values for every valid key in ``sales``."""
    clean_df = project(sales.filter(HAS_VALID_KEY), KEY, sales=finite_or_null("sales"))
    return materialize(
        aggregate(
            repartition_by_input_size(clean_df, KEY), KEY, **moment_exprs("sales")
        ),
        "key-moments",
    )


def _select_mean_sales(moments: DataFrame) -> DataFrame:
    return project(moments.filter("n_values > 0"), KEY, sales="mean")


def _fit_components(
    fit_pca: Callable[[DataFrame, bool], PCAResult],
    moments: DataFrame,
    settings: FeatureSettings,
) -> PCAResult | None:
    if settings.descriptors == "none":
        return None
    return fit_pca(_select_mean_sales(moments), settings.descriptors == "full")


def _build_regional_features(
    inputs: Inputs, moments: DataFrame, settings: FeatureSettings
) -> list[DataFrame]:
    """Build per-key (including ``sales``) and per-region features that need no other regions."""
    emails, activity, requests = (
        inputs[name] for name in ("rtes", "activity", "submission_sample")
    )
    n_tasks = estimate_task_count(
        moments, emails, activity, requests, bytes_per_task=_BYTES_PER_TASK
    )
    if settings.all_categories:
        hcp_counts, *contact_counts = contacts.count_all_categories(inputs, n_tasks)
    else:
        hcp_counts = regions.count_hcps(inputs["hcps"])
        contact_counts = contacts.count_by_region_month(emails, activity, n_tasks)
    mean_sales = project(moments, KEY, sales="mean")
    spine = panel.unpivot_target_brands(
        panel.pivot_sales_by_brand(mean_sales, requests, n_tasks)
    )
    per_key = extend(spine, **market.MARKET_RATIOS)
    for counts in contact_counts:
        per_key = join_copartitioned(
            per_key, counts.filter(panel.IS_TARGET), KEY, REGION_MONTH
        )
    per_region = [
        brands.fit_region_scalers(moments, settings.compat),
        regions.build_demographics(
            *_read_regional_inputs(inputs, settings.regional_dir)
        ),
        hcp_counts,
    ]
    return run_concurrently(
        inputs.spark,
        lambda: materialize(_require_unique_columns(per_key), "key-features"),
        lambda: materialize(
            _join_all(per_region, ["region"], "full"), "region-features"
        ),
    )


def _join_pca_scores(regional: DataFrame, scores: DataFrame) -> DataFrame:
    return join_large(regional, scores, ["region"], "full")


def _build_brand_features(
    sales: DataFrame, settings: FeatureSettings
) -> list[DataFrame]:
    """Build the per-brand and per-brand-month sales statistics."""
    folder = settings.derived_dir
    summary = materialize(
        brands.summarize_monthly_sales(sales, quartiles=folder is None), "months"
    )
    stat_exprs = brands.MONTHLY_SALES_AND_SCALERS | _SALES_AGGREGATES
    if folder is None:
        monthly = project(summary, BRAND_MONTH, **stat_exprs, **brands.MONTHLY_SPREAD)
        growth = brands.fit_exponential_growth(monthly)
    else:
        growth = _read_keyed_input(sales.sparkSession, f"{folder}/exp_fit", ["brand"])
        spread = _read_keyed_input(
            sales.sparkSession, f"{folder}/month_brand_stats", BRAND_MONTH
        )
        dfs = [
            project(summary, BRAND_MONTH, **stat_exprs),
            spread.filter(is_valid_month("month")),
        ]
        monthly = materialize(_join_all(dfs, BRAND_MONTH, "full"), "month-features")
    per_brand = _join_all(
        [brands.fit_brand_scalers(summary), growth], ["brand"], "full"
    )
    return [materialize(per_brand, "brand-features"), monthly]


def _assemble_features(
    per_key: DataFrame,
    regional: DataFrame,
    per_brand_month: DataFrame,
    per_brand: DataFrame,
    settings: FeatureSettings,
) -> DataFrame:
    """Join the feature groups. ``per_brand_month`` must cover every month and brand in use."""
    monthly = panel.with_calendar(
        _require_unique_columns(per_brand_month), compat=settings.compat
    )
    columns_to_lag = [
        column for column in monthly.columns if column in lags.LAGGED_COLUMNS
    ]
    df = market.join_brand_month_features(
        per_key.drop("sales"), project(monthly, [*BRAND_MONTH, *columns_to_lag])
    )
    df = lags.with_feature_lags(
        repartition_by_input_size(df, ["region"], _BYTES_PER_TASK)
    )
    df = join_large(df, regional, ["region"], "left")
    df = market.join_brand_month_features(df, monthly.drop(*columns_to_lag))
    df = _require_unique_columns(brands.with_brands(df, per_brand))
    df = extend(df, **brands.BRAND_VS_MARKET)
    return project(df, sorted(df.columns, key=_column_sort_key))


def _read_regional_inputs(inputs: Inputs, folder: str | None) -> list[DataFrame]:
    names = ("regions", "regions_hcps")
    if folder is None:
        return [inputs[name] for name in names]
    return [
        _read_keyed_input(
            inputs.spark, f"{folder}/{name}", ["region"], TABLE_SCHEMAS[name]
        )
        for name in names
    ]


def _read_keyed_input(
    spark: SparkSession,
    path: str,
    key: Sequence[str],
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or stored table, rejecting duplicate keys that would fan out the join."""
    declared = declared or dict.fromkeys(key, "string")
    if files.exists(spark, csv_path := f"{path}.csv"):
        df = read_csv_with_extra_columns(spark, csv_path, declared)
    else:
        df = StoredTable(spark, path).read()
    if missing := sorted(declared.keys() - set(df.columns)):
        raise InputError(f"{path} lacks the columns {missing}")
    if reserved := sorted(_RESERVED_NAMES.intersection(df.drop(*key).columns)):
        raise InputError(f"{path} has columns whose names are taken: {reserved}")
    key_counts = aggregate(df.dropna(subset=key), key, copies="count(*)")
    if not key_counts.filter("copies > 1").isEmpty():
        raise InputError(f"{path} has several rows for one {' and '.join(key)}")
    return df


def _require_unique_columns(rows: DataFrame) -> DataFrame:
    counts = Counter(column.lower() for column in rows.columns)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise InputError(
            f"Supplied tables have columns whose names are taken: {duplicates}"
        )
    return rows


def _join_all(dfs: Sequence[DataFrame], key: Sequence[str], how: str) -> DataFrame:
    return _require_unique_columns(
        reduce(lambda left, right: join_large(left, right, key, how), dfs)
    )


def _column_sort_key(column: str) -> int:
    """Order fixed columns first, then data-dependent columns, then lags."""
    if "_lag_" in column:
        return len(_COLUMN_ORDER) + 1
    positions = (
        i for i, pattern in enumerate(_COLUMN_ORDER) if fnmatchcase(column, pattern)
    )
    return next(positions, len(_COLUMN_ORDER))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, write it as gzip CSV and read it back."""
    return run_feature_job(spark, data_dir, new_scratch_path(spark, "features"))


def feature_table_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with all observed categories and PCA on the full descriptor set."""
    return run_feature_job(
        spark, data_dir, new_scratch_path(spark, "features"), FULL, "parquet"
    )


def feature_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with the legacy definitions and return the affected columns."""
    settings = FeatureSettings(compat=True)
    compat_columns = [
        "ss_region_brand_3_mean",
        "ss_region_brand_12_market_mean",
        "scale_brand_vs_market",
        "is_quarter_end",
        "is_year_start",
        "is_year_end",
    ]
    features_df = run_feature_job(
        spark, data_dir, new_scratch_path(spark, "features"), settings
    )
    return project(features_df, [*KEY, *compat_columns])
