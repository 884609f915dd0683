"""Forecast explanations (per-feature contributions) and region effect estimation."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import BRAND_MONTH, KEY, REGION_MONTH
from panelcast.models.boosting import LABEL, PREDICTION, BoostedModel, BoostingSettings
from panelcast.models.encoding import ColumnRoles
from panelcast.operators.joins import attach, join_large
from panelcast.operators.relational import aggregate, extend, project
from panelcast.plans import forecast, training
from panelcast.plans.baseline import local_markets
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import materialize, new_scratch_path

# Region is the only feature, so a few deep trees with a high learning rate fit each region's mean.
EFFECT_SETTINGS = BoostingSettings(max_leaves=16, n_trees=8, learning_rate=0.7)


def explain_requests(
    spark: SparkSession, model_path: str, features_path: str, requests: DataFrame
) -> DataFrame:
    """Decompose a saved model's ``prediction`` per request into ``base`` and ``contributions``.

    Both are on the label scale and together sum to the prediction. ``features`` gives the column
    name for each contribution. Regions unseen in training have no region-specific contribution.
    """
    model, feature_table = forecast.load_for_scoring(spark, model_path, features_path)
    return model.explain(training.with_requested_features(requests, feature_table), KEY)


def compute_share_lifts(sales: DataFrame) -> DataFrame:
    """Compute the market share ``lift`` for each training key with a positive market.

    Lift is the key's log share minus the mean log share for its month and brand.
    """
    markets = local_markets(sales).filter("market > 0")
    labelled_df = join_large(training.build_labelled_keys(sales), markets, REGION_MONTH)
    shares = materialize(
        project(labelled_df, KEY, log_share="ln(sales) - ln(market)"), "shares"
    )
    mean_log_shares = aggregate(shares, BRAND_MONTH, usual="avg(log_share)")
    return project(
        attach(shares, mean_log_shares, BRAND_MONTH), KEY, lift="log_share - usual"
    )


def fit_region_effects(
    lifts: DataFrame, requests: DataFrame, settings: BoostingSettings = EFFECT_SETTINGS
) -> DataFrame:
    """Return the lift count, mean lift and fitted ``effect`` for each region in either input.

    Regions with no lifts all get the same effect, which is 0 if ``lifts`` is empty.
    """
    train_df = project(lifts, ["region"], **{LABEL: "lift"})
    combined = train_df.unionByName(requests.select("region"), allowMissingColumns=True)
    regions = aggregate(
        combined, ["region"], n_rows=f"count({LABEL})", mean_lift=f"avg({LABEL})"
    )
    if train_df.isEmpty():
        return extend(regions, effect="0D")
    model = BoostedModel.fit(
        train_df, ColumnRoles.from_schema(train_df.schema, [LABEL]), settings
    )
    return model.predict(regions, regions.columns).withColumnRenamed(
        PREDICTION, "effect"
    )


def forecast_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the features and model, then reload them to explain the forecast for each request."""
    output_dir = output_dir or new_scratch_path(spark, "model")
    forecast.store_features_and_model(spark, data_dir, output_dir)
    requests = Inputs(spark, data_dir)["submission_sample"]
    return explain_requests(
        spark, f"{output_dir}/model", f"{output_dir}/features", requests
    )


def region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's deviation from the average market share using boosted trees."""
    inputs = Inputs(spark, data_dir)
    return fit_region_effects(
        compute_share_lifts(inputs["sales_train"]), inputs["submission_sample"]
    )
