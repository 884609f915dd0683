"""Per-brand sales statistics across regions, and the scaling parameters derived from them.

Unless noted otherwise, all valid sales records are included, even duplicates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from panelcast.domain import BRAND_MONTH, KEY, SERIES_KEY, TARGET_MARKET
from panelcast.functions import statistics
from panelcast.functions.sql import is_one_of, literal
from panelcast.operators.growth import fit_least_squares_growth, fit_log_linear_growth
from panelcast.operators.joins import join_large
from panelcast.operators.moments import moment_exprs, merge_moments
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.operators.peers import compute_peer_statistics
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.relational import aggregate, extend, project
from panelcast.operators.sketches import estimate_quantiles
from panelcast.plans import panel
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.stored import StoredTable

MONTHLY_SALES = {
    "brand_total_sales_per_month": "sum(sales)",
    "brand_mean_sales_per_month": "avg(sales)",
    "brand_min_sales_per_month": "min(sales)",
    "brand_max_sales_per_month": "max(sales)",
}

# "mm" is min-max scaling and "ss" is standard scaling. Existing models depend on these column
# names: mm_*_min is the offset added after scaling, and ss_sales_min is the mean.
MONTHLY_SCALERS = {
    "mm_sales_scale": statistics.min_max_scale("sales"),
    "mm_sales_min": statistics.min_max_offset("sales"),
    "ss_sales_scale": statistics.standard_scale("sales"),
    "ss_sales_min": "avg(sales)",
}
# SQL expressions over the columns produced by ``moments.moment_exprs``.
_STANDARD_SCALE = "if(lowest = highest, 1D, sqrt(variance))"
_MIN_MAX_SCALE = "if(lowest = highest, 1D, try_divide(1D, highest - lowest))"
_MIN_MAX_OFFSET = f"0D - lowest * {_MIN_MAX_SCALE}"
BRAND_SCALERS = {
    "mm_brand_scale": _MIN_MAX_SCALE,
    "mm_brand_min": _MIN_MAX_OFFSET,
    "ss_brand_scale": _STANDARD_SCALE,
    "ss_brand_mean": "mean",
}
BRAND_VS_MARKET = {
    "scale_brand_vs_market": f"try_divide(ss_brand_mean, ss_region_{TARGET_MARKET}_mean)"
}
SCALED_CONTEXT_SERIES = ("brand_3", TARGET_MARKET)

_QUARTILES = {"q25": Fraction(1, 4), "q50": Fraction(1, 2), "q75": Fraction(3, 4)}

# SQL expressions over the columns produced by :func:`summarize_monthly_sales`.
MONTHLY_SALES_AND_SCALERS = {
    "brand_total_sales_per_month": "total",
    "brand_mean_sales_per_month": "mean",
    "brand_min_sales_per_month": "lowest",
    "brand_max_sales_per_month": "highest",
    "mm_sales_scale": _MIN_MAX_SCALE,
    "mm_sales_min": _MIN_MAX_OFFSET,
    "ss_sales_scale": _STANDARD_SCALE,
    "ss_sales_min": "mean",
}
MONTHLY_SPREAD = {
    "month_brand_count": "n_values",
    "month_brand_std": "sqrt(variance)",
    **{
        f"month_brand_{name}": f"quantiles[{index}]"
        for index, name in enumerate(_QUARTILES)
    },
}


def fit_brand_scalers(partial_moments: DataFrame) -> DataFrame:
    """Compute each target brand's scaling parameters by merging its partial sales moments."""
    brand_moments = merge_moments(partial_moments.filter(panel.IS_TARGET), ["brand"])
    return project(brand_moments, ["brand"], **BRAND_SCALERS)


def fit_region_scalers(partial_moments: DataFrame, compat: bool = False) -> DataFrame:
    """Compute the per-region scale and mean of ``SCALED_CONTEXT_SERIES`` from partial moments.

    With ``compat``, the "mean" columns contain the scale instead.
    """
    stat_exprs = {
        "scale": _STANDARD_SCALE,
        "mean": _STANDARD_SCALE if compat else "mean",
    }
    pivot_exprs = {
        f"ss_region_{series}_{name}": f"max({expr}) FILTER (WHERE brand = {literal(series)})"
        for series in SCALED_CONTEXT_SERIES
        for name, expr in stat_exprs.items()
    }
    context_moments = repartition_by_input_size(
        partial_moments.filter(is_one_of("brand", SCALED_CONTEXT_SERIES)), ["region"]
    )
    return aggregate(
        merge_moments(context_moments, SERIES_KEY), ["region"], **pivot_exprs
    )


def with_brands(rows: DataFrame, per_brand: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per brand. Only the target brands are broadcast."""
    return rows.join(broadcast(per_brand.filter(panel.IS_TARGET)), "brand", "left")


def fit_exponential_growth(monthly_sales: DataFrame) -> DataFrame:
    """Fit ``a * exp(b * t)`` to each brand's positive ``MONTHLY_SALES`` totals."""
    curves = fit_log_linear_growth(
        monthly_sales, ["brand"], "month", "brand_total_sales_per_month"
    )
    return project(curves, ["brand"], n_months="n_points", exp_fit_a="a", exp_fit_b="b")


def summarize_monthly_sales(sales: DataFrame, quartiles: bool = True) -> DataFrame:
    """Compute the moments and ``total`` of sales per month and brand.

    ``quartiles`` adds exact quartiles in the array column ``quantiles``, which takes a second pass.
    """
    valid_sales = panel.filter_valid_sales(sales)
    if not quartiles:
        return aggregate(
            valid_sales, BRAND_MONTH, **moment_exprs("sales"), total="sum(sales)"
        )
    fractions = list(_QUARTILES.values())
    return exact_quantiles(
        valid_sales, BRAND_MONTH, "sales", fractions, with_moments=True
    )


def monthly_spread(sales: DataFrame) -> DataFrame:
    """Return the record count, standard deviation and exact quartiles per month and brand."""
    return project(summarize_monthly_sales(sales), BRAND_MONTH, **MONTHLY_SPREAD)


def brand_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, mean, minimum and maximum sales per month and brand."""
    sales = panel.filter_valid_sales(Inputs(spark, data_dir)["sales_train"])
    return aggregate(sales, BRAND_MONTH, **MONTHLY_SALES)


def brand_month_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min-max and standard scaling parameters per month and brand."""
    sales = panel.filter_valid_sales(Inputs(spark, data_dir)["sales_train"])
    return aggregate(sales, BRAND_MONTH, **MONTHLY_SCALERS)


def region_brand_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand scalers, region scalers and the brand-to-market mean ratio per panel series."""
    inputs = Inputs(spark, data_dir)
    sales = inputs["sales_train"]
    sales_and_requests = panel.union_sales_and_requests(
        sales, inputs["submission_sample"]
    )
    series_keys = project(
        sales_and_requests.filter(panel.IS_PANEL_KEY), SERIES_KEY
    ).distinct()
    series_moments = aggregate(
        panel.filter_valid_sales(sales), SERIES_KEY, **moment_exprs("sales")
    )
    brand_moments = aggregate(
        panel.filter_valid_sales(sales), ["brand"], **moment_exprs("sales")
    )
    with_brand_scalers = with_brands(series_keys, fit_brand_scalers(brand_moments))
    return extend(
        join_large(
            with_brand_scalers, fit_region_scalers(series_moments), ["region"], "left"
        ),
        **BRAND_VS_MARKET,
    )


def brand_exp_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each brand's growth curve and write it as the feature job's ``exp_fit`` input."""
    output_dir = output_dir or new_scratch_path(spark, "derived")
    curves = fit_exponential_growth(brand_month_sales(spark, data_dir))
    return StoredTable(spark, f"{output_dir}/exp_fit").replace(curves)


def month_brand_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each brand's monthly sales dispersion and write it as the ``month_brand_stats`` input."""
    output_dir = output_dir or new_scratch_path(spark, "derived")
    monthly_stats = monthly_spread(Inputs(spark, data_dir)["sales_train"])
    return StoredTable(spark, f"{output_dir}/month_brand_stats").replace(monthly_stats)


def other_region_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-region-out brand-month sales statistics per key, avoiding target leakage."""
    inputs = Inputs(spark, data_dir)
    rows = panel.union_sales_and_requests(
        inputs["sales_train"], inputs["submission_sample"]
    )
    panel_rows = rows.filter(panel.IS_PANEL_KEY)
    peer_stats = compute_peer_statistics(
        panel_rows, BRAND_MONTH, "region", "sales", few_groups=True
    )
    return project(
        peer_stats,
        [*KEY, *(column for column in peer_stats.columns if column not in KEY)],
    )


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's sales quartiles per month and across all months (period 'all')."""
    sales = panel.filter_valid_sales(Inputs(spark, data_dir)["sales_train"])
    period_sales = project(
        sales, ["brand", "sales"], period="explode(array(month, 'all'))"
    )
    fractions = {name: float(fraction) for name, fraction in _QUARTILES.items()}
    return estimate_quantiles(period_sales, ["brand", "period"], "sales", **fractions)


def regional_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit growth curves in batches to the mean monthly sales of each region and target brand."""
    sales = panel.average_sales_per_key(
        Inputs(spark, data_dir)["sales_train"].filter(panel.IS_TARGET)
    )
    return fit_least_squares_growth(sales, SERIES_KEY, "month", "sales")
