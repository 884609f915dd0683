"""Sales panel preparation: valid sales records and the key spine that features join to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import (
    CONTEXT_SERIES,
    HAS_VALID_KEY,
    KEY,
    REGION_MONTH,
    TARGET_BRANDS,
)
from panelcast.functions.calendar import calendar_fields, first_day
from panelcast.functions.sql import finite_or_null, is_finite, is_one_of, literal
from panelcast.functions.statistics import exact_mean
from panelcast.operators.partitions import (
    repartition_by_keys,
    repartition_by_input_size,
)
from panelcast.operators.relational import aggregate, extend, project, explode_rows
from panelcast.sources.inputs import Inputs

IS_TARGET = is_one_of("brand", TARGET_BRANDS)
IS_CONTEXT = is_one_of("brand", CONTEXT_SERIES)
IS_PANEL_KEY = f"{IS_TARGET} AND {HAS_VALID_KEY}"


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with a valid key and a finite sales value. Does not deduplicate."""
    return sales.filter(f"{is_finite('sales')} AND {HAS_VALID_KEY}")


def average_sales_per_key(
    sales: DataFrame, partition_keys: Sequence[str] = KEY
) -> DataFrame:
    """Average the valid sales records for each month, region and brand.

    Rows with the same values in ``partition_keys``, a subset of these columns, share a partition.
    """
    return aggregate(
        repartition_by_input_size(filter_valid_sales(sales), partition_keys),
        KEY,
        sales=exact_mean("sales"),
    )


def union_sales_and_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the keys of both tables. ``sales`` is null for requests and non-finite values."""
    sales_rows = project(sales, KEY, sales=finite_or_null("sales"), is_request="false")
    return sales_rows.unionByName(
        project(requests, KEY, sales="double(NULL)", is_request="true")
    )


def build_spine(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct target-brand keys, flagged as historical, requested or both."""
    keys = union_sales_and_requests(sales, requests).filter(IS_PANEL_KEY)
    return aggregate(
        keys, KEY, in_history="max(NOT is_request)", requested="max(is_request)"
    )


def pivot_sales_by_brand(
    sales: DataFrame, requests: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Pivot to one row per month and region, with a mean sales column for each known brand.

    ``has_<brand>`` flags whether that target brand's key is in the spine. This single aggregation
    replaces joining the spine to the context series and to its own sales. If ``num_partitions``
    is set, the rows are first repartitioned by month and region.
    """
    brands = (*CONTEXT_SERIES, *TARGET_BRANDS)
    combined = union_sales_and_requests(sales, requests)
    valid_rows = combined.filter(f"{is_one_of('brand', brands)} AND {HAS_VALID_KEY}")
    return aggregate(
        (
            repartition_by_keys(valid_rows, REGION_MONTH, num_partitions)
            if num_partitions
            else valid_rows
        ),
        REGION_MONTH,
        **{brand: mean_sales_expr(brand) for brand in brands},
        **{f"has_{brand}": f"max(brand = {literal(brand)})" for brand in TARGET_BRANDS},
    )


def unpivot_target_brands(pivoted: DataFrame) -> DataFrame:
    """Unpivot :func:`pivot_sales_by_brand` output to one row per spine key, with its ``sales``."""
    brand_columns = [
        name for brand in TARGET_BRANDS for name in (brand, f"has_{brand}")
    ]
    # Spark does not prune columns that pass through the explode. All downstream consumers
    # therefore have the same aggregation in their plans and reuse one scan and one shuffle.
    shared_columns = {
        name: name for name in pivoted.drop(*REGION_MONTH, *brand_columns).columns
    }
    row_exprs = [
        {"brand": literal(brand), "sales": brand, "present": f"has_{brand}"}
        | shared_columns
        for brand in TARGET_BRANDS
    ]
    return (
        explode_rows(pivoted, REGION_MONTH, row_exprs).filter("present").drop("present")
    )


def mean_sales_expr(brand: str) -> str:
    """Return a SQL aggregate expression for mean sales, filtered to ``brand``."""
    return f"avg(sales) FILTER (WHERE brand = {literal(brand)})"


def with_calendar(
    df: DataFrame, month_expr: str = "month", compat: bool = False
) -> DataFrame:
    """Add ``date_month`` and the calendar fields derived from the SQL expression ``month_expr``."""
    with_date = extend(df, date_month=first_day(month_expr))
    return extend(with_date, **calendar_fields("date_month", compat))


def panel_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical and requested target-brand keys that all features join to."""
    inputs = Inputs(spark, data_dir)
    return build_spine(inputs["sales_train"], inputs["submission_sample"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, calendar fields and flags per distinct month string; null if malformed."""
    inputs = Inputs(spark, data_dir)
    combined = union_sales_and_requests(
        inputs["sales_train"], inputs["submission_sample"]
    )
    return with_calendar(combined.select("month").dropna().distinct())
