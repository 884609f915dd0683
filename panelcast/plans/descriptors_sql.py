"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.descriptors`."""

from panelcast.domain import CONTEXT_SERIES
from panelcast.plans.panel_sql import IS_CONTEXT, SALES_PER_KEY


def series_points(keys: str, order_by: str) -> str:
    """Build SQL for each point's value, index, forward difference, series statistics and run.

    ``run_length`` counts the consecutive points that lie on the same side of the mean.
    """
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {keys}, sign(x - mu), run) AS run_length
    FROM (
        SELECT *, i - row_number() OVER (PARTITION BY {keys}, sign(x - mu) ORDER BY i) AS run
        FROM (
            SELECT {keys}, sales AS x, row_number() OVER ordered - 1 AS i,
                   lead(sales) OVER ordered AS next_x, next_x - x AS step,
                   count(*) OVER whole AS n,
                   min(sales) OVER whole AS lo, max(sales) OVER whole AS hi,
                   if(lo = hi, lo, avg(sales) OVER whole) AS mu,
                   if(lo = hi, 0, stddev_pop(sales) OVER whole) AS sigma
            FROM ({SALES_PER_KEY})
            WINDOW whole AS (PARTITION BY {keys}), ordered AS (PARTITION BY {keys} ORDER BY {order_by})
        )
    )
    """


REGIONAL_POINTS = series_points("region, brand", "month")
_BRAND_POINTS = series_points("brand", "month, region")

_CORE_DESCRIPTORS = {
    "length": "count(*)",
    "mean": "max(mu)",
    "median": "median(x)",
    "minimum": "min(x)",
    "maximum": "max(x)",
    "standard_deviation": "max(sigma)",
    "variation_coefficient": "max(sigma / nullif(mu, 0))",
    "mean_abs_change": "avg(abs(step))",
    "trend_slope": "if(count(*) > 1, regr_slope(x, i), NULL)",
    "autocorrelation_1": "avg((x - mu) * (next_x - mu) / nullif(sigma * sigma, 0))",
    "longest_above_mean": "max(if(x > mu, run_length, 0))",
    "first_maximum": "min(i) FILTER (x = hi) / count(*)",
}
_CORE_COLUMNS = ", ".join(
    f"{formula} AS {name}" for name, formula in _CORE_DESCRIPTORS.items()
)
_PIVOT_COLUMNS = ", ".join(
    f"max({name}) FILTER (brand = '{series}') AS {series}__{name}"
    for series in CONTEXT_SERIES
    for name in _CORE_DESCRIPTORS
)

BRAND_SERIES_DESCRIPTORS = (
    f"SELECT brand, {_CORE_COLUMNS} FROM ({_BRAND_POINTS}) GROUP BY brand"
)

BRAND_SERIES_AUTOCORRELATION = f"""
WITH points AS ({_BRAND_POINTS})
SELECT own.brand, lag::INTEGER AS lag, count(*) AS n_pairs,
       avg((own.x - own.mu) * (later.x - own.mu) / nullif(pow(own.sigma, 2), 0)) AS autocorrelation
FROM (SELECT *, unnest(range(1, 41)) AS lag FROM points) own
JOIN points later ON later.brand = own.brand AND later.i = own.i + lag
GROUP BY own.brand, lag
"""

REGION_DESCRIPTOR_MATRIX = f"""
SELECT region, {_PIVOT_COLUMNS}
FROM (SELECT region, brand, {_CORE_COLUMNS}
      FROM ({REGIONAL_POINTS})
      WHERE {IS_CONTEXT}
      GROUP BY region, brand)
GROUP BY region
"""

STANDARDIZED_DESCRIPTORS = f"""
WITH numbers AS (
    SELECT region, COLUMNS(* EXCLUDE (region))::DOUBLE FROM ({REGION_DESCRIPTOR_MATRIX})
)
SELECT region, feature,
       (number - avg(number) OVER across) / stddev_pop(number) OVER across AS z_score
FROM numbers UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (region))))
WINDOW across AS (PARTITION BY feature)
QUALIFY count(number) OVER across = count(*) OVER across
    AND min(number) OVER across < max(number) OVER across
"""
