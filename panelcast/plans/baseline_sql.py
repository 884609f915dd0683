"""DuckDB reference queries for :mod:`panelcast.plans.baseline`."""

from panelcast.plans.panel_sql import SALES_PER_KEY
from panelcast.plans.training_sql import GROUP_FOLDS, LABELLED_KEYS

LOCAL_MARKETS = f"""
SELECT month, region, sales AS market FROM ({SALES_PER_KEY}) WHERE brand = 'brand_12_market'
"""

SHARE_BASELINE_FORECAST = f"""
SELECT month, region, brand, share * market AS sales,
       0.9 * (share * market) AS lower, 1.1 * (share * market) AS upper
FROM (SELECT month, region, brand FROM submission_sample)
LEFT JOIN ({LOCAL_MARKETS}) USING (month, region)
LEFT JOIN (SELECT month, brand, sum(sales) / nullif(sum(market), 0) AS share
           FROM ({SALES_PER_KEY}) JOIN ({LOCAL_MARKETS}) USING (month, region)
           GROUP BY month, brand) USING (month, brand)
"""

_HELD_OUT_FORECASTS = f"""
SELECT fold, brand, sales,
       market * sum(sales) OVER other_folds / sum(market) OVER other_folds AS forecast
FROM ({LABELLED_KEYS})
JOIN ({GROUP_FOLDS}) USING (region)
JOIN ({LOCAL_MARKETS}) USING (month, region)
WHERE market > 0
WINDOW other_folds AS (
    PARTITION BY month, brand ORDER BY fold
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
)
QUALIFY forecast IS NOT NULL
"""
_BAND_COVERAGE = "avg((abs(sales - forecast) <= (0.1 + 1e-9) * forecast)::INTEGER)"

BASELINE_BACKTEST = f"""
SELECT fold, brand, count(*) AS n_rows,
       avg(abs(sales - forecast)) AS mae, avg(pow(sales - forecast, 2)) AS mse,
       if(min(sales) < max(sales), 1 - mse / var_pop(sales), NULL) AS r2,
       {_BAND_COVERAGE} AS band_coverage
FROM ({_HELD_OUT_FORECASTS})
GROUP BY fold, brand
"""

BAND_CALIBRATION = f"""
SELECT brand, count(*) AS n_rows, {_BAND_COVERAGE} AS band_coverage,
       quantile_cont(sales / forecast, 0.1) AS lower_factor,
       median(sales / forecast) AS median_factor,
       quantile_cont(sales / forecast, 0.9) AS upper_factor
FROM ({_HELD_OUT_FORECASTS})
GROUP BY brand
"""
