"""DuckDB reference queries for :mod:`panelcast.plans.brands`."""

from panelcast.plans.panel_sql import PANEL_SPINE, VALID_SALES

_RANGE_SCALE = "if(min(sales) = max(sales), 1, 1 / (max(sales) - min(sales)))"
_STANDARD_SCALE = "if(min(sales) = max(sales), 1, stddev_pop(sales))"

BRAND_MONTH_SALES = f"""
SELECT month, brand,
       sum(sales) AS brand_total_sales_per_month, avg(sales) AS brand_mean_sales_per_month,
       min(sales) AS brand_min_sales_per_month, max(sales) AS brand_max_sales_per_month
FROM ({VALID_SALES})
GROUP BY month, brand
"""

BRAND_MONTH_SCALERS = f"""
SELECT month, brand,
       {_RANGE_SCALE} AS mm_sales_scale, -min(sales) * {_RANGE_SCALE} AS mm_sales_min,
       {_STANDARD_SCALE} AS ss_sales_scale, avg(sales) AS ss_sales_min
FROM ({VALID_SALES})
GROUP BY month, brand
"""

REGION_BRAND_SCALERS = f"""
WITH per_brand AS (
    SELECT brand,
           {_RANGE_SCALE} AS mm_brand_scale, -min(sales) * {_RANGE_SCALE} AS mm_brand_min,
           {_STANDARD_SCALE} AS ss_brand_scale, avg(sales) AS ss_brand_mean
    FROM ({VALID_SALES})
    GROUP BY brand
), per_series AS (
    SELECT region, brand, {_STANDARD_SCALE} AS scale, avg(sales) AS mean
    FROM ({VALID_SALES})
    GROUP BY region, brand
)
SELECT own.region, own.brand, mm_brand_scale, mm_brand_min, ss_brand_scale, ss_brand_mean,
       rival.scale AS ss_region_brand_3_scale, rival.mean AS ss_region_brand_3_mean,
       market.scale AS ss_region_brand_12_market_scale,
       market.mean AS ss_region_brand_12_market_mean,
       ss_brand_mean / nullif(market.mean, 0) AS scale_brand_vs_market
FROM (SELECT DISTINCT region, brand FROM ({PANEL_SPINE})) own
LEFT JOIN per_brand ON per_brand.brand = own.brand
LEFT JOIN per_series rival ON rival.region = own.region AND rival.brand = 'brand_3'
LEFT JOIN per_series market ON market.region = own.region AND market.brand = 'brand_12_market'
"""

BRAND_EXP_FIT = f"""
WITH totals AS (
    SELECT brand, try_cast(month || '-01' AS DATE) AS day, sum(sales) AS total
    FROM ({VALID_SALES})
    GROUP BY brand, month
), points AS (
    SELECT brand, ln(total) AS y, date_diff('month', min(day) OVER (PARTITION BY brand), day) AS t
    FROM totals
    WHERE total > 0
)
SELECT brand, count(t) AS n_months,
       if(count(t) > 1, exp(regr_intercept(y, t)), NULL) AS exp_fit_a,
       if(count(t) > 1, regr_slope(y, t), NULL) AS exp_fit_b
FROM (SELECT DISTINCT brand FROM totals)
LEFT JOIN points USING (brand)
GROUP BY brand
"""

MONTH_BRAND_STATS = f"""
SELECT month, brand, count(*) AS month_brand_count, stddev_pop(sales) AS month_brand_std,
       quantile_cont(sales, 0.25) AS month_brand_q25,
       quantile_cont(sales, 0.5) AS month_brand_q50,
       quantile_cont(sales, 0.75) AS month_brand_q75
FROM ({VALID_SALES})
GROUP BY month, brand
"""

OTHER_REGION_SALES_STATS = f"""
SELECT own.month, own.region, own.brand, count(sales) AS n_other, sum(sales) AS other_total,
       avg(sales) AS other_mean, min(sales) AS other_min, max(sales) AS other_max
FROM ({PANEL_SPINE}) own
LEFT JOIN ({VALID_SALES}) peer
       ON peer.month = own.month AND peer.brand = own.brand AND peer.region != own.region
GROUP BY own.month, own.region, own.brand
"""
