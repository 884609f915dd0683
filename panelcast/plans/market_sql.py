"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.market`."""

from panelcast.plans.panel_sql import (
    IS_CONTEXT,
    PANEL_SPINE,
    SALES_PER_KEY,
    VALID_SALES,
)

MARKET_CONTEXT = f"""
SELECT *,
       brand_3 / nullif(brand_3_market, 0) AS brand_3_market_penetration,
       brand_12_market / nullif(brand_3_market, 0) AS brand_12vs3_market
FROM (SELECT month, region,
             avg(sales) FILTER (brand = 'brand_12_market') AS brand_12_market,
             avg(sales) FILTER (brand = 'brand_3') AS brand_3,
             avg(sales) FILTER (brand = 'brand_3_market') AS brand_3_market
      FROM ({VALID_SALES})
      WHERE {IS_CONTEXT}
      GROUP BY month, region)
"""

BRAND_PENETRATION = f"""
SELECT month, brand,
       coalesce(sum(sales), 0) AS sales_sum,
       coalesce(sum(brand_12_market), 0) AS market_sum,
       coalesce(sum(sales), 0) / nullif(sum(brand_12_market), 0) AS brand_penetration_sum
FROM ({PANEL_SPINE})
LEFT JOIN ({SALES_PER_KEY}) USING (month, region, brand)
LEFT JOIN ({MARKET_CONTEXT}) USING (month, region)
GROUP BY month, brand
"""

MARKET_SHARE_PANEL = f"""
SELECT month, region, brand, brand_12_market, brand_penetration_sum, brand_12vs3_market,
       lag(brand_12_market) OVER series AS brand_12_market_lag_1,
       lag(brand_penetration_sum) OVER series AS brand_penetration_sum_lag_1
FROM ({PANEL_SPINE})
LEFT JOIN ({MARKET_CONTEXT}) USING (month, region)
LEFT JOIN ({BRAND_PENETRATION}) USING (month, brand)
WINDOW series AS (PARTITION BY region, brand ORDER BY month)
"""
