"""DuckDB SQL for the output of :mod:`panelcast.streaming.sales` once all input is processed."""

from panelcast.plans.brands_sql import BRAND_MONTH_SALES, BRAND_MONTH_SCALERS
from panelcast.plans.panel_sql import IS_CONTEXT, SALES_PER_KEY, VALID_SALES

SALES_SCALERS = f"""
SELECT *
FROM (SELECT month, brand, count(*) AS n_rows FROM ({VALID_SALES}) GROUP BY month, brand)
JOIN ({BRAND_MONTH_SALES}) USING (month, brand)
JOIN ({BRAND_MONTH_SCALERS}) USING (month, brand)
"""

SALES_LAGS = f"""
SELECT *, {", ".join(f"lag(sales, {k}) OVER series AS sales_lag_{k}" for k in range(1, 6))}
FROM ({SALES_PER_KEY})
WHERE {IS_CONTEXT}
WINDOW series AS (PARTITION BY region, brand ORDER BY month)
"""
