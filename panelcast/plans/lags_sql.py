"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.lags`."""

from panelcast.domain import CONTEXT_SERIES
from panelcast.plans.brands_sql import BRAND_MONTH_SALES
from panelcast.plans.contacts_sql import ACTIVITY_FEATURES
from panelcast.plans.lags import LAGGED_COLUMNS
from panelcast.plans.market_sql import BRAND_PENETRATION, MARKET_CONTEXT
from panelcast.plans.panel_sql import PANEL_SPINE, VALID_MONTH

_LAG_OFFSETS = range(1, 6)
_ROW_LAGS = ", ".join(
    f"lag({column}, {k}) OVER series AS {column}_lag_{k}"
    for column in LAGGED_COLUMNS
    for k in _LAG_OFFSETS
)
_MONTH_LAGS = ", ".join(
    f"max({column}) FILTER (date_diff('month', past.day, own.day) = {k}) AS {column}_lag_{k}"
    for column in CONTEXT_SERIES
    for k in _LAG_OFFSETS
)

LAG_FEATURES = f"""
SELECT month, region, brand, {", ".join(LAGGED_COLUMNS)}, {_ROW_LAGS}
FROM ({PANEL_SPINE})
LEFT JOIN ({MARKET_CONTEXT}) USING (month, region)
LEFT JOIN ({BRAND_PENETRATION}) USING (month, brand)
LEFT JOIN ({BRAND_MONTH_SALES}) USING (month, brand)
LEFT JOIN ({ACTIVITY_FEATURES}) USING (month, region, brand)
WINDOW series AS (PARTITION BY region, brand ORDER BY month)
"""

APPEND_FEATURE_MONTH = f"""
SELECT * FROM ({LAG_FEATURES})
WHERE month <= (SELECT max(month) FROM sales_train WHERE {VALID_MONTH})
"""

CALENDAR_MONTH_LAGS = f"""
SELECT own.month, own.region, own.brand, {_MONTH_LAGS}
FROM (SELECT *, try_cast(month || '-01' AS DATE) AS day FROM ({PANEL_SPINE})) own
LEFT JOIN (SELECT *, try_cast(month || '-01' AS DATE) AS day FROM ({MARKET_CONTEXT})) past
       ON past.region = own.region AND date_diff('month', past.day, own.day) BETWEEN 1 AND 5
GROUP BY own.month, own.region, own.brand
"""
