"""DuckDB SQL equivalents of :mod:`panelcast.plans.revisions`."""

from panelcast.plans.market_sql import MARKET_SHARE_PANEL
from panelcast.plans.panel_sql import SALES_PER_KEY, VALID_KEY

MERGE_SALES_REVISIONS = f"""
SELECT month, region, brand, coalesce(winner.sales, reported.sales) AS sales, revision_id
FROM ({SALES_PER_KEY}) reported
FULL JOIN (SELECT * FROM sales_revisions
           WHERE {VALID_KEY} AND (withdrawn OR isfinite(sales))
           QUALIFY row_number() OVER (
               PARTITION BY month, region, brand ORDER BY issued_at DESC, revision_id DESC
           ) = 1) winner USING (month, region, brand)
WHERE withdrawn IS NOT TRUE
"""

REFRESH_REVISED_FEATURES = f"""
WITH revised_sales AS ({MERGE_SALES_REVISIONS})
{MARKET_SHARE_PANEL.replace("sales_train", "revised_sales")}
"""

REVISED_SALES_SUMMARY = f"""
SELECT month, brand, count(*) AS n_regions, count(revision_id) AS n_revised,
       sum(sales) AS total, min(sales) AS minimum, max(sales) AS maximum
FROM ({MERGE_SALES_REVISIONS})
GROUP BY month, brand
"""
