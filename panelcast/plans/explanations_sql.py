"""DuckDB SQL equivalent of the model-independent part of :mod:`panelcast.plans.explanations`."""

from panelcast.plans.baseline_sql import LOCAL_MARKETS
from panelcast.plans.training_sql import LABELLED_KEYS

REGION_LIFTS = f"""
SELECT region, count(lift) AS n_rows, avg(lift) AS mean_lift
FROM (SELECT region,
             ln(sales / market) - avg(ln(sales / market)) OVER (PARTITION BY month, brand) AS lift
      FROM ({LABELLED_KEYS}) JOIN ({LOCAL_MARKETS}) USING (month, region)
      WHERE market > 0
      UNION ALL
      SELECT region, NULL FROM submission_sample)
GROUP BY region
"""
