"""DuckDB SQL equivalent of the report in :mod:`panelcast.plans.validation`."""

from panelcast.plans.panel_sql import VALID_KEY

_VALID_CONTACT_KEY = f"{VALID_KEY} AND hcp IS NOT NULL"

VALIDATE_INPUTS = f"""
WITH checked (table_name, region, has_key, has_value, reports) AS (
    SELECT 'sales_train', region, {VALID_KEY}, isfinite(sales),
           count(*) FILTER (isfinite(sales)) OVER (PARTITION BY month, region, brand)
    FROM sales_train
    UNION ALL SELECT 'submission_sample', region, {VALID_KEY}, true, 1 FROM submission_sample
    UNION ALL SELECT 'regions', region, region IS NOT NULL, true, 1 FROM regions
    UNION ALL SELECT 'regions_hcps', region, region IS NOT NULL, true, 1 FROM regions_hcps
    UNION ALL SELECT 'hcps', region, region IS NOT NULL AND hcp IS NOT NULL, true, 1 FROM hcps
    UNION ALL SELECT 'activity', region, {_VALID_CONTACT_KEY}, isfinite("count"), 1 FROM activity
    UNION ALL SELECT 'rtes', region, {_VALID_CONTACT_KEY}, no_openings IS NOT NULL, 1
    FROM (SELECT *, left(time_sent, 7) AS month FROM rtes)
)
SELECT table_name,
       CASE WHEN has_key IS NOT TRUE THEN 'bad_key'
            WHEN has_value IS NOT TRUE THEN 'missing_value'
            WHEN reports > 1 THEN 'repeated_key'
            WHEN regions.region IS NULL THEN 'unknown_region'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM checked
LEFT JOIN regions ON regions.region = checked.region
GROUP BY table_name, verdict
"""
