"""DuckDB reference queries for :mod:`panelcast.plans.contacts`."""

from panelcast.domain import CHANNELS, EMAIL_TYPES, SPECIALTIES
from panelcast.plans.panel_sql import VALID_KEY, VALID_MONTH
from panelcast.plans.regions_sql import crosstab_columns_sql

_KEY = "month, region, brand"
_HCPS_WITH_REGION = "SELECT * FROM hcps WHERE region IS NOT NULL"
_EMAILS = (
    f"SELECT * FROM (SELECT *, left(time_sent, 7) AS month FROM rtes) WHERE {VALID_KEY}"
)
_ACTIVITY = f"""
SELECT *, if(isfinite("count"), "count", NULL) AS contacts FROM activity WHERE {VALID_KEY}
"""
_DISTINCT_HCP_COUNT = "count(DISTINCT hcp)"

EMAIL_FEATURES = f"""
SELECT {_KEY},
       {crosstab_columns_sql("email_type_count_", "email_type", EMAIL_TYPES, "count(content_id)")},
       {crosstab_columns_sql("hcp_speciality_count_", "specialty", SPECIALTIES, _DISTINCT_HCP_COUNT)},
       {crosstab_columns_sql("email_type_opening_", "email_type", EMAIL_TYPES, "sum(no_openings)")}
FROM ({_EMAILS})
GROUP BY {_KEY}
"""

ACTIVITY_FEATURES = f"""
SELECT {_KEY},
       {crosstab_columns_sql("activity_channel_sum_", "channel", CHANNELS, "fsum(contacts)")},
       {crosstab_columns_sql("hcp_activity_", "specialty", SPECIALTIES, _DISTINCT_HCP_COUNT)}
FROM ({_ACTIVITY})
GROUP BY {_KEY}
"""

DISCOVERED_CROSSTABS = " UNION ALL ".join(
    f"""
    SELECT '{prefix}' || category AS column_name,
           (SELECT count(DISTINCT ({key_cols})) FROM ({source_sql}) WHERE {pivot_col} IS NOT NULL) AS n_keys,
           count(*) FILTER (cell != 0) AS n_nonzero, sum(cell)::BIGINT AS total
    FROM (SELECT {pivot_col} AS category, coalesce(trunc({agg_expr}), 0) AS cell
          FROM ({source_sql})
          WHERE {pivot_col} IS NOT NULL
          GROUP BY {key_cols}, {pivot_col})
    GROUP BY category
    """
    for prefix, source_sql, key_cols, pivot_col, agg_expr in [
        ("hcps_priority_", _HCPS_WITH_REGION, "region", "tier", _DISTINCT_HCP_COUNT),
        (
            "HCP region count ",
            _HCPS_WITH_REGION,
            "region",
            "specialty",
            _DISTINCT_HCP_COUNT,
        ),
        ("email_type_count_", _EMAILS, _KEY, "email_type", "count(content_id)"),
        ("hcp_speciality_count_", _EMAILS, _KEY, "specialty", _DISTINCT_HCP_COUNT),
        ("email_type_opening_", _EMAILS, _KEY, "email_type", "sum(no_openings)"),
        ("activity_channel_sum_", _ACTIVITY, _KEY, "channel", "fsum(contacts)"),
        ("hcp_activity_", _ACTIVITY, _KEY, "specialty", _DISTINCT_HCP_COUNT),
    ]
)

# Exact distinct counts for comparison with the sketch estimates.
EXACT_HCP_REACH = f"""
WITH contacts AS (
    SELECT *, min(month) OVER (PARTITION BY brand, specialty, hcp) AS first_month
    FROM (SELECT brand, specialty, hcp, month FROM activity
          UNION ALL
          SELECT brand, specialty, hcp, left(time_sent, 7) FROM rtes)
    WHERE {VALID_MONTH} AND brand IS NOT NULL AND specialty IS NOT NULL AND hcp IS NOT NULL
)
SELECT brand, specialty, month, count(*) AS n_records, {_DISTINCT_HCP_COUNT} AS reach,
       (sum({_DISTINCT_HCP_COUNT} FILTER (month = first_month))
           OVER (PARTITION BY brand, specialty ORDER BY month))::BIGINT AS reach_to_date
FROM contacts
GROUP BY brand, specialty, month
"""
