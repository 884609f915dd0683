"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.features`."""

from panelcast.plans.brands_sql import (
    BRAND_EXP_FIT,
    BRAND_MONTH_SALES,
    BRAND_MONTH_SCALERS,
    MONTH_BRAND_STATS,
    REGION_BRAND_SCALERS,
)
from panelcast.plans.contacts_sql import ACTIVITY_FEATURES, EMAIL_FEATURES
from panelcast.plans.lags_sql import LAG_FEATURES
from panelcast.plans.market_sql import BRAND_PENETRATION, MARKET_CONTEXT
from panelcast.plans.panel_sql import CALENDAR_FEATURES, PANEL_SPINE
from panelcast.plans.regions_sql import REGION_DEMOGRAPHICS, REGION_HCP_COUNTS

FEATURES_WITHOUT_COMPONENTS = f"""
SELECT month, region, brand, brand_12_market, brand_3, brand_3_market, brand_penetration_sum,
       monthly.* EXCLUDE (month, brand),
       brand_3_market_penetration, brand_12vs3_market,
       monthly_scalers.* EXCLUDE (month, brand),
       series_scalers.* EXCLUDE (region, brand),
       calendar.* EXCLUDE (month),
       brand_max_sales_per_month AS brand_sales_aggs_max,
       brand_mean_sales_per_month AS brand_sales_aggs_mean,
       brand_min_sales_per_month AS brand_sales_aggs_min,
       brand_total_sales_per_month AS brand_sales_aggs_sum,
       people.* EXCLUDE (region),
       professionals.* EXCLUDE (region),
       emails.* EXCLUDE (month, region, brand),
       contacts.* EXCLUDE (month, region, brand),
       n_months, exp_fit_a, exp_fit_b,
       spread.* EXCLUDE (month, brand),
       lags.* EXCLUDE (month, region, brand)
FROM ({PANEL_SPINE}) spine
LEFT JOIN ({MARKET_CONTEXT}) market USING (month, region)
LEFT JOIN ({BRAND_PENETRATION}) shares USING (month, brand)
LEFT JOIN ({BRAND_MONTH_SALES}) monthly USING (month, brand)
LEFT JOIN ({BRAND_MONTH_SCALERS}) monthly_scalers USING (month, brand)
LEFT JOIN ({REGION_BRAND_SCALERS}) series_scalers USING (region, brand)
LEFT JOIN ({CALENDAR_FEATURES}) calendar USING (month)
LEFT JOIN ({REGION_DEMOGRAPHICS}) people USING (region)
LEFT JOIN ({REGION_HCP_COUNTS}) professionals USING (region)
LEFT JOIN ({EMAIL_FEATURES}) emails USING (month, region, brand)
LEFT JOIN ({ACTIVITY_FEATURES}) contacts USING (month, region, brand)
LEFT JOIN ({BRAND_EXP_FIT}) growth USING (brand)
LEFT JOIN ({MONTH_BRAND_STATS}) spread USING (month, brand)
LEFT JOIN (SELECT month, region, brand, COLUMNS('_lag_') FROM ({LAG_FEATURES})) lags
    USING (month, region, brand)
"""

FEATURE_TABLE_COMPAT = f"""
SELECT month, region, brand,
       ss_region_brand_3_scale AS ss_region_brand_3_mean,
       ss_region_brand_12_market_scale AS ss_region_brand_12_market_mean,
       ss_brand_mean / ss_region_brand_12_market_scale AS scale_brand_vs_market,
       false AS is_quarter_end,
       right(month, 2) IN ('01', '04', '07', '10') AS is_year_start,
       false AS is_year_end
FROM ({PANEL_SPINE})
JOIN ({REGION_BRAND_SCALERS}) USING (region, brand)
"""
