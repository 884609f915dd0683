"""DuckDB SQL equivalents of :mod:`panelcast.plans.panel`, plus shared SQL fragments."""

VALID_MONTH = "regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')"
VALID_KEY = f"{VALID_MONTH} AND region IS NOT NULL AND brand IS NOT NULL"
IS_CONTEXT = "brand IN ('brand_12_market', 'brand_3', 'brand_3_market')"

VALID_SALES = f"SELECT * FROM sales_train WHERE {VALID_KEY} AND isfinite(sales)"

SALES_PER_KEY = f"""
SELECT month, region, brand, if(min(sales) = max(sales), min(sales), avg(sales)) AS sales
FROM ({VALID_SALES})
GROUP BY month, region, brand
"""

PANEL_SPINE = f"""
SELECT month, region, brand, bool_or(reported) AS in_history, bool_or(NOT reported) AS requested
FROM (SELECT month, region, brand, true AS reported FROM sales_train
      UNION ALL
      SELECT month, region, brand, false FROM submission_sample)
WHERE {VALID_KEY} AND brand IN ('brand_1', 'brand_2')
GROUP BY month, region, brand
"""

CALENDAR_FEATURES = f"""
SELECT month, date_month,
       month(date_month)::INTEGER AS month_number,
       year(date_month)::INTEGER AS year_number,
       day(last_day(date_month))::INTEGER AS days_in_month,
       month(date_month) % 3 = 1 AS is_quarter_start,
       month(date_month) % 3 = 0 AS is_quarter_end,
       month(date_month) = 1 AS is_year_start,
       month(date_month) = 12 AS is_year_end,
       quarter(date_month)::INTEGER AS quarter
FROM (SELECT month, if({VALID_MONTH}, try_cast(month || '-01' AS DATE), NULL) AS date_month
      FROM (SELECT month FROM sales_train UNION SELECT month FROM submission_sample)
      WHERE month IS NOT NULL)
"""
