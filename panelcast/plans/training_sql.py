"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.training`."""

from panelcast.plans.features_sql import FEATURES_WITHOUT_COMPONENTS
from panelcast.plans.lags import LAGGED_COLUMNS
from panelcast.plans.lags_sql import LAG_FEATURES
from panelcast.plans.panel_sql import (
    CALENDAR_FEATURES,
    IS_CONTEXT,
    PANEL_SPINE,
    SALES_PER_KEY,
)
from panelcast.plans.regions_sql import REGION_DEMOGRAPHICS
from panelcast.plans.training import CALENDAR_CATEGORIES

LABELLED_KEYS = f"SELECT * FROM ({SALES_PER_KEY}) WHERE sales > 0 AND NOT {IS_CONTEXT}"

_FRAME_KEYS = f"""
SELECT 'train' AS frame, month, region, brand, sales, ln(1 + sales) AS label FROM ({LABELLED_KEYS})
UNION ALL
SELECT 'score', month, region, brand, NULL, NULL FROM submission_sample
"""

MODEL_FRAMES = f"""
SELECT frame, month, region, brand, sales, label,
       brand_12_market, brand_penetration_sum, density, brand_3_lag_1, activity_channel_sum_f2f
FROM ({_FRAME_KEYS})
LEFT JOIN (SELECT * FROM ({LAG_FEATURES}) LEFT JOIN ({REGION_DEMOGRAPHICS}) USING (region))
    USING (month, region, brand)
"""

_CATEGORICAL = ("region", "brand", *CALENDAR_CATEGORIES)
_CATEGORIES = ", ".join(
    f"coalesce({column}::VARCHAR, 'missing')" for column in _CATEGORICAL
)
_SLOTS = ", ".join(
    f"(max(slot) FILTER (source = {index}))::INTEGER AS {column}_slot"
    for index, column in enumerate(_CATEGORICAL)
)

ONE_HOT_CATEGORIES = f"""
WITH cells AS (
    SELECT frame, month, region, brand,
           unnest(range({len(_CATEGORICAL)})) AS source, unnest([{_CATEGORIES}]) AS category
    FROM ({_FRAME_KEYS})
    LEFT JOIN (SELECT * FROM ({PANEL_SPINE}) JOIN ({CALENDAR_FEATURES}) USING (month))
        USING (month, region, brand)
), indicators AS (
    SELECT source, category, row_number() OVER (ORDER BY source, category) - 1 AS slot
    FROM (SELECT DISTINCT source, category FROM cells WHERE frame = 'train')
)
SELECT frame, month, region, brand, {_SLOTS}, (SELECT count(*) FROM indicators)::INTEGER AS width
FROM cells
LEFT JOIN indicators USING (source, category)
GROUP BY frame, month, region, brand
"""

_SCALED_COLUMNS = (
    *LAGGED_COLUMNS,
    *(f"{name}_lag_{k}" for name in LAGGED_COLUMNS for k in range(1, 6)),
)
_TRAIN_WINDOW = "FILTER (frame = 'train') OVER ()"
_CENTRED_EXPRS = ", ".join(
    f"coalesce({name} - avg({name}) {_TRAIN_WINDOW}, 0) AS {name}"
    for name in _SCALED_COLUMNS
)
_Z_SCORE_EXPRS = ", ".join(
    f"{name} / if(min({name}) {_TRAIN_WINDOW} < max({name}) {_TRAIN_WINDOW},"
    f" stddev_pop({name}) {_TRAIN_WINDOW}, 1) AS {name}"
    for name in _SCALED_COLUMNS
)

IMPUTE_AND_SCALE = f"""
SELECT frame, month, region, brand, {_Z_SCORE_EXPRS}
FROM (SELECT frame, month, region, brand, {_CENTRED_EXPRS}
      FROM ({_FRAME_KEYS})
      LEFT JOIN ({LAG_FEATURES}) USING (month, region, brand))
"""

_UNPIVOTED_NUMERIC_FEATURES = f"""
SELECT *
FROM (SELECT frame, month, region, brand,
             COLUMNS(* EXCLUDE (frame, month, region, brand, sales, label, date_month))::DOUBLE
      FROM ({_FRAME_KEYS})
      LEFT JOIN ({FEATURES_WITHOUT_COMPONENTS}) USING (month, region, brand))
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (frame, month, region, brand))))
"""

FEATURE_SHIFT = f"""
WITH summary AS (
    SELECT frame, feature, 1 - count(number) / count(*) AS missing_share, avg(number) AS mean,
           if(min(number) = max(number), 0, stddev_pop(number)) AS deviation
    FROM ({_UNPIVOTED_NUMERIC_FEATURES})
    GROUP BY frame, feature
)
SELECT feature,
       train.missing_share AS train_missing_share, score.missing_share AS score_missing_share,
       train.mean AS train_mean, score.mean AS score_mean, train.deviation AS train_deviation,
       (score.mean - train.mean) / nullif(train.deviation, 0) AS shift
FROM (SELECT * FROM summary WHERE frame = 'train') train
FULL JOIN (SELECT * FROM summary WHERE frame = 'score') score USING (feature)
"""

DESIGN_MATRIX = f"""
WITH vectors AS (
    SELECT frame, month, region, brand, list(number ORDER BY feature) AS numeric_values
    FROM ({_UNPIVOTED_NUMERIC_FEATURES})
    GROUP BY frame, month, region, brand
)
SELECT frame, month, region, brand, numeric_values,
       [(slot + len(numeric_values))::INTEGER
        FOR slot IN [{", ".join(f"{column}_slot" for column in _CATEGORICAL)}]
        IF slot IS NOT NULL] AS hot_positions,
       (width + len(numeric_values))::INTEGER AS width
FROM vectors
JOIN ({ONE_HOT_CATEGORIES}) USING (frame, month, region, brand)
"""

FEATURE_COLUMN_PROFILE = f"""
WITH numbers AS (
    SELECT true AS is_row,
           COLUMNS(* EXCLUDE (month, region, brand, date_month, is_quarter_start, is_quarter_end,
                              is_year_start, is_year_end))::DOUBLE
    FROM ({FEATURES_WITHOUT_COMPONENTS})
    UNION ALL BY NAME
    SELECT NULL AS is_row
)
SELECT column_name, count(is_row) AS n_rows, count(is_row) - count(number) AS n_null,
       min(number) AS minimum, max(number) AS maximum, avg(number) AS mean,
       CASE WHEN count(number) = 0 THEN 'empty'
            WHEN count(number) < count(is_row) THEN 'incomplete'
            WHEN min(number) = max(number) THEN 'constant'
            ELSE 'complete' END AS verdict
FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
GROUP BY column_name
"""

_CORRELATION_COLUMNS = """COLUMNS(* EXCLUDE (month, region, brand, sales, date_month,
    is_quarter_start, is_quarter_end, is_year_start, is_year_end))::DOUBLE"""

FEATURE_CORRELATIONS = f"""
WITH numbers AS (
    SELECT row_number() OVER () AS line, ln(1 + sales) AS label, {_CORRELATION_COLUMNS}
    FROM ({LABELLED_KEYS})
    LEFT JOIN ({FEATURES_WITHOUT_COMPONENTS}) USING (month, region, brand)
    UNION ALL BY NAME
    SELECT 0 AS line
), cells AS MATERIALIZED (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (line))))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(isfinite(a.number + b.number), a.number, NULL) AS x,
           if(isfinite(a.number + b.number), b.number, NULL) AS y
    FROM cells a JOIN cells b ON a.line = b.line AND a.name < b.name
)
SELECT column_a, column_b, count(x) AS n_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
"""

GROUP_FOLDS = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT region, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, region) AS turn
    FROM ({LABELLED_KEYS})
    GROUP BY region
), state (turn, loads) AS (
    SELECT 1::BIGINT, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT turn + 1,
           [loads[k] + if(k = list_position(loads, list_min(loads)), n_rows, 0)
            FOR k IN range(1, 6)]
    FROM state JOIN queue USING (turn)
)
SELECT region, n_rows, (list_position(loads, list_min(loads)) - 1)::INTEGER AS fold
FROM queue JOIN state USING (turn)
"""
