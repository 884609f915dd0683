"""DuckDB SQL equivalent of the load report in :mod:`panelcast.plans.ingest`."""

from panelcast.sources.inputs import TABLE_SCHEMAS, DELIVERED_TABLES

_NULL_CONDITIONS = {"string": "raw = ''", "double": "isnan(raw)"}

LOAD_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
           {"coalesce(sum(length(cell)), 0)" if dtype == "string" else "NULL"}::BIGINT AS n_chars
    FROM (SELECT "{name}" AS raw, if({_NULL_CONDITIONS.get(dtype, "false")}, NULL, raw) AS cell
          FROM {table})
    """ for table in DELIVERED_TABLES for name, dtype in TABLE_SCHEMAS[table].items())
