"""Validate the raw input tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from panelcast.domain import KEY
from panelcast.functions.calendar import is_valid_month, month_of
from panelcast.functions.sql import is_finite, literal, quote
from panelcast.operators.joins import attach, join_large
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
)
from panelcast.plans import panel
from panelcast.session import map_concurrently
from panelcast.sources.inputs import DELIVERED_TABLES, Inputs
from panelcast.sources.scratch import new_scratch_path, scratch_scope
from panelcast.sources.stored import StoredTable

OK = "ok"
VALIDATION_STATUSES = ("bad_key", "missing_value", "repeated_key", "unknown_region", OK)

# Key column rules, applied to every table with that column, and each fact table's measure column.
_KEY_RULES = {
    "region": "region IS NOT NULL",
    "brand": "brand IS NOT NULL",
    "hcp": "hcp IS NOT NULL",
    "month": is_valid_month("month"),
    "time_sent": is_valid_month(month_of("time_sent")),
}
_MEASURE_COLUMNS = {"sales_train": "sales", "rtes": "no_openings", "activity": "count"}


def with_validation_status(df: DataFrame, table: str, regions: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each row fails, or 'ok'.

    The rules, in order, are 'bad_key', 'missing_value', 'repeated_key' (otherwise valid sales
    records with a duplicate key) and 'unknown_region'.
    """
    key_rules = [rule for column, rule in _KEY_RULES.items() if column in df.columns]
    checks = {"bad_key": " AND ".join(key_rules)}
    flagged = df
    if table in _MEASURE_COLUMNS:
        checks["missing_value"] = is_finite(quote(_MEASURE_COLUMNS[table]))
    if table == "sales_train":
        key_counts = aggregate(panel.filter_valid_sales(df), KEY, _reports="count(*)")
        flagged = attach(flagged, key_counts.filter("_reports > 1"), KEY)
        checks["repeated_key"] = "_reports IS NULL"
    # Unknown regions are far fewer than known ones, so they remain broadcastable on larger inputs.
    unknown_regions = join_large(
        df.select("region").distinct(), regions, ["region"], "left_anti"
    )
    flagged = attach(flagged, extend(unknown_regions, _unknown="true"), ["region"])
    checks["unknown_region"] = "_unknown IS NULL"
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {literal(status)}"
        for status, condition in checks.items()
    )
    return project(
        flagged, df.columns, verdict=f"CASE {when_clauses} ELSE {literal(OK)} END"
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and return row counts by table and validation status."""
    inputs = Inputs(spark, data_dir)
    inputs.check()
    output_dir = output_dir or new_scratch_path(spark, "quarantine")

    def validate_table(table: str) -> list[tuple[str, str, int]]:
        validated = with_validation_status(inputs[table], table, regions)
        observation = Observation()
        observed = validated.observe(
            observation,
            *(
                count_if(col("verdict") == status).alias(status)
                for status in VALIDATION_STATUSES
            ),
        )
        quarantine = StoredTable(spark, f"{output_dir}/{table}")
        quarantine.replace(observed.filter(f"verdict != {literal(OK)}"))
        counts = observation.get
        return [
            (table, status, n_rows)
            for status, n_rows in sorted(counts.items())
            if n_rows
        ]

    regions = inputs["regions"]
    with scratch_scope(spark):
        table_reports = map_concurrently(spark, validate_table, DELIVERED_TABLES)
    report = [row for table_report in table_reports for row in table_report]
    return create_local_dataframe(
        spark, report, "table_name string, verdict string, n_rows bigint"
    )
