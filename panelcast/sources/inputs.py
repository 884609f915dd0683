"""Schemas, readers and validation for the input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import to_schema_ddl
from panelcast.session import map_concurrently
from panelcast.sources import files
from panelcast.sources.stored import StoredTable

_KEY_COLUMNS = {"month": "string", "region": "string", "brand": "string"}
_AREA_AND_INCOME_COLUMNS = {"area": "double", "pci16": "double", "pci18": "double"}
_CONTACT_COLUMNS = {"hcp": "string", "region": "string", "brand": "string"}

# Column names and types per table. An "hcp" is a health-care professional; "rtes" are e-mails.
TABLE_SCHEMAS = {
    "sales_train": {**_KEY_COLUMNS, "sales": "double"},
    "submission_sample": {
        **_KEY_COLUMNS,
        "sales": "double",
        "lower": "double",
        "upper": "double",
    },
    "regions": {"region": "string", "population": "bigint", **_AREA_AND_INCOME_COLUMNS},
    "regions_hcps": {
        "region": "string",
        **_AREA_AND_INCOME_COLUMNS,
        "n_physicians": "bigint",
        "n_pharmacists": "bigint",
        "n_nurses": "bigint",
    },
    "hcps": {"hcp": "string", "region": "string", "specialty": "string", "tier": "int"},
    "rtes": {
        **_CONTACT_COLUMNS,
        "specialty": "string",
        "email_type": "string",
        "content_id": "string",
        "time_sent": "string",
        "no_openings": "bigint",
    },
    "activity": {
        **_CONTACT_COLUMNS,
        "month": "string",
        "specialty": "string",
        "channel": "string",
        "count": "double",
    },
    "sales_revisions": {
        "revision_id": "bigint",
        "issued_at": "timestamp_ntz",
        **_KEY_COLUMNS,
        "sales": "double",
        "withdrawn": "boolean",
    },
}

# Tables included in every delivery. Revisions arrive separately.
DELIVERED_TABLES = tuple(table for table in TABLE_SCHEMAS if table != "sales_revisions")


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def schema_of(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return to_schema_ddl(TABLE_SCHEMAS[table])


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables: ``inputs["regions"]`` reads one with its declared schema.

    A table is either plain Parquet at ``<folder>/<table>.parquet``, or the CSV loader's output
    at ``<folder>/<table>``.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        if files.exists(self.spark, self._plain(table)):
            return self.spark.read.schema(schema_of(table)).parquet(self._plain(table))
        return StoredTable(self.spark, f"{self.folder}/{table}").read()

    def check(self, tables: Iterable[str] = DELIVERED_TABLES) -> None:
        """Validate ``tables``, raising one error for all missing tables and schema mismatches."""
        errors_per_table = map_concurrently(self.spark, self._problems, tables)
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise InputError(f"Unusable inputs in {self.folder}: " + "; ".join(errors))

    def _plain(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _problems(self, table: str) -> list[str]:
        try:
            is_plain_parquet = files.exists(self.spark, self._plain(table))
            df = (
                self.spark.read.parquet(self._plain(table))
                if is_plain_parquet
                else self[table]
            )
        except FileNotFoundError:
            return [f"{table} is missing"]
        actual_types = dict(df.dtypes)
        return [
            f"{table}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in TABLE_SCHEMAS[table].items()
            if actual_types.get(name) != expected_type
        ]
