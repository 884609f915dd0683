"""Non-sales region features: demographics and healthcare professional (HCP) counts."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import SPECIALTIES, TIERS
from panelcast.functions.sql import finite_or_null
from panelcast.operators.crosstab import CrossTab, Measure, cross_tabulate
from panelcast.operators.relational import extend, project
from panelcast.sources.inputs import Inputs

HCP_TABS = (
    CrossTab("hcps_priority_", "tier", Measure.DISTINCT, "hcp", TIERS),
    CrossTab("HCP region count ", "specialty", Measure.DISTINCT, "hcp", SPECIALTIES),
)

DEMOGRAPHICS = (
    "population",
    "area",
    "pci16",
    "pci18",
    "pci_growth",
    "density",
    "n_physicians",
    "n_pharmacists",
    "n_nurses",
)

# The HCP registry duplicates these columns of the regions table, sometimes with stale values.
_OVERLAPPING_COLUMNS = ("area", "pci16", "pci18")


def build_demographics(regions: DataFrame, hcp_registry: DataFrame) -> DataFrame:
    """Full outer join both tables on region, adding income growth and population density.

    Any additional input columns are appended unchanged.
    """
    cleaned = extend(
        regions, **{name: finite_or_null(name) for name in _OVERLAPPING_COLUMNS}
    )
    demographics = project(
        cleaned,
        cleaned.columns,
        pci_growth="pci18 - pci16",
        density="try_divide(population, area)",
    )
    joined = demographics.join(
        hcp_registry.drop(*_OVERLAPPING_COLUMNS), "region", "full"
    )
    return project(joined, dict.fromkeys(["region", *DEMOGRAPHICS, *joined.columns]))


def filter_hcps_with_region(hcps: DataFrame) -> DataFrame:
    """Keep the rows of the HCP priority list that have a non-null region."""
    return hcps.filter("region IS NOT NULL")


def count_hcps(hcps: DataFrame) -> DataFrame:
    """Count distinct HCPs per region, by tier and by specialty."""
    return cross_tabulate(filter_hcps_with_region(hcps), ["region"], HCP_TABS)


def region_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population, area, income and licensed HCP counts of each region."""
    inputs = Inputs(spark, data_dir)
    return build_demographics(inputs["regions"], inputs["regions_hcps"])


def region_hcp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct HCPs on the priority list per region, by tier and by specialty."""
    return count_hcps(Inputs(spark, data_dir)["hcps"])
