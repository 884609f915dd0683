"""DuckDB SQL equivalents of :mod:`panelcast.plans.regions`."""

from collections.abc import Sequence

from panelcast.domain import SPECIALTIES, TIERS


def crosstab_columns_sql(
    prefix: str, pivot_column: str, categories: Sequence[str | int], agg_expr: str
) -> str:
    """Build the SELECT list of a crosstab, with one ``agg_expr`` column per category."""
    return ", ".join(
        f"if(count({pivot_column}) > 0, coalesce(trunc({agg_expr} FILTER ({pivot_column} = '{category}')), 0), NULL)::BIGINT"
        f" AS {prefix}{str(category).replace(' ', '_')}"
        for category in categories
    )


REGION_DEMOGRAPHICS = """
SELECT region, population, area, pci16, pci18,
       pci18 - pci16 AS pci_growth, population / nullif(area, 0) AS density,
       n_physicians, n_pharmacists, n_nurses
FROM (SELECT region, population, if(isfinite(area), area, NULL) AS area,
             if(isfinite(pci16), pci16, NULL) AS pci16, if(isfinite(pci18), pci18, NULL) AS pci18
      FROM regions)
FULL JOIN (SELECT region, n_physicians, n_pharmacists, n_nurses FROM regions_hcps) USING (region)
"""

REGION_HCP_COUNTS = f"""
SELECT region,
       {crosstab_columns_sql("hcps_priority_", "tier", TIERS, "count(DISTINCT hcp)")},
       {crosstab_columns_sql("hcp_region_count_", "specialty", SPECIALTIES, "count(DISTINCT hcp)")}
FROM hcps
WHERE region IS NOT NULL
GROUP BY region
"""
