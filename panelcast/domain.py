"""Domain constants for the sales panel: key columns, brands and feature categories."""

from panelcast.functions.calendar import is_valid_month
from panelcast.functions.sql import literal

KEY = ("month", "region", "brand")
SERIES_KEY = ("region", "brand")
BRAND_MONTH = ("month", "brand")
REGION_MONTH = ("month", "region")

# Predicate for rows with a valid panel key. Strings are never trimmed or case-folded.
HAS_VALID_KEY = (
    f"{is_valid_month('month')} AND region IS NOT NULL AND brand IS NOT NULL"
)

# The brands to forecast, the series that provide market context, and the target brands' market.
TARGET_BRANDS = ("brand_1", "brand_2")
CONTEXT_SERIES = ("brand_12_market", "brand_3", "brand_3_market")
TARGET_MARKET = "brand_12_market"

# Healthcare professional (HCP) and contact categories that have a column in the feature table.
TIERS = (1, 2, 3)
SPECIALTIES = ("cardiology", "dermatology", "general practice", "internal medicine")
EMAIL_TYPES = ("event", "followup", "newsletter", "product")
CHANNELS = ("f2f", "other", "phone", "video")

# Fixed relative margin on either side of a forecast. This is not a statistical interval.
INTERVAL_MARGIN = 0.1


def forecast_with_interval(sales_expr: str) -> dict[str, str]:
    """Return SQL expressions for the point forecast and its lower and upper bounds."""
    return {
        "sales": sales_expr,
        "lower": f"{literal(1 - INTERVAL_MARGIN)} * ({sales_expr})",
        "upper": f"{literal(1 + INTERVAL_MARGIN)} * ({sales_expr})",
    }
