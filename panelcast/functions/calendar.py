"""SQL expressions for months, which are stored as ``yyyy-MM`` strings and sort chronologically.

There are only 120,000 valid months, which bounds the size of every table or group in this library
that has one row per month.
"""

_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_valid_month(month: str) -> str:
    """Check for exactly four digits, a hyphen and 01 to 12. Null input yields null."""
    return f"{month} RLIKE r'{_MONTH_PATTERN}'"


def month_of(timestamp: str) -> str:
    """Extract the ``yyyy-MM`` prefix of a timestamp string, without time zone conversion."""
    return f"substring({timestamp}, 1, 7)"


def month_index(month: str) -> str:
    """Convert a valid month to an integer index whose differences are in calendar months."""
    return f"({_year(month)} * 12 + {_month_number(month)})"


def first_day(month: str) -> str:
    """Return the first day of the month as a date, or null if the month string is invalid."""
    date = f"make_date({_year(month)}, {_month_number(month)}, 1)"
    return f"if({is_valid_month(month)}, {date}, NULL)"


def calendar_fields(date: str, compat: bool = False) -> dict[str, str]:
    """Return named expressions for the calendar fields and flags of the month starting on ``date``.

    With ``compat``, three flags keep their legacy behavior: every quarter start counts as a year
    start, and the quarter-end and year-end flags are never true.
    """
    fields = {
        "month_number": f"month({date})",
        "year_number": f"year({date})",
        "days_in_month": f"dayofmonth(last_day({date}))",
        "is_quarter_start": f"month({date}) IN (1, 4, 7, 10)",
        "is_quarter_end": f"month({date}) IN (3, 6, 9, 12)",
        "is_year_start": f"month({date}) = 1",
        "is_year_end": f"month({date}) = 12",
        "quarter": f"quarter({date})",
    }
    if compat:
        false_expr = f"if({date} IS NULL, NULL, false)"
        fields.update(
            is_year_start=fields["is_quarter_start"],
            is_quarter_end=false_expr,
            is_year_end=false_expr,
        )
    return fields


def _year(month: str) -> str:
    return f"try_cast(substring({month}, 1, 4) AS int)"


def _month_number(month: str) -> str:
    return f"try_cast(substring({month}, 6, 2) AS int)"
