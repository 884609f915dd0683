"""Alphabets used for character substitution when generating pseudonyms."""

from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

ASCII_ALPHABETS = tuple(
    range(ord(first), ord(last) + 1) for first, last in ("09", "AZ", "az")
)

_LETTER_CODE_POINT_LIMIT = 0x30000
_MIN_RUN_LENGTH = 4


@cache
def all_alphabets() -> tuple[range, ...]:
    """Return ``ASCII_ALPHABETS`` plus each contiguous range of letters in one Unicode category.

    Lowercase Cyrillic is one such range. Where upper and lower case alternate, adjacent short runs
    are merged into one alphabet. Categories come from the frozen Unicode 3.2 tables, so pseudonyms
    are stable across upgrades.
    """
    alphabets = list(ASCII_ALPHABETS)
    follows_short_run = False
    for category, run in groupby(
        range(128, _LETTER_CODE_POINT_LIMIT), _get_letter_category
    ):
        code_points = list(run)
        is_short = bool(category) and len(code_points) < _MIN_RUN_LENGTH
        if category:
            start = (
                alphabets.pop().start
                if is_short and follows_short_run
                else code_points[0]
            )
            alphabets.append(range(start, code_points[-1] + 1))
        follows_short_run = is_short
    return tuple(alphabet for alphabet in alphabets if len(alphabet) > 1)


def _get_letter_category(code: int) -> str | None:
    category = ucd_3_2_0.category(chr(code))
    return category if category.startswith("L") and chr(code).isalpha() else None
