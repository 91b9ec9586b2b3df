"""Text cleaning for roster addresses and landing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming addresses and lines:
# the Unicode White_Space set plus the four ASCII separators U+001C..U+001F,
# matching what a Python str.strip() removes.
WHITE_SPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

_TRIM_PATTERN = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
_BLANK_PATTERN = f"^[{WHITE_SPACE_CLASS}]*$"
_HAS_SPACE_PATTERN = f"[{WHITE_SPACE_CLASS}]"

# Cell texts that mean "no address" in the roster sheet, matched exactly.
ADDRESS_PLACEHOLDERS = ["0", "nan", "None", ""]


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def unicode_trim(c) -> Column:
    """Remove leading and trailing white space, tabs, newlines and no-break spaces."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def is_blank(c) -> Column:
    """True for empty text or text made only of white space."""
    return _col(c).rlike(_BLANK_PATTERN)


def has_white_space(c) -> Column:
    return _col(c).rlike(_HAS_SPACE_PATTERN)


def clean_address(c) -> Column:
    """Trimmed address, or null for a placeholder ('0', 'nan', 'None', empty).

    Matching is case-sensitive: 'NONE' or 'N/A' are kept as addresses.
    """
    t = unicode_trim(c)
    return F.when(~t.isin(ADDRESS_PLACEHOLDERS), t)
