"""Text helpers: white-space trimming and numeric-text recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a line or a value: ASCII white
# space, the information separators U+001C..U+001F and the Unicode spaces.
_SPACE_CODES = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in _SPACE_CODES)

# A plain decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, linear in the text)."""
    return F.trim(col, F.lit(WHITE_SPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(F.length(strip_ws(col)) == 0, F.lit(True))


def has_visible_char(col: Column) -> Column:
    """True when the text holds at least one character that is not white space."""
    return ~is_blank(col)
