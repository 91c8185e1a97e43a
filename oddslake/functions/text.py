"""Text normalization of labels and sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds,
# vertical tabs and the Unicode space characters.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def has_text(col: Column) -> Column:
    """True when the text holds a character that :func:`strip_space` keeps."""
    return col.rlike(r"(?U)[^\s\x1c-\x1f]")


def normalized_side(col: Column) -> Column:
    """Taker direction trimmed and upper-cased."""
    return F.upper(strip_space(col))


def normalized_label(col: Column) -> Column:
    """Token label trimmed and lower-cased."""
    return F.lower(strip_space(col))
