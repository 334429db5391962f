"""Text normalisation of region names.

Silver and the audit normalise differently on purpose: silver keeps a stable,
reversible form (only spaces trimmed, tabs kept), while the audit compares
regions loosely (any surrounding white space, any case).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import VALID_REGIONS

# Leading or trailing runs of ASCII white space.
WHITE_SPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def standardize_region(c: Column | str) -> Column:
    """Silver region: trim U+0020 spaces, lower-case, capitalise each space-separated word.

    A tab before 'West' gives tab plus 'west'; 'north-east' gives 'North-east'.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.trim(c))


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, WHITE_SPACE_EDGES, "")


def is_valid_region(c: Column | str) -> Column:
    """Audit rule: after stripping white space the region is one of the four, ignoring case.

    Never null: a null cell is simply not valid.
    """
    allowed = [r.lower() for r in VALID_REGIONS]
    return F.coalesce(F.lower(strip_white_space(c)).isin(allowed), F.lit(False))
