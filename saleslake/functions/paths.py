"""Landing paths and landing order.

Files land under ``raw/sales/year=YYYY/month=MM/<file>``; the folder names the
load period, which may differ from the order dates inside the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder under which the sales feeds land.
RAW_PREFIX = "raw/sales"


def folder_year(path: Column | str) -> Column:
    """The ``YYYY`` of the ``year=YYYY`` folder of a landed path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(p, r"(?:^|/)year=([0-9]{4})(?:/|$)", 1), F.lit(""))


def folder_month(path: Column | str) -> Column:
    """The two-digit ``MM`` of the ``month=MM`` folder of a landed path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(p, r"(?:^|/)month=([0-9]{2})(?:/|$)", 1), F.lit(""))


def period_path(year: str, month: str, file_name: str | None = None, prefix: str = RAW_PREFIX) -> str:
    """The landing folder (or file) of a period, as written in ``source_file``."""
    folder = f"{prefix}/year={year}/month={month}"
    return folder if file_name is None else f"{folder}/{file_name}"


def landing_order(delivered_at: str = "delivered_at", source: str = "source_file", line_no: str = "line_no") -> Column:
    """Sortable key of landing order: delivery time, then file, then line."""
    return F.struct(F.col(delivered_at).alias("d"), F.col(source).alias("f"), F.col(line_no).alias("l"))
