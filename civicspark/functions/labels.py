"""Text labels for chart-ready tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands_label(c: Column | str) -> Column:
    """Whole number with a comma between groups of three digits (1,234,567)."""
    return F.format_number(_col(c), 0)


def hour_label(c: Column | str) -> Column:
    """Hour as two digits followed by ``:00`` (7 gives ``07:00``); NULL stays NULL."""
    h = _col(c)
    return F.when(h.isNotNull(), F.format_string("%02d:00", h))


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` period label."""
    return F.format_string("%d-%02d", _col(year), _col(month))
