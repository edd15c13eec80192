"""Tolerant parsing of raw text into typed columns.

Raw city data arrives as text. Every parser here returns NULL for text it does
not accept and never raises, whatever the session's ANSI setting, so invalid
rows can be filtered declaratively afterwards. All work stays in Spark's
built-in expressions (regex guards plus ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO date-time text: a date, optionally followed by T or one space
# and hh:mm, hh:mm:ss or hh:mm:ss.fraction.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"

# Decimal number text: optional sign, digits, optionally a dot and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Integer part of decimal number text.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse zone-less ISO date-time text into ``timestamp_ntz``.

    Surrounding spaces are removed first. Text of another form (``MM/DD/YYYY``,
    ``n/a``, empty) and impossible dates give NULL. No time zone is applied, so
    the value is the wall-clock time as written.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Parse ISO date or date-time text into a date, dropping any time part."""
    return F.to_date(parse_timestamp(c))


def parse_int(c: Column | str) -> Column:
    """Parse count text into a 32-bit integer.

    After removing surrounding spaces, decimal text gives its integer part,
    truncated toward zero (``'12.7'`` gives 12, ``' 35 '`` gives 35); any other
    text, empty text or a value outside the 32-bit range gives NULL.
    """
    text = F.trim(_col(c))
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.regexp_extract(text, INTEGER_PART_PATTERN, 1).try_cast("int"),
    )


def parse_double(c: Column | str) -> Column:
    """Parse decimal text (such as coordinates) into a double, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
