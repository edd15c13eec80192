"""Canonical borough names.

One rule serves every dataset: remove leading and trailing U+0020 spaces; if
the upper-cased result is a known spelling, use its canonical name; otherwise
title-case every space-separated word. Other white space (such as a trailing
no-break space) is kept, so such text never matches a known spelling.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGH_ALIASES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _alias_map(aliases: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in aliases.items()))


def canonical_borough(c: Column | str, aliases: dict[str, str] = BOROUGH_ALIASES) -> Column:
    """Canonical name of raw borough text; NULL stays NULL."""
    text = F.trim(_col(c))
    return F.coalesce(F.try_element_at(_alias_map(aliases), F.upper(text)), F.initcap(text))


def is_known_borough(c: Column | str, aliases: dict[str, str] = BOROUGH_ALIASES) -> Column:
    """True when trimmed, upper-cased text is a known spelling; NULL text fails."""
    return F.coalesce(F.upper(F.trim(_col(c))).isin(list(aliases)), F.lit(False))


def plain_name(c: Column | str) -> Column:
    """A name or address for comparison: upper case, no outer spaces, inner runs of spaces made one."""
    return F.regexp_replace(F.trim(F.upper(_col(c))), " +", " ")


def plain_name_sql(c: str) -> str:
    """The same rule as a DuckDB SQL expression."""
    return f"regexp_replace(trim(upper({c}), ' '), ' +', ' ', 'g')"
