"""Exact half-up rounding of ratios of integers.

Averaging doubles depends on the order in which partial sums meet, and
``round`` of a double can miss a half-way case. Reports therefore keep integer
sums and divide once, exactly, in 64-bit integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(num: str, den: str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` name integer columns, ``den > 0``; a zero or NULL
    denominator gives NULL. Computes
    ``sign(num) * floor((2 * |num| * 10^p + den) / (2 * den)) / 10^p``
    with integer division, so no floating-point error enters before the
    final division by ``10^p``.
    """
    scale = 10**places
    n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
    quotient = F.expr(f"sign({n}) * ((2 * abs({n}) * {scale} + {d}) div (2 * {d}))")
    return F.when(F.col(den) != 0, quotient / F.lit(float(scale)))


def round_half_up_sql(num: str, den: str, places: int) -> str:
    """The same rounding as a DuckDB SQL expression over integer expressions."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs({num}) * {scale} + ({den})) "
        f"// (2 * ({den}))) / {float(scale)} END"
    )
