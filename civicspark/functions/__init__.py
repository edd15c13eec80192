"""Column -> Column helpers built from Spark's built-in expressions."""

from civicspark.functions.calendar import calendar_columns, elapsed_hours, elapsed_seconds
from civicspark.functions.labels import hour_label, month_label, thousands_label
from civicspark.functions.names import canonical_borough, is_known_borough
from civicspark.functions.numeric import round_half_up_ratio
from civicspark.functions.parsing import parse_date, parse_double, parse_int, parse_timestamp

__all__ = [
    "calendar_columns",
    "canonical_borough",
    "elapsed_hours",
    "elapsed_seconds",
    "hour_label",
    "is_known_borough",
    "month_label",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "round_half_up_ratio",
    "thousands_label",
]
