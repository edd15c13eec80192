"""DataFrame -> DataFrame building blocks."""

from civicspark.operators.conform import conform, keep_known, normalize_headers, require_columns
from civicspark.operators.dedup import distinct_rows, keep_one_per_key, survivor_order
from civicspark.operators.filters import allow_list, ensure_column, range_filter, require_values
from civicspark.operators.summaries import counts, per_capita, top_k, with_rank

__all__ = [
    "allow_list",
    "conform",
    "counts",
    "distinct_rows",
    "ensure_column",
    "keep_known",
    "keep_one_per_key",
    "normalize_headers",
    "per_capita",
    "range_filter",
    "require_columns",
    "require_values",
    "survivor_order",
    "top_k",
    "with_rank",
]
