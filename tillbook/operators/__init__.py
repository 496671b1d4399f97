"""Reusable DataFrame -> DataFrame building blocks of the warehouse."""

from tillbook.operators.dedup import latest_per_key, NEWEST_FIRST
from tillbook.operators.joins import literal_lookup
from tillbook.operators.rules import failed_rules, passes_all
from tillbook.operators.measures import money_sum, distinct_count
from tillbook.operators.topk import latest_days_topk
from tillbook.operators.percentiles import exact_percentiles

__all__ = [
    "latest_per_key", "NEWEST_FIRST", "literal_lookup",
    "failed_rules", "passes_all", "money_sum", "distinct_count",
    "latest_days_topk", "exact_percentiles",
]
