"""Domain-free DataFrame operators: deduplication, as-of and nearest joins, nesting, upserts, top-k."""

from paddock.operators.dedup import latest_per_key
from paddock.operators.joins import asof_join, nearest_match
from paddock.operators.sorting import sort_nulls_last
from paddock.operators.topk import top_k
from paddock.operators.upsert import upsert, upsert_batches

__all__ = [
    "asof_join",
    "latest_per_key",
    "nearest_match",
    "top_k",
    "upsert",
    "upsert_batches",
]
