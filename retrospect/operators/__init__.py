"""Schema-neutral DataFrame operators the reports are composed from."""

from retrospect.operators.grouping import bag_union, distinct_union
from retrospect.operators.joins import interval_join
from retrospect.operators.ranking import (
    SortKey,
    asc,
    desc,
    rank_by_window,
    rank_within,
)

__all__ = [
    "SortKey", "asc", "bag_union", "desc", "distinct_union", "interval_join",
    "rank_by_window", "rank_within",
]
