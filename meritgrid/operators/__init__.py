"""DataFrame -> DataFrame operators used by the rating jobs."""

from .clean import clean_names, collapse_repeats, harmonize, label_map, snake_case, subject_area
from .dedup import keep_best, keep_max_ties
from .ranking import flag_bottom, peer_rank, percentile_rank, quota
from .reshape import (complete_grid, complete_with_labels, fan_out, large_join, salted_join, to_long,
                      to_wide)
from .rollup import period_rollup, sum_counts, suppress, suppressed_rollup

__all__ = [
    "clean_names", "snake_case", "period_rollup", "collapse_repeats", "harmonize", "label_map", "subject_area", "keep_best", "keep_max_ties",
    "flag_bottom", "peer_rank", "percentile_rank", "quota", "complete_grid",
    "complete_with_labels", "fan_out", "large_join", "salted_join", "to_long", "to_wide", "sum_counts", "suppress",
    "suppressed_rollup",
]
