"""Column-expression helpers: rounding, rates, bounds, targets, letters, flags."""

from .flags import any_code, in_list, is_code
from .letters import (band_letter, best_letter, letter_points, level_letter, score_letter,
                      target_letter_down, target_letter_up, vs_prior_letter)
from .numeric import (ceil_share, col, diff_tenths, from_tenths, pct, product_pct,
                      ratio_rounded, round_half_up, step_down, step_up, tenths,
                      weighted_average_tenths)
from .stats import wilson_bound, wilson_lower, wilson_upper

__all__ = [
    "any_code", "in_list", "is_code", "band_letter", "best_letter", "letter_points",
    "level_letter", "score_letter", "target_letter_down", "target_letter_up",
    "vs_prior_letter", "ceil_share", "col", "diff_tenths", "from_tenths", "pct",
    "product_pct", "ratio_rounded", "round_half_up", "step_down", "step_up", "tenths",
    "weighted_average_tenths", "wilson_bound", "wilson_lower", "wilson_upper",
]
