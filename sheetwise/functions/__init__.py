"""Column expressions used inside the operators: naming, coercion, formats, ratios."""

from sheetwise.functions.names import snake_case, to_snake_case_columns
from sheetwise.functions.formatting import format_dollars, format_measure, format_whole_percent
from sheetwise.functions.arithmetic import (capped_ratio, choose_measure, derive, rescale, round_half_up,
                                            safe_ratio, truncate)

__all__ = [
    "snake_case", "to_snake_case_columns",
    "format_dollars", "format_measure", "format_whole_percent", "rescale", "capped_ratio", "choose_measure",
    "derive", "round_half_up", "safe_ratio", "truncate",
]
