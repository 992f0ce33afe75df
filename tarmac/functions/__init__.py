"""Column expressions shared by the jobs."""

from tarmac.functions.columns import (
    BLANK_SPLIT,
    WHITESPACE_SPLIT,
    is_zero,
    nonzero,
    report_line,
    round_half_up,
    row_key,
    tokens,
)

__all__ = [
    "BLANK_SPLIT",
    "WHITESPACE_SPLIT",
    "is_zero",
    "nonzero",
    "report_line",
    "round_half_up",
    "row_key",
    "tokens",
]
