"""Column expressions shared by the jobs; all are built-in Spark functions."""

from rookery.functions.columns import (
    DRAW, BLACK_WIN, WHITE_WIN, VALID_RESULTS, age_in_year, normalise_result,
    parse_rating_text, period_index, white_score,
)

__all__ = [
    "DRAW", "BLACK_WIN", "WHITE_WIN", "VALID_RESULTS", "age_in_year", "normalise_result",
    "parse_rating_text", "period_index", "white_score",
]
