"""Column expressions. Every function here returns a ``Column`` built from Spark's
native functions, so it runs inside whole-stage code generation."""

from tidewater.functions.text import (
    CLEAN_TEXT_REMOVED,
    clean_text,
    codepoint_length,
    extract_int,
    fill_missing,
    full_name,
    leading_int,
)
from tidewater.functions.dates import (
    calendar_age,
    completed_years,
    day_bucket,
    elapsed_micros,
    month_key,
    scaled_fractional_age,
    slash_date,
)
from tidewater.functions.numeric import (
    band,
    div_round_half_away,
    negate_between,
    recode,
    round_half_even,
    strict_int,
)

__all__ = [
    "CLEAN_TEXT_REMOVED", "clean_text", "codepoint_length", "extract_int", "fill_missing",
    "full_name", "leading_int", "calendar_age", "completed_years", "day_bucket",
    "elapsed_micros", "month_key", "scaled_fractional_age", "slash_date", "band", "div_round_half_away",
    "negate_between", "recode", "round_half_even", "strict_int",
]
