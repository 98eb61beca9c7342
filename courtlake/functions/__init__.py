"""Column expressions shared by the operators."""

from courtlake.functions.numeric import (
    mean_rounded,
    ratio_rounded,
    round_half_away,
    round_half_even_text,
    safe_divide,
    thousandths,
    tenths,
)
from courtlake.functions.text import (
    full_name,
    minutes_played,
    month_key,
    month_label,
    record_part,
    zone_short_label,
)

__all__ = [
    "full_name",
    "mean_rounded",
    "minutes_played",
    "ratio_rounded",
    "month_key",
    "month_label",
    "record_part",
    "round_half_away",
    "round_half_even_text",
    "safe_divide",
    "tenths",
    "thousandths",
    "zone_short_label",
]
