"""Column-level building blocks: key building, safe division, UTM mapping, parsing."""

from channelmix.functions.columns import (
    CHANNEL_ALIASES,
    CHANNELS,
    EXACT,
    NULL_TOKENS,
    PAID_CHANNELS,
    SPACE_SEPARATORS,
    action_value,
    exact,
    exact_sum,
    grain_key,
    metric,
    month_age,
    month_start,
    normalize_utm,
    null_token_to_null,
    required,
    with_required,
    safe_divide,
    strict_date,
    strict_double,
    utm_channel,
)

__all__ = [
    "CHANNEL_ALIASES",
    "CHANNELS",
    "EXACT",
    "NULL_TOKENS",
    "PAID_CHANNELS",
    "SPACE_SEPARATORS",
    "action_value",
    "exact",
    "exact_sum",
    "grain_key",
    "metric",
    "month_age",
    "month_start",
    "normalize_utm",
    "null_token_to_null",
    "required",
    "with_required",
    "safe_divide",
    "strict_date",
    "strict_double",
    "utm_channel",
]
