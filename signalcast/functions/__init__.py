"""Column expressions shared by all jobs (JVM-side, inside whole-stage codegen)."""

from signalcast.functions.scalar import (
    MISSING_TOKENS,
    finite_or_null,
    inverse_normal_cdf,
    parse_decimal_text,
    parse_obs_time,
    pct_change,
    round_half_even,
    signed_exp,
    signed_log,
    strip_ws,
)
