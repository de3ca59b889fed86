"""Column expressions shared by the operators. All run inside the JVM."""

from panelreach.functions.numeric import (
    LOG_UNITS,
    NATIONAL_UNIVERSE,
    VALUE_BUCKET_OF_NULL,
    dec4,
    exact_share,
    exact_value,
    fixed_sum,
    from_micro,
    household_sum,
    log_sum,
    log_units,
    micro_units,
    exact_weight,
    probability_from_log,
    probability_sum,
    ratio,
    round_half_up,
    value_bucket,
    whole,
    wide_sum,
    zero_as_one,
)

__all__ = [
    "LOG_UNITS",
    "NATIONAL_UNIVERSE",
    "VALUE_BUCKET_OF_NULL",
    "dec4",
    "exact_share",
    "exact_value",
    "fixed_sum",
    "from_micro",
    "household_sum",
    "log_sum",
    "log_units",
    "micro_units",
    "exact_weight",
    "probability_from_log",
    "probability_sum",
    "ratio",
    "round_half_up",
    "value_bucket",
    "whole",
    "wide_sum",
    "zero_as_one",
]
