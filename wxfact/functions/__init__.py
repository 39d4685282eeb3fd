"""Column expressions: parsing, time-zone handling and text normalisation."""

from wxfact.functions.numbers import parse_decimal
from wxfact.functions.text import casefold_trim, split_csv_line, strip_blanks, strip_space
from wxfact.functions.times import (
    epoch_hours,
    hour_of_day,
    hours_in_month,
    local_to_utc,
    parse_hour_key,
    parse_wall_clock,
    utc_month,
    zone_rule_null,
)

__all__ = [
    "parse_decimal",
    "casefold_trim",
    "split_csv_line",
    "strip_space",
    "strip_blanks",
    "epoch_hours",
    "hour_of_day",
    "hours_in_month",
    "local_to_utc",
    "parse_hour_key",
    "parse_wall_clock",
    "utc_month",
    "zone_rule_null",
]
