"""Column expressions shared by the operators: time text, period bounds and the message codec."""

from linkpulse.functions.codec import (
    decode_events,
    encode_event,
    encode_positions,
    is_unparseable,
    nan_to_null,
)
from linkpulse.functions.timefmt import (
    WIRE_TIME_PATTERN,
    Period,
    as_period,
    format_wire_time,
    parse_period_bound,
    parse_wire_time,
    seconds_after,
    window_start,
)

__all__ = [
    "WIRE_TIME_PATTERN",
    "Period",
    "as_period",
    "decode_events",
    "encode_event",
    "encode_positions",
    "format_wire_time",
    "is_unparseable",
    "nan_to_null",
    "parse_period_bound",
    "parse_wire_time",
    "seconds_after",
    "window_start",
]
