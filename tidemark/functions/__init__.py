"""Column expressions: text splitting, payload decoding, time parsing, sampling.

All are built from Spark's native expressions so they stay inside whole-stage
code generation; none runs Python per row.
"""

from tidemark.functions.payload import (
    decode_payload,
    is_json_object,
    json_fields,
)
from tidemark.functions.times import (
    day_of,
    parse_event_time,
    time_offset,
    utc_day,
)

__all__ = [
    "day_of",
    "decode_payload",
    "is_json_object",
    "json_fields",
    "parse_event_time",
    "time_offset",
    "utc_day",
]
