"""Column expressions used by the operators. All run inside the JVM."""

from txnrisk.functions.parse import parse_event_time, parse_long, parse_money, parse_stamp
from txnrisk.functions.text import (
    canonical_country,
    clean_email,
    clean_phone,
    full_name,
    mask_email,
    mask_phone,
    title_case,
    trim_ws,
)

__all__ = [
    "canonical_country", "clean_email", "clean_phone", "full_name", "mask_email",
    "mask_phone", "parse_event_time", "parse_long", "parse_money", "parse_stamp",
    "title_case", "trim_ws",
]
