"""Column expressions shared by the operators."""

from riskframe.functions.json_codec import decode_record, encode_record
from riskframe.functions.text import spanish_stop_words, tokens
from riskframe.functions.values import (
    iso_timestamp_text,
    risk_label,
    round_half_up,
    strict_double,
    strict_int,
    trim_space,
    utc_date,
)

__all__ = [
    "decode_record", "encode_record", "spanish_stop_words", "tokens", "iso_timestamp_text",
    "risk_label", "round_half_up", "strict_double", "strict_int", "trim_space", "utc_date",
]
