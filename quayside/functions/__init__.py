"""Column expressions used across the jobs."""

from quayside.functions.calendar import calendar_attributes
from quayside.functions.decode import (
    END_OF_TIME_MICROS,
    decode_epoch_days,
    decode_epoch_micros,
    decode_flag,
)
from quayside.functions.fingerprint import row_fingerprint
from quayside.functions.measures import line_tax_measures

__all__ = [
    "END_OF_TIME_MICROS",
    "calendar_attributes",
    "decode_epoch_days",
    "decode_epoch_micros",
    "decode_flag",
    "line_tax_measures",
    "row_fingerprint",
]
