"""Column expressions shared by the operators. All are built-in Spark expressions."""

from citypulse.functions.geo import (
    haversine_km,
    position_struct,
    positioned_rows,
    with_position,
    with_zone,
    zone_index,
)
from citypulse.functions.text import (
    condition_label,
    is_real_incident,
    is_wellformed_base64,
    strip_whitespace,
)
from citypulse.functions.time import utc_date, utc_hour, seconds_between

__all__ = [
    "condition_label",
    "haversine_km",
    "is_real_incident",
    "is_wellformed_base64",
    "position_struct",
    "positioned_rows",
    "seconds_between",
    "strip_whitespace",
    "utc_date",
    "utc_hour",
    "with_position",
    "with_zone",
    "zone_index",
]
