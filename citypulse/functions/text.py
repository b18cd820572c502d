"""Text rules of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The incident feed sends this text in `type` when a tick has no incident.
NO_INCIDENT = "None"


def is_real_incident(incident_type: Column) -> Column:
    """True for a non-NULL type other than exactly 'None'; never NULL."""
    return F.coalesce(incident_type.isNotNull() & (incident_type != F.lit(NO_INCIDENT)),
                      F.lit(False))


def strip_whitespace(text: Column) -> Column:
    """`text` without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def condition_label(condition: Column) -> Column:
    """Weather condition as a label: trimmed, first letter upper case, the rest lower case.

    ' rain' and 'RAIN' both give 'Rain'. NULL or blank text gives NULL.
    """
    trimmed = strip_whitespace(condition)
    label = F.concat(F.upper(F.substring(trimmed, 1, 1)),
                     F.lower(trimmed.substr(F.lit(2), F.length(trimmed))))
    return F.when(F.length(trimmed) > 0, label)


def is_wellformed_base64(text: Column) -> Column:
    """True when `text` is padded base64: length a multiple of 4, only A-Z a-z 0-9 + /,
    then at most two '='."""
    return (F.length(text) % 4 == 0) & text.rlike(r"^[A-Za-z0-9+/]*={0,2}\z")
