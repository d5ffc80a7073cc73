"""Parsing of the free-form ISO 8601 timestamps that clients send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Instant used when an event carries no usable time (UTC).
DEFAULT_AS_OF = "2026-05-11 00:00:00"

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_instant(text: Column) -> Column:
    """ISO 8601 text (T or space, optional fraction, optional Z or +hh:mm) as a UTC instant.

    Text without an offset is read as UTC. Anything else gives null.
    """
    t = F.trim(text)
    # '+0000' style offsets become '+00:00', which the timestamp cast understands.
    normalized = F.regexp_replace(t, r"([+-]\d{2})(\d{2})$", "$1:$2")
    normalized = F.regexp_replace(normalized, r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-]|$)", "$1:00$2")  # seconds may be missing
    zoned = F.when(normalized.rlike(r"(Z|[+-]\d{2}:\d{2})$"), normalized).otherwise(F.concat(normalized, F.lit("Z")))
    return F.when(t.rlike(_ISO), F.try_to_timestamp(zoned))


def as_of_literal(as_of: str = DEFAULT_AS_OF) -> Column:
    return F.to_timestamp(F.lit(as_of))


def instant_or_as_of(text: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    return F.coalesce(iso_instant(text), as_of_literal(as_of))


def written_hour(text: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """The hour as written in ISO text, ignoring any offset; the as_of hour when unparseable."""
    hour = F.regexp_extract(F.trim(text), r"^\d{4}-\d{2}-\d{2}[T ](\d{2})", 1)
    ok = iso_instant(text).isNotNull()
    return F.when(ok, hour.cast("int")).otherwise(F.hour(as_of_literal(as_of)))
