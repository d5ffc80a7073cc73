"""Protocol names or numeric text to IANA protocol numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.text import once, plain_number, tidy_text

# Protocol names understood by the flow sources and their IANA numbers.
PROTOCOL_NUMBERS = {
    "icmp": 1,
    "igmp": 2,
    "tcp": 6,
    "udp": 17,
    "ipv6": 41,
    "ipv6-icmp": 58,
    "icmpv6": 58,
    "arp": 0,
}


def _name_map() -> Column:
    pairs = []
    for name, number in PROTOCOL_NUMBERS.items():
        pairs += [F.lit(name), F.lit(float(number))]
    return F.create_map(*pairs)


def protocol_number(c: Column) -> Column:
    """Numeric text gives its number; a known name its number; anything else (null too) -1."""
    return once(F.lower(tidy_text(c.cast("string"))), lambda text: F.coalesce(
        plain_number(text), F.try_element_at(_name_map(), text), F.lit(-1.0)))
