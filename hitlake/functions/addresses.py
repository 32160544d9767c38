"""Convert client IP addresses to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, split, when

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def ipv4_to_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to its unsigned 32-bit value, or null if it is invalid or has leading zeros."""
    octets = split(address, r"\.")
    number = sum(get(octets, i).try_cast("bigint") * 256 ** (3 - i) for i in range(4))
    return when(address.rlike(_IPV4), number)
