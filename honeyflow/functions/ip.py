"""IPv4 address and prefix arithmetic as Spark column expressions.

Spark has no address type, so an IPv4 address becomes a ``bigint`` in
``[0, 2^32)``. Anything that is not a dotted quad (IPv6, hashes, junk) gives
null, so it never matches a prefix and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(addr: Column) -> Column:
    """The address as a number, or null when ``addr`` is not an IPv4 address."""
    octets = [F.regexp_extract(addr, _DOTTED_QUAD, i).try_cast("bigint") for i in range(1, 5)]
    valid = addr.rlike(_DOTTED_QUAD)
    for octet in octets:
        valid = valid & (octet <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, value)


def prefix_length(cidr: Column) -> Column:
    """The prefix length of ``a.b.c.d/n`` (a bare address counts as /32); null if invalid."""
    text = F.trim(cidr)
    length = F.when(text.contains("/"), F.substring_index(text, "/", -1).try_cast("int")).otherwise(
        F.lit(32)
    )
    return F.when((length >= 0) & (length <= 32), length)


def prefix_address(cidr: Column) -> Column:
    """The address part of a prefix, as a number (null for IPv6 or junk)."""
    return ipv4_to_long(F.substring_index(F.trim(cidr), "/", 1))


def network(addr_long: Column, length: Column) -> Column:
    """The first address of the /``length`` block that holds ``addr_long``."""
    host_bits = F.lit(32) - length
    return F.call_function("shiftleft", F.call_function("shiftright", addr_long, host_bits), host_bits)


def in_prefix(addr_long: Column, net_long: Column, length: Column) -> Column:
    """Whether the numeric address lies inside the numeric prefix."""
    return network(addr_long, length) == network(net_long, length)


def parse_cidr(cidr: str) -> tuple[int, int] | None:
    """Parse a prefix given as a Python string (a parameter, not data) to (network, length)."""
    text = cidr.strip()
    addr, _, bits = text.partition("/")
    parts = addr.split(".")
    if len(parts) != 4 or not all(p.isdigit() and int(p) <= 255 for p in parts):
        return None
    length = int(bits) if bits else 32
    if not 0 <= length <= 32:
        return None
    value = (int(parts[0]) << 24) | (int(parts[1]) << 16) | (int(parts[2]) << 8) | int(parts[3])
    host = 32 - length
    return (value >> host) << host, length


def in_any_prefix(addr: Column, cidrs: list[str] | tuple[str, ...]) -> Column:
    """Whether ``addr`` (a string column) lies in one of the given IPv4 prefixes."""
    addr_long = ipv4_to_long(addr)
    test = F.lit(False)
    for cidr in cidrs:
        parsed = parse_cidr(cidr)
        if parsed is None:
            continue
        net, length = parsed
        test = test | (network(addr_long, F.lit(length)) == F.lit(net))
    return F.coalesce(test, F.lit(False))
