"""IPv4 addresses and CIDR ranges as 64-bit integers."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(col: Column) -> Column:
    """Address as a number, or null unless it is four decimal parts 0-255."""
    parts = [F.regexp_extract(col, r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$", i).cast("long") for i in range(1, 5)]
    value = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
             + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(col.rlike(IPV4_PATTERN), value)


def cidr_bounds(cidr: str) -> tuple[int, int, int]:
    """(first address, last address, prefix length) of an IPv4 range."""
    net = ipaddress.IPv4Network(cidr, strict=False)
    return int(net.network_address), int(net.broadcast_address), net.prefixlen
