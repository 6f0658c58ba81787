"""Port groups and lookups for service and IP protocol names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTPS_PORT = 443
WEB_PORTS = (80, HTTPS_PORT)
DNS_PORTS = (53, 853, 5353)
# SSH, SMB, RDP and WinRM.
ADMIN_PORTS = (22, 445, 3389, 5985)
# Higher ports are ephemeral client ports, so a flow to one is treated as a reply.
LAST_SERVICE_PORT = 32767

# Destination port labels used in reports.
SERVICE_NAMES = {
    0: "ICMP/Other",
    22: "SSH",
    53: "DNS",
    80: "HTTP",
    123: "NTP",
    137: "NetBIOS",
    138: "NetBIOS",
    443: "HTTPS",
    853: "DNS-over-TLS",
    5353: "mDNS",
}

# IANA numbers of the protocols that collectors send by name.
PROTOCOL_NUMBERS = {"icmp": 1, "igmp": 2, "tcp": 6, "udp": 17, "gre": 47, "esp": 50}


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def has_dst_port(ports: tuple[int, ...]) -> Column:
    """Return whether a flow's destination port is in `ports`."""
    return F.col("dst_port").isin(*ports)


def is_service_port(port_col: str) -> Column:
    """Return whether a port is in the service (non-ephemeral) range."""
    return F.col(port_col).between(1, LAST_SERVICE_PORT)


def service_name(port: Column) -> Column:
    """Return a port's service name, or a label like 'Port 8443' if unknown; null for a null port."""
    return F.coalesce(
        _map_lookup(port, SERVICE_NAMES), F.concat(F.lit("Port "), port.cast("string"))
    )


def protocol_number(name: Column, fallback: Column) -> Column:
    """Look up a protocol number by case-insensitive name, returning `fallback` if unknown."""
    return F.coalesce(_map_lookup(F.lower(name), PROTOCOL_NUMBERS), fallback)


def protocol_name(number: Column) -> Column:
    """Look up a protocol name by number, returning '' if unknown."""
    names_by_number = {code: name for name, code in PROTOCOL_NUMBERS.items()}
    return F.coalesce(_map_lookup(number, names_by_number), F.lit(""))
