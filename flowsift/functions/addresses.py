"""Classify IP addresses as private or public.

Addresses are strings matched by prefix, so predicates are pushed down to Parquet scans and a
malformed address never raises an error. Address arguments are column names.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private address prefixes for each profile. Only `rfc1918` is exact. `runbook` and `batch` miss
# all or most of 172.16.0.0/12, and in `stream` "172.2" has no trailing dot, so it also matches
# public ranges such as 172.217. Stored events and existing reports depend on each profile.
PRIVATE_PREFIXES = {
    "runbook": ("10.", "192.168."),
    "batch": ("10.", "172.16.", "192.168."),
    "stream": (
        "10.",
        "172.16.",
        "172.17.",
        "172.18.",
        "172.19.",
        "172.2",
        "172.30.",
        "172.31.",
        "192.168.",
    ),
    "rfc1918": ("10.", *(f"172.{octet}." for octet in range(16, 32)), "192.168."),
}

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _private_sql(ip_col: str, profile: str) -> str:
    if profile not in PRIVATE_PREFIXES:
        raise ValueError(
            f"unknown address profile {profile!r}; choose from {[*PRIVATE_PREFIXES]}"
        )
    predicates = []
    for octet, group in groupby(
        PRIVATE_PREFIXES[profile], lambda prefix: prefix.split(".")[0]
    ):
        match list(group):
            case [prefix]:
                predicates.append(f"startswith({ip_col}, '{prefix}')")
            case prefixes:
                # The first-octet check can be pushed down and skips the regex for most rows.
                pattern = f"^({'|'.join(map(re.escape, prefixes))})"
                predicates.append(
                    f"startswith({ip_col}, '{octet}.') AND {ip_col} RLIKE r'{pattern}'"
                )
    return f"({' OR '.join(predicates)})"


def is_private(ip_col: str, profile: str = "rfc1918") -> Column:
    """Return whether the address is private under the profile, or null for a null address."""
    return F.expr(_private_sql(ip_col, profile))


def is_present(ip_col: str) -> Column:
    """Return a predicate matching addresses that are neither null nor empty."""
    return F.col(ip_col) != ""


def is_public(ip_col: str) -> Column:
    """Return a predicate matching non-empty addresses outside the RFC 1918 ranges."""
    return is_present(ip_col) & ~is_private(ip_col)


def is_ipv4(ip_col: str) -> Column:
    """Return whether the string is a valid IPv4 address with no leading zeros or whitespace."""
    return F.col(ip_col).rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def ip_type(ip_col: str, profile: str = "runbook") -> Column:
    """Classify an address as 'Internal' or 'External'. Null addresses are 'External'."""
    return F.when(is_private(ip_col, profile), "Internal").otherwise("External")


def direction_sql(profile: str) -> dict[str, str]:
    """Build SQL strings for a flow's OCSF `direction_id` and `direction`, usable in presets.

    A private source takes precedence, so traffic between two private addresses is outbound.
    """
    src_is_private = _private_sql("src_ip", profile)
    dst_is_private = _private_sql("dst_ip", profile)
    case_template = f"CASE WHEN {src_is_private} THEN {{}} WHEN {dst_is_private} THEN {{}} ELSE {{}} END"
    return {
        "direction_id": case_template.format(2, 1, 0),
        "direction": case_template.format("'Outbound'", "'Inbound'", "'Unknown'"),
    }
