"""Alert thresholds, centralized so that one object configures every detection for a network."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """A detection fires when its metric is strictly greater than the threshold."""

    # Distinct destination ports per source.
    scan_ports: int = 20
    scan_ports_high: int = 50
    scan_ports_critical: int = 100

    # Bytes per outbound (internal to external) conversation.
    exfiltration_bytes: int = 10_000_000

    # DNS flows per client, and their mean size in bytes.
    dns_flows_elevated: int = 500
    dns_flows_heavy: int = 1000
    dns_flows_high: int = 2000
    dns_tunnel_bytes: int = 200

    # Inbound flows per external source.
    inbound_flows: int = 50

    # Hourly z-score: standard deviations above the mean of all hours.
    warning_deviations: float = 1.0
    anomaly_deviations: float = 2.0

    # Thresholds for flagging a source or conversation for analyst review.
    threat_ports: int = 50
    threat_bytes: int = 100_000_000
    conversation_bytes: int = 5_000_000


DEFAULT_THRESHOLDS = Thresholds()
