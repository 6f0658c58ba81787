"""The default model: offline heuristics that accept the same prompts as a language model."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle

from flowsift.functions.services import DNS_PORTS, WEB_PORTS
from flowsift.schemas import (
    COMMAND_AND_CONTROL,
    DNS_ANOMALY,
    EXFILTRATION,
    HIGH_VOLUME,
    NORMAL,
)
from flowsift.thresholds import DEFAULT_THRESHOLDS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONVERSATION_PATTERN = re.compile(
    r"(?s)(?P<source>\w+) IP .* sent (?P<mb>\S+) MB to (?P<target>\w+) IP .*"
    r" on port (?P<port>-?\d+)/.* across (?P<flows>\d+) flows"
)
_FINDING_PATTERN = re.compile(
    r"IP: (?P<ip>.*) \((?P<side>\w+)\) - (?P<ports>\d+) unique ports, (?P<targets>\d+) targets,"
    r" (?P<mb>\S+) MB transferred, (?P<flows>\d+) flows"
)
_POSTURE_PATTERN = re.compile(
    r"(?s)TOTAL FLOWS: (?P<flows>\d+).*SOURCE IPs: (?P<sources>\d+)"
    r".*ports\): (?P<scanners>\d+).*queries\): (?P<resolvers>\d+)"
)

_EXTERNAL_SCAN_TEMPLATE = (
    "- {ip} tried {ports} ports on {targets} hosts from outside. Unless it is a server answering "
    "its clients, block it and check which ports replied."
)
_INTERNAL_SCAN_TEMPLATE = (
    "- {ip} reached {ports} ports on {targets} hosts from inside. Unless it is a server or an "
    "approved scanner, isolate it and examine it."
)
_HIGH_VOLUME_TEMPLATE = "- {ip} sent {mb} MB in {flows} flows. Ask its owner whether a backup or transfer was planned."
_NO_THREATS_MESSAGE = "No source stood out by port spread or volume."

_OVERVIEW_TEMPLATE = (
    "Risk level: {level}.\nThe network carried {flows} flows from {sources} sources."
)
_ACTION_TEMPLATES = {
    "scanners": "Action: review the {scanners} sources with a wide port spread.",
    "resolvers": "Action: confirm that the {resolvers} heavy DNS clients are resolvers.",
}
_MONITORING_MESSAGE = "Keep watching outbound volume and hourly peaks."


@dataclass(frozen=True)
class RuleBasedModel:
    """Implements `TextGenerator` and `TextClassifier`. Thresholds are in ports, MB and flows."""

    threat_ports: int = DEFAULT_THRESHOLDS.threat_ports
    exfiltration_mb: float = 100
    high_volume_mb: float = 10
    chatty_flows: int = 50

    def __call__(
        self,
        prompts: list[str],
        max_tokens: int | None = None,
        temperature: float | None = None,
        labels: Sequence[str] = (),
    ) -> list[str]:
        return [
            self._label(prompt) if labels else self._draft(prompt) for prompt in prompts
        ]

    def _label(self, description: str) -> str:
        match = _CONVERSATION_PATTERN.fullmatch(description)
        port = int(match["port"])
        megabytes = float(match["mb"])
        is_outbound = (match["source"], match["target"]) == ("Internal", "External")
        if port in DNS_PORTS:
            return DNS_ANOMALY
        if is_outbound and megabytes > self.exfiltration_mb:
            return EXFILTRATION
        if (
            is_outbound
            and port not in WEB_PORTS
            and int(match["flows"]) > self.chatty_flows
        ):
            return COMMAND_AND_CONTROL
        return HIGH_VOLUME if megabytes > self.high_volume_mb else NORMAL

    def _draft(self, prompt: str) -> str:
        if posture := _POSTURE_PATTERN.search(prompt):
            actions = [
                action
                for name, action in _ACTION_TEMPLATES.items()
                if int(posture[name])
            ]
            risk_level = ("Low", "Medium", "High")[len(actions)]
            template = "\n".join([_OVERVIEW_TEMPLATE, *actions, _MONITORING_MESSAGE])
            return template.format(level=risk_level, **posture.groupdict())
        return (
            "\n".join(map(self._advice, _FINDING_PATTERN.finditer(prompt)))
            or _NO_THREATS_MESSAGE
        )

    def _advice(self, finding: re.Match) -> str:
        scan_template = (
            _EXTERNAL_SCAN_TEMPLATE
            if finding["side"] == "External"
            else _INTERNAL_SCAN_TEMPLATE
        )
        template = (
            scan_template
            if int(finding["ports"]) > self.threat_ports
            else _HIGH_VOLUME_TEMPLATE
        )
        return template.format_map(finding)
