"""Table schemas. Every column is nullable and has a comment in its metadata."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def _table_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


FLOWS = _table_schema(
    ("src_ip", TEXT, "Address that sent the packets"),
    ("dst_ip", TEXT, "Address the packets went to"),
    ("src_port", INT, "Sending port; 0 if the protocol has none"),
    ("dst_port", INT, "Receiving port; 0 if the protocol has none"),
    ("protocol", INT, "IANA number of the IP protocol"),
    ("protocol_name", TEXT, "Name of the IP protocol, as the collector spelt it"),
    ("in_bytes", LONG, "Bytes counted for the flow"),
    ("in_packets", LONG, "Packets counted for the flow"),
    ("flow_duration_ms", LONG, "Milliseconds between the first and the last packet"),
    ("src_as", INT, "Autonomous system of the sender"),
    ("dst_as", INT, "Autonomous system of the receiver"),
    ("input_snmp", INT, "Index of the router interface the flow came in on"),
    ("output_snmp", INT, "Index of the router interface the flow left on"),
    ("next_hop", TEXT, "Router the packets were handed to"),
    ("tcp_flags", INT, "All TCP flags seen: FIN 1, SYN 2, RST 4, PSH 8, ACK 16"),
    ("tos", INT, "Type-of-service byte of the IP header"),
    ("agent_host", TEXT, "Router that exported the flow"),
    (
        "flow_start_ms",
        LONG,
        "First packet, in epoch milliseconds by the router's clock",
    ),
    ("flow_end_ms", LONG, "Last packet, in epoch milliseconds by the router's clock"),
    ("ingestion_time", TIME, "When the record was taken in"),
    ("host", TEXT, "Collector that took the record in"),
)

EVENT_LOGS = _table_schema(
    ("severity", INT, "Syslog severity, from 0 (worst) to 7"),
    ("severity_name", TEXT, "Keyword of the severity"),
    ("facility", INT, "Syslog facility, from 0 to 23"),
    ("facility_name", TEXT, "Keyword of the facility"),
    ("hostname", TEXT, "What the device calls itself"),
    ("app_name", TEXT, "Program that wrote the message"),
    ("proc_id", TEXT, "Process that wrote the message"),
    ("msg_id", TEXT, "Kind of message, as the device names it"),
    ("message", TEXT, "Free text of the message"),
    ("structured_data", TEXT, "Structured elements of the message, as JSON"),
    ("event_timestamp", TIME, "When it happened, by the device's clock"),
    ("ingestion_time", TIME, "When the message was taken in"),
    ("host", TEXT, "Collector that took the message in"),
    ("source", TEXT, "Address the message came from"),
)

SNMP_TRAPS = _table_schema(
    ("trap_oid", TEXT, "Object identifier of the notification"),
    ("trap_name", TEXT, "Readable name of the notification"),
    ("trap_type", TEXT, "Generic type, if the sender gives one"),
    ("agent_address", TEXT, "Device that raised the trap"),
    ("community", TEXT, "Community the trap was sent under"),
    ("version", TEXT, "Protocol version: 1, 2c or 3"),
    ("varbinds", TEXT, "All variable bindings, as a JSON object"),
    ("trap_timestamp", LONG, "Uptime of the device in hundredths of a second"),
    ("ingestion_time", TIME, "When the trap was taken in"),
    ("host", TEXT, "Collector that took the trap in"),
    ("source", TEXT, "Address the trap came from"),
)

_ENDPOINT = _struct(ip=TEXT, port=INT, autonomous_system=_struct(number=INT))
_CONNECTION = _struct(
    protocol_num=INT,
    protocol_name=TEXT,
    direction_id=INT,
    direction=TEXT,
    tcp_flags=INT,
)
_PRODUCT = _struct(name=TEXT, vendor_name=TEXT, feature=_struct(name=TEXT))

OCSF_EVENTS = _table_schema(
    ("activity_id", INT, "OCSF code of the activity"),
    ("activity_name", TEXT, "Label of activity_id"),
    ("category_uid", INT, "OCSF code of the event category"),
    ("category_name", TEXT, "Label of category_uid"),
    ("class_uid", INT, "OCSF code of the event class"),
    ("class_name", TEXT, "Label of class_uid"),
    ("type_uid", LONG, "Class and activity in one code"),
    ("severity_id", INT, "OCSF code of the severity"),
    ("severity", TEXT, "Label of severity_id"),
    ("status_id", INT, "OCSF code of the outcome"),
    ("status", TEXT, "Label of status_id"),
    ("time", LONG, "When the flow was taken in, in epoch milliseconds"),
    ("duration", LONG, "Length of the flow in milliseconds"),
    ("src_endpoint", _ENDPOINT, "Sending side"),
    ("dst_endpoint", _ENDPOINT, "Receiving side"),
    ("connection_info", _CONNECTION, "Protocol, direction and TCP flags"),
    ("traffic", _struct(bytes_in=LONG, packets_in=LONG), "Size of the flow"),
    (
        "metadata",
        _struct(version=TEXT, logged_time=LONG, product=_PRODUCT),
        "Origin of the event",
    ),
    ("raw_data", TEXT, "Main columns of the flow, unchanged, as JSON"),
)

PAYLOADS = _table_schema(
    ("payload_id", LONG, "Number given to the post on receipt"),
    ("received_at", TIME, "When the post arrived"),
    ("content_encoding", TEXT, "How the post travelled, such as gzip"),
    ("body", TEXT, "Unpacked text of the post"),
)

PACKETS = _table_schema(
    ("packet_id", LONG, "Number given to the datagram on receipt"),
    ("received_at", TIME, "When the datagram arrived"),
    ("agent_host", TEXT, "Router that sent it"),
    ("host", TEXT, "Collector that captured it"),
    ("packet", BinaryType(), "Bytes of the datagram"),
)

SYSLOG_FRAMES = _table_schema(
    ("frame_id", LONG, "Number given to the frame on receipt"),
    ("received_at", TIME, "When the frame arrived"),
    ("source", TEXT, "Address it came from"),
    ("host", TEXT, "Collector that captured it"),
    ("line", TEXT, "Text of the frame, with its octet count if it had one"),
)

CONVERSATION_LABELS = _table_schema(
    ("label_id", LONG, "Number of the verdict"),
    ("src_ip", TEXT, "Source address of the conversation"),
    ("dst_ip", TEXT, "Destination address of the conversation"),
    ("dst_port", INT, "Destination port of the conversation"),
    ("protocol_name", TEXT, "Protocol of the conversation"),
    ("risk_label", TEXT, "The analyst's verdict; null if undecided"),
    ("labeled_at", TIME, "When the verdict was given"),
)

INGEST_QUARANTINE = _table_schema(
    ("payload_id", LONG, "Post that held the refused text"),
    (
        "metric_no",
        INT,
        "Place of the metric in the post; null if the whole post was refused",
    ),
    ("received_at", TIME, "When the post arrived"),
    ("reason", TEXT, "invalid_json or bad_value"),
    ("telemetry_type", TEXT, "Kind of the refused metric"),
    ("bad_field", TEXT, "First field whose value could not be used"),
    ("original_text", TEXT, "The refused body, or the refused metric as JSON"),
)

UNROUTED_METRICS = _table_schema(
    ("day", DateType(), "UTC day on which the metrics arrived"),
    ("telemetry_type", TEXT, "Their type tag, which no table takes"),
    ("records", LONG, "How many one ingest run passed over"),
)

PACKET_QUARANTINE = StructType(
    PACKETS.fields
    + _table_schema(("reason", TEXT, "Why the datagram could not be decoded")).fields
)

SCAN_CONTACTS = _table_schema(
    ("slot", LONG, "Number of the slot of time, counted from the epoch"),
    ("src_ip", TEXT, "Address that made contact"),
    ("dst_ip", TEXT, "Address it contacted"),
    ("dst_port", INT, "Port it contacted"),
    ("flows", LONG, "How many such flows the batch held"),
    ("slot_start", TIME, "When the slot begins"),
    ("batch", LONG, "Micro-batch that filed the row"),
)

PORT_SCAN_ALERTS = _table_schema(
    ("window_start", TIME, "When the window begins"),
    ("src_ip", TEXT, "The scanning address"),
    ("unique_dst_ports", LONG, "Different ports it tried in the window"),
    ("unique_dst_ips", LONG, "Different addresses it tried in the window"),
    ("flow_count", LONG, "Its flows in the window"),
    ("scan_risk", TEXT, "Grade of the scan"),
)

INGEST_COUNTERS = _table_schema(
    ("table_name", TEXT, "Raw table that the records were bound for"),
    ("received", LONG, "Records that one batch or resend routed to the table"),
    ("sent", LONG, "Those that were written"),
    ("errors", LONG, "Those that had a bad value, or whose write failed"),
    ("day", DateType(), "UTC day on which they were counted"),
)

RAW_TABLES = ("netflow_v9", "event_logs", "snmp_traps")

TABLES = {
    "netflow_v9": FLOWS,
    "event_logs": EVENT_LOGS,
    "snmp_traps": SNMP_TRAPS,
    "netflow_ocsf": OCSF_EVENTS,
    "netflow_stream": FLOWS,
    "netflow_ocsf_stream": OCSF_EVENTS,
    "collector_payloads": PAYLOADS,
    "netflow_packets": PACKETS,
    "syslog_frames": SYSLOG_FRAMES,
    "conversation_labels": CONVERSATION_LABELS,
    "ingest_quarantine": INGEST_QUARANTINE,
    "unrouted_metrics": UNROUTED_METRICS,
    "packet_quarantine": PACKET_QUARANTINE,
    "ingest_counters": INGEST_COUNTERS,
}

DESCRIPTION = "Network telemetry from routers and other devices, raw and as OCSF events"
TABLE_DESCRIPTIONS = {
    "netflow_v9": "Flow records as routers exported them",
    "event_logs": "Syslog messages of network devices",
    "snmp_traps": "SNMP notifications with their variable bindings",
    "netflow_ocsf": "Flows as OCSF Network Activity events, loaded in batch",
    "netflow_stream": "Unchanged copy of the flows that the OCSF stream has taken in",
    "netflow_ocsf_stream": "Flows as OCSF Network Activity events, loaded by the stream",
    "ingest_quarantine": "Posts and metrics that ingestion refused, with the reason",
    "unrouted_metrics": "Counts of the metrics that no table takes",
    "ingest_counters": "What each batch of the streaming ingest received, wrote and failed on",
    "packet_quarantine": "Datagrams that could not be decoded, with the reason",
}

# Composite keys for flow records and conversations.
FLOW_KEY = ("ingestion_time", "src_ip", "dst_ip", "src_port", "dst_port", "protocol")
CONVERSATION_KEY = ("src_ip", "dst_ip", "dst_port", "protocol_name")

# Risk labels for conversation classification.
NORMAL = "Normal Traffic"
HIGH_VOLUME = "High Volume - Investigate"
EXFILTRATION = "Potential Data Exfiltration"
COMMAND_AND_CONTROL = "Possible C2 Communication"
DNS_ANOMALY = "DNS Anomaly"
RISK_LABELS = (NORMAL, HIGH_VOLUME, EXFILTRATION, COMMAND_AND_CONTROL, DNS_ANOMALY)
