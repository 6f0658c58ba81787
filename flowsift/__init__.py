"""Network telemetry analytics on Apache Spark: NetFlow, syslog and SNMP traps."""

__version__ = "0.1.0"
