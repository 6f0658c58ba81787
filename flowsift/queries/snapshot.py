"""Input, output and current-time helpers for the built-in queries."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators.ocsf import to_ocsf
from flowsift.schemas import RAW_TABLES
from flowsift.sources.scratch import create_scratch_folder
from flowsift.sources.tables import Warehouse, read_table

NOW_ENV_VAR = "FLOWSIFT_NOW"


def now() -> datetime:
    """Return the current UTC time, or the ISO 8601 override in `$FLOWSIFT_NOW` for replays."""
    override = os.environ.get(NOW_ENV_VAR)
    timestamp = datetime.fromisoformat(override) if override else datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def read_flows(spark: SparkSession, data_dir: str, with_day: bool = False) -> DataFrame:
    """Read the snapshot's flow table."""
    return read_table(spark, data_dir, "netflow_v9", with_day)


def read_events(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """Read the snapshot's flows as nested OCSF events. Only fields a query uses are computed."""
    return to_ocsf(read_flows(spark, data_dir), profile, now())


def read_logs(spark: SparkSession, data_dir: str, with_day: bool = False) -> DataFrame:
    """Read the snapshot's syslog table."""
    return read_table(spark, data_dir, "event_logs", with_day)


def read_traps(spark: SparkSession, data_dir: str, with_day: bool = False) -> DataFrame:
    """Read the snapshot's SNMP trap table."""
    return read_table(spark, data_dir, "snmp_traps", with_day)


def read_raw_tables(
    spark: SparkSession, data_dir: str, with_day: bool = False
) -> dict[str, DataFrame]:
    """Read the snapshot's flows, logs and traps, in that order, keyed by table name."""
    return {name: read_table(spark, data_dir, name, with_day) for name in RAW_TABLES}


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's collector payloads."""
    return read_table(spark, data_dir, "collector_payloads")


def output_warehouse(spark: SparkSession, output_dir: str | None = None) -> Warehouse:
    """Return a warehouse in `output_dir`, or in a new shared scratch folder removed at exit."""
    if output_dir is None:
        scratch_folder = create_scratch_folder(spark)
        scratch_folder.remove_at_exit()
        output_dir = scratch_folder.path
    return Warehouse(spark, output_dir)
