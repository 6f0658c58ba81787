"""Network operations tables, updated incrementally from the flow and trap streams.

Late rows are always included unless `forget_after` sets a watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.operators.traps import INTERFACE_KEY, filter_link_traps
from flowsift.schemas import FLOW_KEY
from flowsift.sources.merge import insert_missing
from flowsift.sources.tables import Warehouse
from flowsift.streaming.live import LiveTable, TumblingWindows, keep_current


def stream_dedupe(warehouse: Warehouse, flows: DataFrame) -> LiveTable:
    """Deduplicate flows into `netflow_deduped`, keeping the first flow for each primary key.

    A state store would have to retain every key forever. The table already does, so each batch is
    checked against the existing keys in its hourly partitions. This also makes replays idempotent.
    """
    table = warehouse.table(
        "netflow_deduped", flows.schema, by_hour_of="ingestion_time"
    )

    def insert_new_flows(batch_df: DataFrame, _: int) -> None:
        insert_missing(table, batch_df, FLOW_KEY)

    return LiveTable(flows, table, insert_new_flows)


def stream_traffic_rollup(
    warehouse: Warehouse, flows: DataFrame, forget_after: timedelta | None = None
) -> LiveTable:
    """Maintain hourly traffic per router in `router_hours`, updating it as late flows arrive.

    The state holds one entry per router and hour, regardless of traffic volume.
    """

    def flatten_window(df: DataFrame) -> DataFrame:
        return df.selectExpr("period.start AS hour", "* EXCEPT (period)")

    windows = TumblingWindows(flows, times.HOUR, forget_after)
    totals = windows.totals(
        "agent_host",
        F.count("*").alias("flow_count"),
        F.sum("in_bytes").alias("total_bytes"),
        F.sum("in_packets").alias("total_packets"),
        F.max("ingestion_time").alias("latest_record"),
    )
    key = ("hour", "agent_host")
    return windows.keep_current(
        warehouse, "router_hours", totals, flatten_window, key, times.utc_day("hour")
    )


def stream_link_state(
    warehouse: Warehouse, traps: DataFrame, buckets: int = 4
) -> LiveTable:
    """Maintain `link_states` from the latest trap per interface. Ties resolve to 'up'.

    The state holds one entry per interface. `buckets` must not change for the table's lifetime.
    """
    last_up_time = F.max(F.when(F.col("is_up"), F.col("ingestion_time")))
    link_states = (
        filter_link_traps(traps)
        .groupBy(*INTERFACE_KEY)
        .agg(
            F.when(last_up_time == F.max("ingestion_time"), "up")
            .otherwise("down")
            .alias("state"),
            F.max("ingestion_time").alias("last_trap_at"),
            F.count_if(~F.col("is_up")).alias("down_traps"),
            F.count_if("is_up").alias("up_traps"),
        )
    )
    return keep_current(warehouse, "link_states", link_states, INTERFACE_KEY, buckets)
