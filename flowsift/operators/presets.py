"""Mapping presets: a primary key and field mappings for the bronze, silver and gold stages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowsift.functions.addresses import direction_sql
from flowsift.operators.mapping import Field, apply_mapping, validate_fields
from flowsift.operators.ocsf import DEFAULT_PRODUCT, Product, event_fields
from flowsift.operators.ranking import filter_top_k_candidates, top_k
from flowsift.schemas import FLOW_KEY, FLOWS

# The bundled presets, which map logs and traps to one table of device events.
DEVICE_REGISTRY_PATH = Path(__file__).parent.parent / "presets" / "registry.json"

# The bronze columns, and the source flow columns for the two that are renamed.
BRONZE_COLUMNS = (
    "src_ip dst_ip src_port dst_port protocol_num protocol_name in_bytes in_packets tcp_flags tos "
    "flow_duration_ms src_as dst_as agent_host collector_host ingestion_time"
).split()
BRONZE_RENAMES = {"protocol_num": "protocol", "collector_host": "host"}

# The silver columns serialized into a flat event's `raw_data`.
GOLD_RAW_DATA_COLUMNS = (
    "src_ip dst_ip src_port dst_port protocol_num protocol_name in_bytes in_packets tcp_flags "
    "agent_host"
).split()


class PresetStages(NamedTuple):
    """The output of each preset stage for the same source rows."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame


@dataclass(frozen=True)
class Preset:
    """Configuration for mapping one source to flat OCSF events.

    `primary_key` lists the source key columns, timestamp first. `silver_key` lists the same columns
    by their silver names. The bronze stage reads `source_table` and is not persisted; later stages
    refer to it as `bronze_table`. `silver_input` and `gold_input` may name the source or any
    upstream stage's table; by default each stage reads the previous one.
    """

    primary_key: Sequence[str]
    silver_key: Sequence[str]
    bronze: Sequence[Field]
    silver: Sequence[Field]
    gold: Sequence[Field]
    silver_table: str
    gold_table: str
    source_table: str = "netflow_v9"
    bronze_table: str = "bronze"
    silver_input: str | None = None
    gold_input: str | None = None

    def __post_init__(self) -> None:
        if not self.primary_key or len(self.primary_key) != len(self.silver_key):
            raise ValueError(
                "primary_key and silver_key must name the same, non-empty key"
            )
        for fields in (self.bronze, self.silver, self.gold):
            validate_fields(fields)
        tables = [
            self.source_table,
            self.bronze_table,
            self.silver_table,
            self.gold_table,
        ]
        if len(set(tables)) < len(tables):
            raise ValueError(
                f"the source and the stages need different names, not {tables}"
            )
        for input_table, upstream in (
            (self.silver_input, tables[:2]),
            (self.gold_input, tables[:3]),
        ):
            if input_table not in (None, *upstream):
                raise ValueError(
                    f"unknown input {input_table!r}; that stage can read {upstream}"
                )

    @classmethod
    def from_json(cls, text: str) -> Preset:
        """Deserialize a preset from the output of `to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the preset as JSON that can be edited and reloaded."""
        return json.dumps(asdict(self), indent=2)

    def stages(self, source: DataFrame) -> PresetStages:
        """Map every source row through the three stages."""
        silver = self.to_silver(source)
        return PresetStages(
            self.to_bronze(source), silver, self.to_gold(source, silver)
        )

    def to_bronze(self, source: DataFrame) -> DataFrame:
        """Map every source row to the bronze stage."""
        return apply_mapping(source, self.bronze)

    def to_silver(self, source: DataFrame) -> DataFrame:
        """Map every source row to the silver stage."""
        input_df = (
            source if self.silver_input == self.source_table else self.to_bronze(source)
        )
        return apply_mapping(input_df, self.silver)

    def to_gold(self, source: DataFrame, silver: DataFrame) -> DataFrame:
        """Map source rows to the gold stage, given their existing `silver` output."""
        if self.gold_input == self.bronze_table:
            return apply_mapping(self.to_bronze(source), self.gold)
        return apply_mapping(
            source if self.gold_input == self.source_table else silver, self.gold
        )


def read_registry(path: Path = DEVICE_REGISTRY_PATH) -> list[Preset]:
    """Load presets from a registry, a JSON list of file paths relative to its directory."""
    filenames = json.loads(path.read_text())
    return [
        Preset.from_json((path.parent / filename).read_text()) for filename in filenames
    ]


def build_flow_preset(
    profile: str = "stream",
    product: Product = DEFAULT_PRODUCT,
    raw_columns: Sequence[str] = GOLD_RAW_DATA_COLUMNS,
) -> Preset:
    """Build the flow preset: bronze casts types, silver adds direction, gold maps to flat OCSF."""

    def build_cast_field(name: str) -> Field:
        column = FLOWS[BRONZE_RENAMES.get(name, name)]
        return {
            "name": name,
            "expr": f"{column.name}::{column.dataType.simpleString()}",
        }

    silver = {name: {"from": name} for name in BRONZE_COLUMNS}
    silver["protocol_name"] = {"expr": "lower(protocol_name)"}
    silver |= {name: {"expr": sql} for name, sql in direction_sql(profile).items()}
    source_to_bronze = {source: name for name, source in BRONZE_RENAMES.items()}
    return Preset(
        primary_key=list(FLOW_KEY),
        silver_key=[source_to_bronze.get(column, column) for column in FLOW_KEY],
        bronze=[build_cast_field(name) for name in BRONZE_COLUMNS],
        silver=[{"name": name, **source} for name, source in silver.items()],
        gold=event_fields(product, raw_columns),
        silver_table="netflow_normalized",
        gold_table="network_activity",
    )


def preview_mapping(
    source: DataFrame, preset: Preset, rows: int = 1000, view_prefix: str = "preview"
) -> PresetStages:
    """Preview a preset on the latest `rows` rows, without writing any output.

    The stages are also registered as the temporary views `<view_prefix>_bronze`, `_silver` and
    `_gold`. The sample is ordered deterministically, so every stage shows the same rows.
    """
    time_col = preset.primary_key[0]
    stages = preset.stages(
        top_k(filter_top_k_candidates(source, rows, time_col), rows, time_col)
    )
    for name, stage in stages._asdict().items():
        stage.createOrReplaceTempView(f"{view_prefix}_{name}")
    return stages
