"""File-based tables under a warehouse location, optionally registered in a catalog schema."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StructField, StructType

from flowsift import schemas
from flowsift.functions import times
from flowsift.session import with_settings
from flowsift.sources import files

_STREAM_LOG = "_spark_metadata"
_STREAM_SOURCE = "_read_by_a_stream"
_RUNS, _JOURNAL = "_runs", "_merges"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_FOLDERS = ("checkpoints", "feeds", "landing", "models", "reports")
_DAY_PARTITION_FIELD = StructField(
    "day", DateType(), metadata={"comment": "UTC day of the row; its partition"}
)
_HOUR_PARTITION_FIELD = StructField(
    "epoch_hour",
    LongType(),
    metadata={"comment": "Hours from 1970 to the row; its partition"},
)
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    # Aggregate pushdown requires the DataSource V2 file readers.
    "spark.sql.sources.useV1SourceList": "",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_day: bool = False
) -> DataFrame:
    """Read `<name>.parquet` from a snapshot, or `<name>` from a warehouse.

    Standard tables use their declared schema; other schemas are inferred from the files. `with_day`
    includes the `day` partition column, if present, so that filters on it can prune partitions.
    """
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        path = f"{data_dir}/{name}"
    if name not in schemas.TABLES:
        return spark.read.parquet(path)
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return df if with_day else df.drop("day")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match `schema`, filling missing columns with null."""
    input_columns = set(df.columns)
    if unknown_columns := input_columns - set(schema.names):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")

    def column_or_null(name: str) -> str:
        return _quote_identifier(name) if name in input_columns else "NULL"

    return df.selectExpr(
        *(
            f"CAST({column_or_null(field.name)} AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
            for field in schema
        )
    )


def with_version(df: DataFrame, key: Sequence[str], version: int) -> DataFrame:
    """Add a `row_version` column, recording the key columns in its metadata."""
    version_col = (
        F.lit(version).cast("long").alias("row_version", metadata={"key": list(key)})
    )
    return df.select("*", version_col)


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version per key, or `df` unchanged if not versioned by `with_version`."""
    key = "row_version" in df.columns and df.schema["row_version"].metadata.get("key")
    if not key:
        return df
    value_columns = [name for name in df.columns if name not in (*key, "row_version")]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct("row_version", *value_columns)).alias("latest")
    )
    return latest_df.select(*key, "latest.*").select(*df.columns)


@dataclass(frozen=True)
class Table:
    """A file-based table, as returned by `Warehouse.table`.

    Streaming writes resume from `checkpoint`. If `partition_value` is set, the partition column is
    derived automatically from the other columns.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    columns: StructType
    format: str
    partition_by: tuple[str, ...]
    partition_value: Column | None
    catalog_name: str | None

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the table, omitting any derived partition column unless `with_partitions` is set."""
        return self._load([self.path], with_partitions)

    def stream(self, **options: str | int) -> DataFrame:
        """Read the table as a stream. Options such as `maxBytesPerTrigger` control batch size."""
        files.make_folder(self.spark, f"{self.path}/{_STREAM_SOURCE}")
        reader = self.spark.readStream.format(self.format).schema(self.columns)
        return (
            reader.options(**options)
            .load(self.path)
            .selectExpr(*map(_quote_identifier, self.shown))
        )

    @property
    def shown(self) -> list[str]:
        """Column names exposed to readers and writers, excluding any derived partition column."""
        hidden_columns = self.partition_by if self.partition_value is not None else ()
        return [name for name in self.columns.names if name not in hidden_columns]

    def description(self) -> str | None:
        """Return the table's catalog description, if it is registered."""
        return (
            self.catalog_name
            and self.spark.catalog.getTable(self.catalog_name).description
        )

    def has_files(self) -> bool:
        """Return whether the table has any data files or partitions."""
        return _first_entry(self.spark, self.path) is not None

    def partition_text(self) -> Column:
        """Return each row's partition value (day, hour or bucket) as it appears in folder names."""
        derived_value = self.partition_value
        value = F.col(self.partition_by[0]) if derived_value is None else derived_value
        return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in `df`."""
        return [
            value for (value,) in df.select(self.partition_text()).distinct().collect()
        ]

    def file_sizes(self) -> dict[str, list[int]]:
        """Return data file sizes in bytes, grouped by partition."""
        sizes = defaultdict(list)
        for path, size in files.list_data_files(self.spark, self.path).items():
            sizes[path.partition("/")[0].partition("=")[2]].append(size)
        return dict(sizes)

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of each partition. For Parquet, only file footers are read."""
        tuned_table = replace(
            self, spark=with_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        )
        by_partition = tuned_table.read(with_partitions=True).groupBy(
            *self.partition_by
        )
        return by_partition.agg(F.count("*").alias("row_count")).filter("row_count > 0")

    def files_of(self, partition: str) -> dict[str, int]:
        """Map the URI of each data file in a partition to its size in bytes, sorted by name."""
        folder = f"{self.path}/{self.partition_by[0]}={partition}"
        data_files = sorted(files.list_data_files(self.spark, folder).items())
        return {
            files.as_uri(self.spark, f"{folder}/{name}"): size
            for name, size in data_files
        }

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        folders = (f"{self.path}/{self.partition_by[0]}={value}" for value in values)
        return self._load(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def append(
        self, df: DataFrame, run_id: str | None = None, rebalance: bool = True
    ) -> files.TempFolder | None:
        """Append rows, matching columns by name. Passing a `run_id` makes the write idempotent.

        Files are staged and then moved into the table, so an aborted write leaves no partial output
        for a later write to pick up. A retry reuses the run's completed staging folder and moves
        the remaining files. The emptied folder is kept as the run's commit marker. If this call
        created the marker, it is returned and can be removed once the run will no longer be retried.
        Disable `rebalance` if the rows are already clustered by partition.
        """
        self.finish_interrupted()
        staging_folder = None
        staging_path = run_id and self._finished_write(run_id)
        if not staging_path:
            staging_folder = files.TempFolder(
                self.spark, f"{self.path}/{_RUNS}", f"{run_id or 'any'}."
            )
            staging_path = staging_folder.path
            self._writer(df, rebalance).save(f"{staging_path}/rows")
            files.touch(self.spark, f"{staging_path}/ready")
        files.move_data(self.spark, f"{staging_path}/rows", self.path)
        self.refresh_catalog()
        if run_id:
            return staging_folder
        staging_folder.remove()
        return None

    def has_run(self, run_id: str) -> bool:
        """Return whether a completed write exists for `run_id`."""
        return self._finished_write(run_id) is not None

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._save(
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def overwrite_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with `df`, which omits the partition column and may be empty."""
        partition_col = self.partition_by[0]
        writer = align_to_schema(df, self.columns).drop(partition_col).write
        writer.save(f"{self.path}/{partition_col}={value}", self.format, "overwrite")
        self.refresh_catalog()

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        self._save(writer.mode("overwrite"))

    @contextmanager
    def journalled(
        self, df: DataFrame, filed_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Write `df` to a write-ahead journal and yield the copy for use in a partition overwrite.

        Spark deletes a partition before moving the new files in, so a crash in between would lose
        data. If the block does not complete, the next write replays the overwrite from the journal.
        The copy is partitioned by the extra `filed_by` columns, so each folder can be read separately.
        """
        journal_schema = StructType(
            [*self.columns, *(df.schema[name] for name in filed_by)]
        )
        entry = files.TempFolder(self.spark, f"{self.path}/{_JOURNAL}")
        align_to_schema(df, journal_schema).write.partitionBy(*filed_by).parquet(
            f"{entry.path}/rows"
        )
        files.touch(self.spark, f"{entry.path}/ready")
        yield self.spark.read.schema(journal_schema).parquet(f"{entry.path}/rows")
        entry.remove(first="ready")

    def finish_interrupted(self) -> None:
        """Replay any interrupted partition overwrites from the journal."""
        journal = f"{self.path}/{_JOURNAL}"
        for entry in [
            f"{journal}/{name}" for name in files.list_names(self.spark, journal)
        ]:
            markers = set(files.list_names(self.spark, entry))
            if "ready" in markers and "recovered" not in markers:
                journal_df = self.spark.read.schema(self.columns).parquet(
                    f"{entry}/rows"
                )
                self.replace_partitions(
                    journal_df.selectExpr(*map(_quote_identifier, self.columns.names))
                )
                files.touch(self.spark, f"{entry}/recovered")

    def is_tied_to_a_stream(self) -> bool:
        """Whether a stream tracks the table's files by name, so that none may be rewritten."""
        return self._is_streamed() or files.exists(
            self.spark, f"{self.path}/{_STREAM_SOURCE}"
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the table with exactly-once semantics."""
        if not self._is_streamed() and self.has_files():
            raise ValueError(
                f"{self.path} holds batch rows, which a stream's file log would hide"
            )
        writer = self._conformed(df).writeStream.format(self.format)
        return writer.partitionBy(*self.partition_by).options(
            path=self.path, checkpointLocation=self.checkpoint
        )

    def refresh_catalog(self) -> None:
        """Refresh the catalog so that new files and partitions are visible to SQL queries."""
        if self.catalog_name and self.partition_by and self._has_unlisted_partitions():
            # Partition recovery lists every file in the table, so run it only for new partitions.
            self.spark.catalog.recoverPartitions(self.catalog_name)
        elif self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)

    def _has_unlisted_partitions(self) -> bool:
        try:
            catalog_partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.catalog_name}"
            ).collect()
        except AnalysisException:
            # The catalog does not track partitions for this table.
            return True
        folders = {
            name for name in files.list_names(self.spark, self.path) if "=" in name
        }
        return not folders <= {name for (name,) in catalog_partitions}

    def _load(self, paths: list[str], with_partitions: bool = False) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(self.columns)
        names = self.columns.names if with_partitions else self.shown
        return reader.load(paths, basePath=self.path).selectExpr(
            *map(_quote_identifier, names)
        )

    def _finished_write(self, run_id: str) -> str | None:
        if not re.fullmatch(r"[\w-]+", run_id):
            raise ValueError(f"{run_id!r} cannot be the id of a run")
        runs_path = f"{self.path}/{_RUNS}"
        names = files.list_names(self.spark, runs_path)
        attempts = (
            f"{runs_path}/{name}" for name in names if name.startswith(f"{run_id}.")
        )
        return next(
            (path for path in attempts if files.exists(self.spark, f"{path}/ready")),
            None,
        )

    def _is_streamed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_STREAM_LOG}")

    def _conformed(self, df: DataFrame) -> DataFrame:
        df = align_to_schema(df, self.columns)
        if "row_version" in self.columns.names:
            # Restore the metadata dropped by the cast, as readers may infer the key from any file.
            df = df.withMetadata("row_version", self.columns["row_version"].metadata)
        if self.partition_value is None:
            return df
        return df.withColumn(self.partition_by[0], self.partition_value)

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        if self._is_streamed():
            raise ValueError(
                f"{self.path} is written by a stream; readers would miss batch rows"
            )
        df = self._conformed(df)
        if self.partition_by and rebalance:
            # Rebalance so small partitions get one file each and large ones are split across tasks.
            df = df.hint("rebalance", *self.partition_by)
        return df.write.format(self.format).partitionBy(*self.partition_by)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.save(self.path)
        self.refresh_catalog()


@dataclass(frozen=True)
class Warehouse:
    """The storage location for tables, reports, models and streaming checkpoints.

    If `schema` is set, each table is also registered in the session catalog as `schema.table`. With
    `by_day`, new flow, log, trap and event tables are partitioned by a derived `day` column.
    Tables that already have files keep their existing partitioning.
    """

    spark: SparkSession
    location: str
    schema: str | None = None
    format: str = "parquet"
    by_day: bool = True

    def folder(self, *parts: str) -> str:
        """Return the path of a folder inside the warehouse."""
        return "/".join([self.location.rstrip("/"), *parts])

    def table(
        self,
        name: str,
        columns: StructType | None = None,
        partition_by: Sequence[str] = (),
        by_hour_of: str | None = None,
    ) -> Table:
        """Open a table, creating it if missing. `columns` is optional for standard tables.

        For tables used in key lookups, set `by_hour_of` to a timestamp column in the key.
        """
        # Names come from presets and the CLI, so validate them to avoid overwriting unrelated data.
        if not name.isidentifier() or name in _RESERVED_FOLDERS:
            raise ValueError(f"{name!r} cannot be the name of a table")
        columns = columns or schemas.TABLES[name]
        if columns.names != schemas.TABLES.get(name, columns).names:
            raise ValueError(f"{name} is a standard table with other columns")

        path = files.make_folder(self.spark, self.folder(name))
        derived_field, partition_value = None, None
        if by_hour_of:
            derived_field = _HOUR_PARTITION_FIELD
            partition_value = times.bucket_index(by_hour_of, times.HOUR)
        elif (
            not partition_by
            and (time_col := self._partition_time(path, columns)) is not None
        ):
            derived_field = _DAY_PARTITION_FIELD
            partition_value = times.utc_day(time_col)
        if derived_field:
            columns = StructType([*columns.fields, derived_field])
            partition_by = [derived_field.name]
        table = Table(
            self.spark,
            path,
            self.folder("checkpoints", name),
            columns.toNullable(),
            self.format,
            tuple(partition_by),
            partition_value,
            self.schema and f"{self._schema_sql()}.{_quote_identifier(name)}",
        )
        if self.schema:
            self._register(name, table)
        return table

    def read(
        self,
        name: str,
        columns: StructType | None = None,
        with_partitions: bool = False,
    ) -> DataFrame:
        """Read a table, raising if it is missing so a wrong name is not mistaken for empty data.

        If `columns` is omitted, the schema of a non-standard table is inferred from its files.
        """
        if not files.exists(self.spark, self.folder(name)):
            raise FileNotFoundError(f"there is no table {name} in {self.location}")
        if not columns and name not in schemas.TABLES:
            return self.spark.read.load(self.folder(name), self.format).drop(
                _HOUR_PARTITION_FIELD.name
            )
        return replace(self, schema=None).table(name, columns).read(with_partitions)

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table.read()

    def create_views(self) -> None:
        """Register each non-empty table as a temporary view with the same name."""
        for name in files.list_names(self.spark, self.location):
            is_table = name.isidentifier() and name not in _RESERVED_FOLDERS
            if is_table and _first_entry(self.spark, self.folder(name)):
                df = self.spark.read.load(self.folder(name), self.format)
                get_latest_versions(df).createOrReplaceTempView(name)

    def _partition_time(self, path: str, columns: StructType) -> Column | None:
        """Return the timestamp used to partition a telemetry table by day, if applicable."""
        if columns.names == schemas.OCSF_EVENTS.names:
            time_col = F.timestamp_millis("time")
        elif any(
            columns.names == schemas.TABLES[raw].names for raw in schemas.RAW_TABLES
        ):
            time_col = F.col("ingestion_time")
        else:
            return None
        first_entry = _first_entry(self.spark, path)
        by_day = first_entry.startswith("day=") if first_entry else self.by_day
        return time_col if by_day else None

    def _schema_sql(self) -> str:
        return ".".join(map(_quote_identifier, self.schema.split(".")))

    def _register(self, name: str, table: Table) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_sql()} COMMENT {schemas.DESCRIPTION!r}"
        )
        comment = schemas.TABLE_DESCRIPTIONS.get(
            name, "Derived from the telemetry tables"
        )
        partition_columns = ", ".join(map(_quote_identifier, table.partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({table.columns.toDDL()}) "
            f"USING {table.format} {partition_clause} COMMENT {comment!r} LOCATION {table.path!r}"
        )
        table.refresh_catalog()


def _first_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the first data file or partition found in a table's folder, if any."""
    return next(
        (name for name in files.list_names(spark, folder) if name[0] not in "_."), None
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
