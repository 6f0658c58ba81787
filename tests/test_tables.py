import shutil
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from flowsift.operators.health import ingestion_rate
from flowsift.plans.ingest import compact_tables
from flowsift.queries.health import recent_top_talkers
from flowsift.queries.ingest import setup_tables
from flowsift.queries.snapshot import NOW_ENV_VAR
from flowsift.schemas import FLOWS, RAW_TABLES
from flowsift.sources import merge
from flowsift.sources.merge import (
    append_versions,
    compact,
    insert_missing,
    upsert_greatest,
)
from flowsift.sources.scratch import iterate, create_scratch_folder
from flowsift.sources.tables import Table, get_latest_versions, read_table, with_version
from flowsift.streaming.service import Service
from tests.builders import (
    time_at,
    collect_dicts,
    make_flow,
    collect_as_map,
    corrupt_files,
    get_shuffle_columns,
    read_snapshot_rows,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_setup_documents_all_columns_and_preserves_rows(
    spark, odd_dir, tmp_path, storage_format
):
    schema = f"net_{storage_format}"
    columns = collect_dicts(
        setup_tables(spark, odd_dir, str(tmp_path), schema, storage_format)
    )

    table_rows = {name: read_snapshot_rows(odd_dir, name) for name in RAW_TABLES} | {
        "netflow_ocsf": []
    }
    assert len(columns) == 65
    for column in columns:
        values = [
            row[column["column_name"]] for row in table_rows[column["table_name"]]
        ]
        assert column["row_count"] == len(values)
        assert column["filled_count"] == len(values) - values.count(None)
        assert column["comment"] and " " not in column["data_type"]
    assert spark.table(f"{schema}.snmp_traps").columns == [
        *table_rows["snmp_traps"][0],
        "day",
    ]
    assert list((tmp_path / "snmp_traps").glob(f"day=*/*.{storage_format}"))
    assert all(
        column.description
        for column in spark.catalog.listColumns(f"{schema}.snmp_traps")
    )
    assert (
        len(
            {
                spark.catalog.getTable(f"{schema}.{name}").description
                for name in table_rows
            }
        )
        == 4
    )
    assert spark.catalog.getDatabase(schema).description


def test_catalog_table_reflects_appended_rows_and_partitions(spark, warehouse):
    df = spark.sql("VALUES (1, 'a'), (2, 'b') AS t (id, part)")
    table = replace(warehouse, schema="listed").table("parts", df.schema, ["part"])
    assert spark.table("listed.parts").count() == 0
    table.append(df)
    assert collect_sorted_tuples(spark.table("listed.parts")) == [(1, "a"), (2, "b")]


def test_recent_reports_prune_old_partitions(make, warehouse):
    table = warehouse.table("netflow_v9")
    table.append(
        make.flows(
            make_flow(ingestion_time=time_at(minutes=m)) for m in (-5000, -10, 10)
        )
    )
    # Corrupt the old partition's file so the query fails unless that partition is pruned.
    (old_file,) = Path(warehouse.location).glob("netflow_v9/day=2024-01-13/*.parquet")
    old_file.write_bytes(b"not parquet")
    assert collect_sorted_tuples(
        ingestion_rate(table.read(with_partitions=True), time_at()), "records"
    ) == [(1,), (1,)]


def test_live_warehouse_query_uses_current_time(spark, make, warehouse, monkeypatch):
    monkeypatch.delenv(NOW_ENV_VAR)
    ages = {"10.0.0.1": timedelta(minutes=5), "10.0.0.2": timedelta(minutes=65)}
    recent_flows = [
        make_flow(src_ip=ip, ingestion_time=datetime.now(UTC) - age)
        for ip, age in ages.items()
    ]
    warehouse.table("netflow_v9").append(make.flows([*recent_flows, make_flow()]))
    corrupt_files(Path(warehouse.location).glob("netflow_v9/day=2024-01-17/*.parquet"))
    assert collect_sorted_tuples(
        recent_top_talkers(spark, warehouse.location), "src_ip"
    ) == [("10.0.0.1",)]


@pytest.mark.parametrize("by_day", [True, False])
def test_table_preserves_initial_partition_layout(make, warehouse, by_day):
    for partition_by_day in (by_day, not by_day):
        replace(warehouse, by_day=partition_by_day).table("netflow_v9").append(
            make.flows([make_flow()])
        )
    assert warehouse.read("netflow_v9").columns == FLOWS.names
    stored_df = warehouse.read("netflow_v9", with_partitions=True)
    assert (stored_df.count(), "day" in stored_df.columns) == (2, by_day)
    assert (
        read_table(warehouse.spark, warehouse.location, "netflow_v9").columns
        == FLOWS.names
    )


def test_append_resolves_columns_by_name(spark, warehouse):
    table = warehouse.table("netflow_v9")
    table.append(spark.sql("SELECT 'b' AS dst_ip, 'a' AS src_ip"))
    assert collect_sorted_tuples(table.read(), "src_ip", "dst_ip", "host") == [
        ("a", "b", None)
    ]
    with pytest.raises(ValueError, match="no columns"):
        table.append(spark.sql("SELECT 'a' AS source_ip"))


@pytest.mark.parametrize("name", ["", "..", "a/b", "checkpoints", "netflow_v9"])
def test_rebuild_rejects_invalid_or_reserved_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.rebuild(name, spark.range(1))


def test_table_rejects_mixed_batch_and_streaming_writes(make, warehouse):
    batch_table = warehouse.table("netflow_v9")
    stream_table = warehouse.table("netflow_stream")
    batch_table.append(make.flows([make_flow()]))
    Service([stream_table.sink(batch_table.stream())]).run()
    with pytest.raises(ValueError, match="written by a stream"):
        stream_table.append(batch_table.read())
    with pytest.raises(ValueError, match="holds batch rows"):
        batch_table.sink(stream_table.stream())


@pytest.fixture
def scores(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t (id, part, score)")


@pytest.fixture
def score_table(warehouse, scores):
    df = scores("(1, 'a', 5), (2, 'b', 5), (3, NULL, 5)")
    table = warehouse.table("scores", df.schema, ["part"])
    table.append(df)
    return table


def list_partition_files(warehouse, partition_glob):
    return set(
        Path(warehouse.location, "scores").glob(f"part={partition_glob}/*.parquet")
    )


def test_upsert_rewrites_only_partitions_with_updated_rows(
    warehouse, scores, score_table
):
    batch_df = scores("(1, 'a', 4), (4, 'a', 1), (3, NULL, 6), (5, NULL, 1)")
    unchanged_files = list_partition_files(warehouse, "[ab]")
    upsert_greatest(score_table, batch_df, ["id"])
    assert collect_as_map(score_table.read(), "id", "score") == {
        1: 5,
        2: 5,
        3: 6,
        4: 1,
        5: 1,
    }
    assert list_partition_files(warehouse, "[ab]") > unchanged_files
    assert not list(Path(warehouse.location, "scores/_merges").iterdir())

    files_before_replay = list_partition_files(warehouse, "*")
    upsert_greatest(score_table, batch_df, ["id"])
    assert list_partition_files(warehouse, "*") == files_before_replay


def test_upsert_shuffles_once(scores, score_table, shuffles):
    batch_df = scores("(1, 'a', 6), (1, 'a', 7), (2, 'b', 4), (4, 'c', 1)")
    upsert_greatest(score_table, batch_df, ["id"])
    assert len(shuffles) == 1
    assert collect_as_map(score_table.read(), "id", "score") == {1: 7, 2: 5, 3: 5, 4: 1}


def test_upsert_splits_large_partitions_and_matches_late_rows_by_key(
    spark, warehouse, monkeypatch
):
    def make_df(n, key_expr, score_expr):
        return spark.range(n).selectExpr(
            f"{key_expr} AS id", "'a' AS part", f"{score_expr} AS score"
        )

    monkeypatch.setattr(merge, "_ROWS_PER_TASK", 100)
    monkeypatch.setattr(merge, "_MAX_BROADCAST_KEYS", 1)
    table = warehouse.table("scores", make_df(0, "id", 5).schema, ["part"])
    upsert_greatest(table, make_df(400, "id", 5), ["id"])
    assert len(list_partition_files(warehouse, "a")) == 4
    upsert_greatest(table, make_df(300, "int(id % 3 * 200)", "id"), ["id"])
    expected = dict.fromkeys(range(400), 5) | {0: 297, 200: 298, 400: 299}
    assert collect_as_map(table.read(), "id", "score") == expected


@pytest.mark.parametrize(
    ("write", "passes"), [(insert_missing, 2), (upsert_greatest, 3)]
)
def test_late_row_adds_one_partition_scan_and_no_extra_batch_scan(
    spark, warehouse, rows_read, write, passes
):
    def make_df(n, partition_expr):
        return spark.range(n).selectExpr(
            "id", f"{partition_expr} AS part", "5 AS score"
        )

    table = warehouse.table("scores", make_df(0, "'old'").schema, ["part"])
    table.append(make_df(5000, "'old'"))
    batch_df = make_df(1000, "if(id = 0, 'old', 'new')")
    assert (
        6000
        <= rows_read(lambda: write(table, batch_df, ["id", "part"]))
        < 5500 + passes * 1000
    )
    assert collect_as_map(table.read().groupBy("part").count(), "part", "count") == {
        "old": 5000,
        "new": 999,
    }


def test_upsert_handles_nulls_duplicates_and_empty_batches(
    warehouse, scores, score_table
):
    new_values = ", ".join(f"({n}, 'c', 1)" for n in range(10, 210))
    late_values = (
        "(NULL, NULL, NULL), (NULL, NULL, 2), (3, NULL, NULL), (1, 'a', 6), (1, 'a', 6)"
    )
    for batch_values in (late_values, "(NULL, NULL, 3), (4, 'd', NULL)"):
        upsert_greatest(score_table, scores(f"{new_values}, {batch_values}"), ["id"])
    files_before = list_partition_files(warehouse, "*")
    upsert_greatest(score_table, scores(late_values).limit(0), ["id"])
    assert list_partition_files(warehouse, "*") == files_before
    expected = {None: 3, 1: 6, 2: 5, 3: 5, 4: None} | dict.fromkeys(range(10, 210), 1)
    assert collect_as_map(score_table.read(), "id", "score") == expected


def test_append_versions_defers_rewrites_until_compaction(spark, warehouse, scores):
    initial_df = with_version(
        scores("(1, 'a', 5), (2, 'b', 5), (3, NULL, 5)"), ["id"], 0
    )
    table = warehouse.table("scores", initial_df.schema, ["part"])
    table.append(initial_df)
    files_before = list_partition_files(warehouse, "*")
    unchanged_files = list_partition_files(warehouse, "b")
    changes_df = with_version(
        scores("(1, 'a', 0), (4, 'a', 0), (5, NULL, 1)"), ["id"], 1
    )
    append_versions(table, changes_df, ["id"], insert="score > 0")

    expected = {1: 0, 2: 5, 3: 5, 5: 1}
    assert all(
        b'"key":["id"]' in file.read_bytes()
        for file in list_partition_files(warehouse, "*")
    )
    warehouse.create_views()
    assert collect_as_map(spark.table("scores"), "id", "score") == expected
    assert collect_as_map(get_latest_versions(table.read()), "id", "score") == expected
    assert list_partition_files(warehouse, "*") > files_before
    compact(table)
    assert collect_as_map(table.read(), "id", "score") == expected
    assert list_partition_files(warehouse, "b") == unchanged_files
    assert all(
        b'"key":["id"]' in file.read_bytes()
        for file in list_partition_files(warehouse, "*")
    )


def test_compaction_preserves_duplicates_and_meets_target_file_size(spark, warehouse):
    df = spark.range(3000).selectExpr(
        "sha2(string(id), 256) noise", "nullif(id % 2, 0) part"
    )
    table = warehouse.table("scores", df.schema, ["part"])
    for _ in range(4):
        table.append(df)
    compact(table, target_bytes=300_000)
    assert collect_sorted_tuples(table.read()) == sorted(collect_sorted_tuples(df) * 4)
    for sizes in table.file_sizes().values():
        assert len(sizes) <= -(-sum(sizes) // 150_000) < 4 and max(sizes) <= 600_000


@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_compaction_uses_one_task_per_output_file_without_shuffling_rows(
    make, warehouse, shuffles, storage_format
):
    warehouse = replace(warehouse, format=storage_format)
    # The first two rows differ, but their hashes collide because hashing skips nulls.
    rows = [
        make_flow(src_as=1),
        make_flow(dst_as=1),
        make_flow(ingestion_time=time_at(days=1)),
    ]
    for port in (1, 2):
        warehouse.table("netflow_v9").append(
            make.flows([*rows, make_flow(dst_port=port)])
        )
    shuffles.clear()
    daily_stats_df = compact_tables(warehouse)

    assert not any("src_ip" in columns for columns in shuffles)
    assert {"digest", "count"} in get_shuffle_columns(daily_stats_df)
    assert collect_sorted_tuples(
        daily_stats_df, "row_count", "distinct_rows", "files_after"
    ) == [(2, 1, 1), (6, 4, 1)]
    compacted_files = Path(warehouse.location).glob("netflow_v9/day=*/part-*")
    assert len({file.name.split("-")[1] for file in compacted_files}) == 2


def test_compaction_preserves_session_config_and_refreshes_catalog_table(
    spark, warehouse, scores
):
    df = scores("(1, 'a', 5)")
    table = replace(warehouse, schema="merged").table("scores", df.schema, ["part"])
    for _ in range(2):
        table.append(df)
    state_before = (
        collect_sorted_tuples(spark.table("merged.scores")),
        spark.conf.getAll,
    )
    compact(table)
    assert (
        collect_sorted_tuples(spark.table("merged.scores")),
        spark.conf.getAll,
    ) == state_before
    assert len(list_partition_files(warehouse, "a")) == 1


def test_compaction_balances_skewed_file_sizes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merge, "_PARTITIONS_PER_REWRITE", 1)
    df = spark.range(8000).selectExpr("sha2(string(id), 256) noise", "id % 2 part")
    table = warehouse.table("scores", df.schema, ["part"])
    table.append(df)
    table.append(df.limit(200).repartition(12), rebalance=False)
    rows_before = collect_sorted_tuples(table.read())
    compact(table, target_bytes=100_000)
    assert collect_sorted_tuples(table.read()) == rows_before
    assert all(
        50_000 < size < 150_000
        for sizes in table.file_sizes().values()
        for size in sizes
    )


def test_compaction_adds_no_scans_for_file_sizes_or_daily_counts(
    make, warehouse, rows_read
):
    for _ in range(2):
        warehouse.table("netflow_v9").append(
            make.flows(make_flow(dst_port=n) for n in range(500))
        )
    # Two scans compact the files through the journal, and two detect duplicates.
    assert 1000 <= rows_read(lambda: compact_tables(warehouse).collect()) < 4500


def test_compaction_stats_count_nulls_and_duplicates_and_omit_empty_partitions(
    make, warehouse
):
    table = warehouse.table("netflow_v9")
    for _ in range(2):
        table.append(make.flows([{}, {}, make_flow(ingestion_time=None), make_flow()]))
    table.append(make.flows([make_flow(ingestion_time=time_at(days=1))]))
    table.overwrite_partition("2024-01-01", make.flows([]))
    daily_stats_df = compact_tables(warehouse)
    assert daily_stats_df.sparkSession is warehouse.spark
    assert collect_sorted_tuples(
        daily_stats_df,
        "day",
        "row_count",
        "distinct_rows",
        "files_before",
        "files_after",
    ) == [
        (None, 6, 2, 2, 1),
        (time_at().date(), 2, 1, 2, 1),
        (time_at(days=1).date(), 1, 1, 1, 1),
    ]


def test_compaction_balances_file_sizes_with_special_characters_in_path(
    spark, warehouse
):
    df = spark.range(4000).selectExpr("sha2(string(id), 256) noise", "'a: b' part")
    nested_warehouse = replace(warehouse, location=warehouse.folder("50% a+b #1"))
    table = nested_warehouse.table("scores", df.schema, ["part"])
    table.append(df.repartition(12), rebalance=False)
    compact(table, target_bytes=100_000)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert all(
        50_000 < size < 150_000
        for sizes in table.file_sizes().values()
        for size in sizes
    )


def test_append_runs_partition_recovery_only_for_new_partitions(
    spark, warehouse, scores, monkeypatch
):
    df = scores("(1, 'a: b', 5), (2, NULL, 5)")
    table = replace(warehouse, schema="searched").table("scores", df.schema, ["part"])
    recover_spy = Mock(wraps=spark.catalog.recoverPartitions)
    monkeypatch.setattr(spark.catalog, "recoverPartitions", recover_spy)
    for batch_df, expected in (
        (df, (2, 1)),
        (df, (4, 1)),
        (scores("(3, 'c', 5)"), (5, 2)),
    ):
        table.append(batch_df)
        assert (
            spark.table("searched.scores").count(),
            recover_spy.call_count,
        ) == expected


def test_compaction_rejects_streaming_source_table(score_table):
    score_table.stream()
    with pytest.raises(ValueError, match="a stream tracks"):
        compact(score_table)


@pytest.mark.parametrize("rewrite", [upsert_greatest, lambda table, *_: compact(table)])
def test_interrupted_partition_rewrite_recovers_without_data_loss(
    warehouse, scores, score_table, monkeypatch, rewrite
):
    def delete_partition_and_fail(self, rows, rebalance=True):
        shutil.rmtree(Path(warehouse.location, "scores/part=a"))
        raise OSError("lost the connection")

    score_table.append(scores("(4, 'a', 5)"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        rewrite(score_table, scores("(1, 'a', 6)"), ["id"])
    assert not list_partition_files(warehouse, "a")

    score_table.append(scores("(5, 'a', 1)"))
    for batch_values in ("(1, 'a', 7)", "(2, 'b', 8)"):
        upsert_greatest(score_table, scores(batch_values), ["id"])
    assert collect_as_map(score_table.read(), "id", "score") == {
        1: 7,
        2: 8,
        3: 5,
        4: 5,
        5: 1,
    }


@pytest.mark.parametrize("write", [insert_missing, upsert_greatest])
def test_retry_after_killed_append_does_not_duplicate_committed_task_output(
    scores, score_table, write
):
    batch_df = scores("(4, 'a', 1), (5, 'a', 1)")
    # Hadoop's output committer stages completed task output here until the job commits.
    staging_path = (
        f"{score_table.path}/_temporary/0/task_202401170000_0001_m_000000/part=a"
    )
    batch_df.filter("id = 4").drop("part").write.parquet(staging_path)
    write(score_table, batch_df, ["id"])
    assert collect_sorted_tuples(score_table.read(), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_iterate_uses_checkpoint_dir_and_retains_only_final_state(spark):
    scratch_root = Path(urlparse(create_scratch_folder(spark).path).path).parent
    assert scratch_root.is_relative_to(
        urlparse(spark.conf.get("spark.checkpoint.dir")).path
    )
    paths_before = set(scratch_root.iterdir())
    result_df = iterate(
        spark.range(1),
        step=lambda df: df.selectExpr("id + 1 AS id"),
        finished=lambda df: df.first().id > 2,
    )
    assert collect_sorted_tuples(result_df) == [(3,)]
    assert len(set(scratch_root.iterdir()) - paths_before) == 1
