"""Tests for stored tables, scratch directories and source loading."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossdock.plans.transfers import build_transfer_plan
from crossdock.session import briefly_set
from crossdock.sources.ingest import SourceStore
from crossdock.sources.schemas import (
    DATE,
    LONG,
    SOURCE_SCHEMAS,
    SchemaMismatchError,
    build_schema,
)
from crossdock.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from crossdock.sources.store import AppendTable, SnapshotTable, PartitionedTable
from crossdock.sources.tables import read_tables
from tests.support import day, read_all_files, frame, collect_sorted_rows, write_tables

SCHEMA = build_schema(day=DATE, value=LONG)
MONDAY = day("2024-01-15")
TUESDAY = day("2024-01-16")
WEDNESDAY = day("2024-01-17")


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "day date, value long", values)


def test_failed_write_preserves_previous_snapshot(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(rows((MONDAY, 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("disk on fire").cast("long")
            ),
            "doomed",
        )

    reopened = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(reopened.read()) == [(MONDAY, 1)] and not reopened.has(
        "doomed"
    )
    reopened.replace(reopened.read().withColumn("value", F.col("value") + 1))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 2)]


def test_appends_accumulate_in_path_with_special_characters(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "år=2024 x"), SCHEMA, "day", "json")
    for batch_df in (rows((MONDAY, 1), (TUESDAY, 2)), rows(), rows((MONDAY, 1))):
        table.append(batch_df)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)]


def test_partition_overwrite_leaves_other_partitions_unchanged(
    spark, any_size, tmp_path, rows
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.update(rows((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    monday_files = read_all_files(table.folders()["2024-01-15"][0].path)
    table.merge(
        rows((TUESDAY, 20)), lambda existing_df, new_df: existing_df.union(new_df)
    )
    table.update(rows(), replacing=[WEDNESDAY])

    reopened = PartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    assert collect_sorted_rows(reopened.read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (TUESDAY, 20),
    ]
    assert read_all_files(reopened.folders()["2024-01-15"][0].path) == monday_files
    reopened.discard_superseded()
    assert len(reopened.superseded()) == 2
    table.discard_superseded()
    assert reopened.superseded() == [] and reopened.read().count() == 3


def test_repeated_appends_to_partition_are_compacted(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    for value in range(10):
        table.update(rows((MONDAY, value)))
    assert len(table.folders()["2024-01-15"]) == 2
    assert collect_sorted_rows(table.read([MONDAY, TUESDAY])) == [
        (MONDAY, value) for value in range(10)
    ]


def test_writer_removes_only_its_own_superseded_directories(spark, tmp_path, rows):
    other_writer_commit = SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        rows((MONDAY, 1))
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    own_commit = table.replace(rows((MONDAY, 2)))
    table.replace(rows((MONDAY, 3)))
    table.discard_superseded()
    assert [folder.path for folder in table.superseded()] == [
        other_writer_commit.folder.path
    ]
    assert (
        Path(other_writer_commit.folder.path).exists()
        and not Path(own_commit.folder.path).exists()
    )
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3)]


def test_temporary_config_override_is_restored_after_error(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), briefly_set(spark, conf_key, 3):
        assert spark.conf.get(conf_key) == "3"
        raise InterruptedError
    assert spark.conf.get(conf_key) == original_value


def test_label_with_path_traversal_is_rejected(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows(), "x/../../y")


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_scope_exit(spark, rows):
    with scratch_scope():
        scratch_dir = create_scratch_dir(spark, "trial")
        assert (
            get_checkpoint_dir(spark) in scratch_dir
            and Path(scratch_dir.removeprefix("file:")).is_dir()
        )
        assert collect_sorted_rows(materialize(rows((MONDAY, 1)))) == [(MONDAY, 1)]
    assert not Path(scratch_dir.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"unit_id": [1]}, "unit_code is missing"),
        ({"unit_id": ["1"], "unit_code": ["I"]}, "unit_id is string"),
    ],
)
def test_schema_mismatch_is_rejected(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "units.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_tables(spark, str(tmp_path), verify=["units"])


def test_plan_fails_when_percentage_column_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"item_code": ["a"], "group_id": [1]}),
        tmp_path / "item_master.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="item_pct is missing"):
        build_transfer_plan(read_tables(spark, data_dir))


@pytest.mark.parametrize("verify", [[], ["units"]])
def test_columns_are_read_by_name(spark, tmp_path, verify):
    pq.write_table(
        pa.table({"remark": ["x"], "unit_code": ["I6"], "unit_id": [1]}),
        tmp_path / "units.parquet",
    )
    assert collect_sorted_rows(
        read_tables(spark, str(tmp_path), verify=verify).units
    ) == [(1, "I6")]


def test_ingest_overwrites_previous_load_and_preserves_rows_and_plan(
    spark, tmp_path, awkward_data, tiny_data
):
    raw_tables = read_tables(spark, awkward_data, verify=SOURCE_SCHEMAS)
    store = SourceStore(spark, str(tmp_path))
    store.ingest(read_tables(spark, tiny_data))
    store.ingest(raw_tables)
    valid_tables = store.tables()
    for name in SOURCE_SCHEMAS:
        assert collect_sorted_rows(
            valid_tables[name].union(store.quarantine(name).drop("status"))
        ) == collect_sorted_rows(raw_tables[name])
    assert collect_sorted_rows(
        build_transfer_plan(valid_tables.replace(routes=raw_tables.routes))
    ) == collect_sorted_rows(build_transfer_plan(raw_tables))
