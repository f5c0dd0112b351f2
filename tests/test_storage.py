"""Test Parquet tables and scratch storage, including failed and interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from airshed.schemas import DATE, INT, STRING, MissingColumnsError, build_schema
from airshed.session import session_settings
from airshed.sources import journal, scratch
from airshed.sources.files import Location
from airshed.sources.parquet import read_with_schema
from airshed.sources.tables import Table
from tests.rows import list_parquet_files, make_df, collect_sorted_tuples

SCHEMA = build_schema(day=DATE, key=STRING, value=INT)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
ROWS = [(None, "c", 4), (MONDAY, None, 2), (MONDAY, "a", 1), (TUESDAY, "b", 3)]


@pytest.fixture(params=["day", None], ids=["partitioned", "plain"])
def table(request, spark, warehouse) -> Table:
    return warehouse.store("facts", make_df(spark, ROWS, SCHEMA), request.param)


@pytest.fixture
def dated(spark, warehouse) -> Table:
    return warehouse.store("facts", make_df(spark, ROWS, SCHEMA), "day")


def add_ten(rows):
    return rows.withColumn("value", col("value") + 10)


def test_read_ignores_case_and_extra_columns_but_rejects_missing_columns(
    spark, tmp_path
):
    path = str(tmp_path / "facts")
    make_df(spark, [(1, "a", 0)], "VALUE int, Key string, extra int").write.parquet(
        path
    )
    assert read_with_schema(spark, path, SCHEMA, optional=["day"]).first().asDict() == {
        "key": "a",
        "value": 1,
    }
    with pytest.raises(MissingColumnsError, match="day"):
        read_with_schema(spark, path, SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_with_schema(spark, path + "-absent", SCHEMA)


def test_reads_files_in_non_partition_subdirectories(spark, tmp_path):
    assert read_with_schema(spark, str(tmp_path), SCHEMA).isEmpty()
    make_df(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "2024" / "01"))
    assert collect_sorted_tuples(read_with_schema(spark, str(tmp_path), SCHEMA)) == ROWS


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_failed_write_leaves_table_unchanged(spark, table, write, monkeypatch):
    value = when(col("id") == 99, raise_error("bad row")).otherwise(
        col("id").cast("int")
    )
    rows = spark.range(100).select(lit(MONDAY), lit("x"), value).toDF(*SCHEMA.names)
    with pytest.raises(Exception, match="bad row"):
        write(table, rows)

    def write_then_fail(self, rows, path, original_write=Table._write):
        original_write(self, rows, path)
        raise OSError("disk full")

    monkeypatch.setattr(Table, "_write", write_then_fail)
    with pytest.raises(OSError, match="disk full"):
        write(table, make_df(spark, ROWS[:2], SCHEMA))
    assert collect_sorted_tuples(table.read()) == ROWS
    assert not list_parquet_files(f"{table.path}.journal")


def test_overwrite_retains_files_from_previous_run_in_journal(
    spark, table, monkeypatch
):
    monkeypatch.setattr(journal, "_files_written_here", set())
    previous_files = {file.name for file in list_parquet_files(table.path)}
    for _ in range(2):
        table.overwrite(make_df(spark, ROWS[-1:], SCHEMA))
    assert {
        file.name for file in list_parquet_files(f"{table.path}.journal")
    } == previous_files


def test_last_change_id_is_tracked_per_writer(spark, table):
    for change_id in ("a/0", "b/0", None, "a/0", "b/0", "a/1"):
        table.append(make_df(spark, ROWS[:1], SCHEMA), change_id)
    assert table.read().count() == len(ROWS) + 4


def test_compaction_rewrites_only_fragmented_partitions(spark, dated):
    for _ in range(2):
        dated.append(make_df(spark, ROWS[-1:], SCHEMA))
    monday_files = list_parquet_files(f"{dated.path}/day={MONDAY}")
    assert [dated.compact(max_writes) for max_writes in (3, 2, 1)] == [0, 1, 0]
    assert len(list_parquet_files(f"{dated.path}/day={TUESDAY}")) == 1
    assert list_parquet_files(f"{dated.path}/day={MONDAY}") == monday_files
    assert collect_sorted_tuples(dated.read()) == ROWS + ROWS[-1:] * 2


def test_overwrite_replaces_all_rows_despite_dynamic_overwrite_mode(spark, table):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(make_df(spark, ROWS[-1:], SCHEMA))
    assert collect_sorted_tuples(table.read()) == ROWS[-1:]


def test_upsert_replaces_and_inserts(spark, table):
    table.upsert(
        make_df(spark, [(MONDAY, None, 20), (None, "d", 5)], SCHEMA), ["day", "key"]
    )
    assert collect_sorted_tuples(table.read()) == [
        ROWS[0],
        (None, "d", 5),
        (MONDAY, None, 20),
        *ROWS[2:],
    ]
    assert not list_parquet_files(f"{table.path}.journal")


def test_upsert_does_not_rewrite_other_partitions(spark, dated):
    files_before = list_parquet_files(f"{dated.path}/day={TUESDAY}")
    dated.upsert(make_df(spark, [(MONDAY, "a", 10)], SCHEMA), ["day", "key"])
    assert list_parquet_files(f"{dated.path}/day={TUESDAY}") == files_before


def test_revision_can_delete_all_rows_in_partition(dated):
    dated.revise(lambda df: df.filter("key = 'b'"), covers=lambda day: day is not None)
    assert collect_sorted_tuples(dated.read()) == [ROWS[0], ROWS[3]]


def test_revision_with_change_id_is_idempotent(table):
    for change_id in ("first", "first", "second"):
        table.revise(add_ten, change_id=change_id)
    assert collect_sorted_tuples(table.read(), "value") == [(21,), (22,), (23,), (24,)]


@pytest.fixture(params=[1, 2, 3])
def interrupted(request, table, monkeypatch) -> Table:
    """Return a table whose revision was interrupted mid-commit, after only some of its file moves."""
    original_move = Location.move_to
    remaining_moves = [True] * request.param

    def move_or_interrupt(self, target):
        if not remaining_moves:
            raise KeyboardInterrupt
        remaining_moves.pop()
        original_move(self, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        table.revise(add_ten, change_id="first")
    for read in (table.read, table.read_or_empty):
        with pytest.raises(journal.UnfinishedTableError):
            read()
    return table


def test_interrupted_revision_recovers_without_data_loss(interrupted):
    for change_id in ("first", "second"):
        interrupted.revise(add_ten, change_id=change_id)
    assert collect_sorted_tuples(interrupted.read(), "value") == [
        (21,),
        (22,),
        (23,),
        (24,),
    ]


def test_interrupted_revision_does_not_revert_later_write(spark, interrupted):
    interrupted.overwrite(make_df(spark, [(MONDAY, "z", 90)], SCHEMA))
    interrupted.revise(add_ten)
    assert collect_sorted_tuples(interrupted.read()) == [(MONDAY, "z", 100)]


def test_scratch_tables_are_written_to_shared_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path(scratch.get_shared_dir(spark).removeprefix("file:")).as_posix() in file


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_dir(configured_session) == "hdfs:///shared"
