"""Tests for warehouse table write modes and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from starloom.sources.batches import UpsertTable
from starloom.sources.folders import Folder
from starloom.sources.scratch import get_checkpoint_root, written
from starloom.sources.tables import Table, TableNotEmptyError
from starloom.sources.warehouse import Warehouse, drop_scratch_warehouses
from tests.support import to_multiset, make_df

TABLE_SCHEMA = "id bigint, part string"
INITIAL_ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (None, "c")]


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def table(spark, warehouse, request):
    return warehouse.store(
        "silver",
        "things",
        make_df(spark, TABLE_SCHEMA, INITIAL_ROWS),
        partition_by=request.param,
    )


def test_load_if_empty_requires_empty_table(spark, table):
    with pytest.raises(TableNotEmptyError):
        table.load_if_empty(make_df(spark, TABLE_SCHEMA, [(9, "z")]))
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    assert table.reset().load_if_empty(make_df(spark, TABLE_SCHEMA, [(9, "z")])) == 1
    assert to_multiset(table.read()) == to_multiset([(9, "z")])


def test_replace_resolves_columns_by_name_and_overwrites_all_rows(spark, table):
    assert (
        table.replace(
            make_df(spark, "part string, extra int, id bigint", [("a", 0, 9)])
        )
        == 1
    )
    assert to_multiset(table.read()) == to_multiset([(9, "a")])


def test_merge_moves_rows_and_empties_partitions(spark, table):
    table.merge(make_df(spark, TABLE_SCHEMA, [(3, "a"), (4, "d"), (None, "d")]), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (2, "a"), (3, "a"), (4, "d"), (5, "c"), (None, "c"), (None, "d")]
    )


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    table = warehouse.store(
        "silver",
        "things",
        make_df(spark, TABLE_SCHEMA, INITIAL_ROWS),
        partition_by="part",
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "part=a" not in path
    }
    table.merge(make_df(spark, TABLE_SCHEMA, [(1, "a")]), ["id"])
    assert unaffected_files < set(table.read().inputFiles())


def test_failed_load_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="Stop"):
        table.replace(
            spark.range(99).selectExpr(
                "id", "if(id < 98, 'a', raise_error('Stop')) AS part"
            )
        )
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_rollback_restores_savepoint_after_multiple_loads_and_merges(
    spark, warehouse, table
):
    warehouse.set_savepoint("silver", ["things"])
    for row_id in range(3):
        table.merge(make_df(spark, TABLE_SCHEMA, [(row_id, "z")]), ["id"])
        table.replace(table.read().limit(3))
    warehouse.roll_back()
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_partial_metadata_write_falls_back_to_previous_value(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("state", "first")
    # The second write is intentionally truncated.
    (tmp_path / "state-1.json").write_text('[1, "sec')
    assert folder.read_note("state") == "first"


def test_scratch_warehouses_are_dropped_from_catalog(spark, monkeypatch):
    monkeypatch.setattr("starloom.sources.warehouse._scratch_warehouses", [])
    scratch = Warehouse.scratch(spark)
    scratch.store("gold", "things", make_df(spark, TABLE_SCHEMA, INITIAL_ROWS))
    drop_scratch_warehouses()
    assert not spark.catalog.databaseExists(scratch.namespace("gold"))


def test_next_merge_recovers_rewrite_interrupted_after_truncation(
    spark, warehouse, monkeypatch
):
    table = warehouse.store(
        "silver",
        "things",
        make_df(spark, TABLE_SCHEMA, INITIAL_ROWS),
        partition_by="part",
    )
    original_insert = Table._insert

    def truncate_then_fail(self, df, *, overwrite):
        original_insert(self, df.limit(0), overwrite=overwrite)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_insert", truncate_then_fail)
        table.merge(make_df(spark, TABLE_SCHEMA, [(3, "a")]), ["id"])
    table.merge(make_df(spark, TABLE_SCHEMA, [(6, "b")]), ["id"])
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS) - to_multiset(
        [(3, "b")]
    ) + to_multiset([(3, "a"), (6, "b")])


def test_new_catalog_reads_existing_rows(spark, warehouse, table):
    reopened_warehouse = Warehouse(
        spark, warehouse.location, f"{warehouse.prefix}_again"
    )
    assert to_multiset(reopened_warehouse.read("silver", "things")) == to_multiset(
        INITIAL_ROWS
    )


def test_merge_sees_writes_from_another_catalog(spark, warehouse, table):
    other_warehouse = Warehouse(spark, warehouse.location, f"{warehouse.prefix}_other")
    other_warehouse.stored_table("silver", "things").replace(
        make_df(spark, TABLE_SCHEMA, [(8, "y")])
    )
    table.merge(make_df(spark, TABLE_SCHEMA, [(9, "z")]), ["id"])
    assert to_multiset(table.read()) == to_multiset([(8, "y"), (9, "z")])


def test_prefix_cannot_be_reused_for_another_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.prefix)


def test_upserts_survive_replays_and_compaction(spark, warehouse):
    table = UpsertTable(
        warehouse, "silver", "states", StructType.fromDDL(TABLE_SCHEMA), ["id"]
    )
    batches = [
        (0, INITIAL_ROWS),
        (1, [(1, "lost")]),
        (1, [(2, None)]),
        (2, [(None, "x")]),
        (3, [(3, "y")]),
    ]
    for batch_id, rows in batches:
        table.write(make_df(spark, TABLE_SCHEMA, rows), batch_id)
    expected = to_multiset(
        [(1, "a"), (2, None), (3, "y"), (4, None), (5, "c"), (None, "x")]
    )
    assert to_multiset(table.read()) == expected
    table.compact()
    assert to_multiset(warehouse.read("silver", "states")) == expected
    assert warehouse.read("silver", "states_changes").count() == 7


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (path,) = written(spark.range(3, numPartitions=1)).inputFiles()
    assert Path.from_uri(path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
