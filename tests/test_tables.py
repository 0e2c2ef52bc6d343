"""Tests for catalog tables and intermediate storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termtide.model import STAGING_KEY, STAGING_SCHEMA
from termtide.session import overriding, default_settings
from termtide.sources.tables import Table
from termtide.workspace import materialize, shared_folder
from tests.support import assert_same_rows, make_df, local_path, sunday, week

ROWS = [
    ("Alpha", "vpn", 10, *week(0)),
    ("Beta", "vpn", 20, *week(0)),
    ("Alpha", "vpn", 30, *week(1)),
]


@pytest.fixture
def table(spark, warehouse) -> Table:
    warehouse.staging.ensure().append(make_df(spark, ROWS, STAGING_SCHEMA))
    return warehouse.staging


def test_ensure_creates_partitioned_table_and_is_idempotent(spark, table):
    columns = spark.catalog.listColumns(table.name)
    assert [column.name for column in columns if column.isPartition] == ["start_date"]
    assert table.partitions() == {sunday(0), sunday(1)}
    assert_same_rows(table.ensure().read(), ROWS)


def test_drop_is_idempotent_and_recreated_table_is_empty(table):
    table.drop()
    table.drop()
    assert not table.exists()
    assert table.ensure().read().isEmpty()


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    reordered_df = make_df(spark, ROWS, STAGING_SCHEMA).select(
        *reversed(STAGING_SCHEMA.names)
    )
    assert table.append(reordered_df) == 3
    assert_same_rows(table.read(), ROWS * 2)


def test_append_absent_does_not_update_existing_rows(spark, table):
    updated_row = ("Alpha", "vpn", 99, *week(0))
    new_row = ("Alpha", "hack", 1, *week(0))
    batch_df = make_df(spark, [updated_row, new_row], STAGING_SCHEMA)
    assert [table.append_absent(batch_df, STAGING_KEY) for _ in range(2)] == [1, 0]
    assert_same_rows(table.read(), [*ROWS, new_row])


def test_existing_table_with_different_layout_allows_append_but_not_partition_overwrite(
    spark, warehouse
):
    table = warehouse.staging
    df = make_df(spark, ROWS, STAGING_SCHEMA)
    existing_df = df.select(*reversed(df.columns)).withColumnRenamed(
        "country", "Country"
    )
    existing_df.write.saveAsTable(table.name)
    table.ensure().append(df)
    assert_same_rows(table.read(), ROWS * 2)
    with pytest.raises(ValueError, match="not partitioned"):
        table.overwrite_partitions(df.limit(1))


def test_table_with_mismatched_columns_is_rejected(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.staging.name)
    with pytest.raises(ValueError, match="has columns"):
        warehouse.staging.ensure().append(make_df(spark, ROWS, STAGING_SCHEMA))


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, table):
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(make_df(spark, ROWS[:1], STAGING_SCHEMA))
    assert_same_rows(table.read(), ROWS[:1])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([sunday(1)]).inputFiles()
    changes = [("Alpha", "vpn", 11, *week(0)), ("Gamma", "vpn", 12, *week(2))]
    for _ in range(2):
        table.upsert(make_df(spark, changes, STAGING_SCHEMA), STAGING_KEY)
        assert_same_rows(table.read(), [*changes, *ROWS[1:]])
    assert table.read([sunday(1)]).inputFiles() == unaffected_files


def test_upsert_can_delete_the_last_row_of_a_partition(spark, table):
    deletions_df = make_df(spark, ROWS[2:], STAGING_SCHEMA)
    table.upsert(
        deletions_df, STAGING_KEY, lambda changes_df: changes_df.filter("false")
    )
    assert_same_rows(table.read(), ROWS[:2])
    assert table.partitions() == {sunday(0)}


def test_ensure_recovers_rewrite_that_failed_after_dropping_partitions(
    table, monkeypatch
):
    def drop_partitions_then_fail(self, _df, _partitions):
        self.drop_partitions(self.partitions())
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", drop_partitions_then_fail)
        table.rewrite(table.read().filter("country = 'Alpha'"))
    assert table.read().isEmpty()
    assert_same_rows(table.ensure().read(), [ROWS[0], ROWS[2]])


def test_successful_rewrite_cleans_up_journal(spark, sandbox, table):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    table.rewrite(table.read())
    assert set(checkpoint_dir.iterdir()) == paths_before
    table_names = [
        t.name for t in spark.catalog.listTables(sandbox.database) if not t.isTemporary
    ]
    assert table_names == ["staging"]


def test_append_once_completes_partially_committed_append(
    spark, table, tmp_path, monkeypatch
):
    batch_df = make_df(spark, ROWS * 2, STAGING_SCHEMA)
    original_append = Table.append

    def partially_append_then_fail(self, _df):
        original_append(self, make_df(spark, ROWS[:2], STAGING_SCHEMA))
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", partially_append_then_fail)
        table.append_once(batch_df, str(tmp_path))
    assert [table.append_once(batch_df, str(tmp_path)) for _ in range(2)] == [4, 0]
    assert_same_rows(table.read(), ROWS * 3)


@pytest.mark.parametrize(
    "leftovers",
    ["_temporary/0/task_20230101_0001_m_000000", "."],
    ids=["before the files were moved", "before the catalog knew of them"],
)
def test_retrying_interrupted_load_does_not_create_duplicates(
    spark, table, tmp_path, leftovers
):
    new_rows = [("Gamma", "vpn", 40, *week(2))]
    output_dir = tmp_path / "written"
    make_df(spark, new_rows, STAGING_SCHEMA).write.partitionBy("start_date").parquet(
        str(output_dir)
    )
    table_dir = local_path(table.read().inputFiles()[0]).parents[1]
    shutil.copytree(output_dir, table_dir / leftovers, dirs_exist_ok=True)

    table.ensure().append_absent(make_df(spark, new_rows, STAGING_SCHEMA), STAGING_KEY)
    assert_same_rows(table.read(), [*ROWS, *new_rows])


def test_failed_overwrite_preserves_existing_rows(table):
    share = F.when(F.col("country") == "Beta", F.raise_error("a bad row")).otherwise(1)
    failing_df = materialize(table.read()).withColumn("search_term_interest", share)
    with pytest.raises(Exception, match="a bad row"):
        table.overwrite(failing_df, arranged=True)
    assert_same_rows(table.ensure().read(), ROWS)


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse):
    df = spark.range(0, 40_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")), F.lit("vpn"), "id", *map(F.lit, week(0))
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        warehouse.staging.ensure().append(df.toDF(*STAGING_SCHEMA.names))
    assert len(warehouse.staging.read().inputFiles()) > 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_revise_overwrites_only_changed_partitions_and_returns_report(table):
    unaffected_files = table.read([sunday(1)]).inputFiles()
    is_beta = F.col("country") == "Beta"
    share = F.when(is_beta, 99).otherwise(F.col("search_term_interest"))
    revised_df = table.read().withColumns(
        {"search_term_interest": share, "touched": is_beta}
    )
    report_df = table.revise(revised_df, changed="touched")
    assert_same_rows(table.read(), [ROWS[0], ("Beta", "vpn", 99, *week(0)), ROWS[2]])
    assert_same_rows(report_df.drop("touched"), table.read())
    assert table.read([sunday(1)]).inputFiles() == unaffected_files


def test_ensure_recovers_revision_that_failed_after_dropping_partitions(
    table, monkeypatch
):
    def drop_partitions_then_fail(self, _df, arranged):
        self.drop_partitions([sunday(0)])
        raise OSError("the cluster went away")

    revised_df = (
        table.read().filter("country = 'Alpha'").withColumn("touched", F.lit(True))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", drop_partitions_then_fail)
        table.revise(revised_df, changed="touched")
    assert_same_rows(table.ensure().read(), [ROWS[0], ROWS[2]])
